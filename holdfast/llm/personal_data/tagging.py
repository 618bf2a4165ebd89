"""Fit the span classifier to a corpus and tag or redact personal data. Texts are read twice and never shuffled."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.llm.batches import iter_text_chunks
from holdfast.llm.corpus import select_texts
from holdfast.llm.personal_data.labelers import LABELERS, Mention, votes_on
from holdfast.llm.personal_data.model import (
    N_HASHED_FEATURES,
    SpanClassifier,
    estimate_reliabilities,
    traits_of,
)
from holdfast.llm.personal_data.spans import Span, find_base_spans, find_candidate_spans
from holdfast.session import materialize

_EXAMPLE_SCHEMA = pa.schema(
    {
        "votes": pa.list_(pa.int32()),
        "traits": pa.list_(pa.int32()),
        "mentions": pa.int64(),
    }
)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class _Coverage:
    """A mask of the characters covered by spans, used to detect overlaps."""

    def __init__(self, text: str, spans: Sequence[Span] = ()) -> None:
        self._claimed = bytearray(len(text))
        for span in spans:
            self.claim(span)

    def is_free(self, span: Span) -> bool:
        return self._claimed.find(1, span.start, span.end) < 0

    def claim(self, span: Span) -> None:
        self._claimed[span.start : span.end] = b"\1" * (span.end - span.start)


def _propose_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Return the base spans and the distinct candidate spans that do not overlap them."""
    base_spans = find_base_spans(text)
    return base_spans, sorted(
        filter(_Coverage(text, base_spans).is_free, set(find_candidate_spans(text)))
    )


def _count_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        texts = chunk["text"].to_pylist()
        mentions = (
            Mention.of(text, span)
            for text in texts
            for spans in _propose_spans(text)
            for span in spans
        )
        counts = Counter(
            (votes_on(mention), traits_of(mention)) for mention in mentions
        )
        rows = [
            dict(zip(_EXAMPLE_SCHEMA.names, (*example, count)))
            for example, count in counts.items()
        ]
        yield pa.RecordBatch.from_pylist(rows, _EXAMPLE_SCHEMA)


def _to_matrix(list_column: pa.ChunkedArray, width: int) -> np.ndarray:
    return list_column.combine_chunks().flatten().to_numpy().reshape(-1, width)


def fit_span_classifier(
    documents: DataFrame, max_examples: int = 50_000
) -> SpanClassifier:
    """Train a personal data classifier for candidate spans on an unlabeled corpus.

    Labeler reliabilities are estimated from the votes on all mentions, which form at most 3 ** 5 distinct patterns.
    Training uses at most `max_examples` distinct examples, sampled by hash to retain rare vote patterns and
    downsample common ones. Duplicate rows are counted each time; empty input leaves the model at its priors.
    """
    examples = materialize(
        select_texts(documents)
        .mapInArrow(_count_examples, from_arrow_schema(_EXAMPLE_SCHEMA))
        .groupBy("votes", "traits")
        .agg(F.sum("mentions").alias("mentions"))
    )
    vote_counts = examples.groupBy("votes").agg(
        F.sum("mentions").alias("cast"), F.count("*").alias("examples")
    )
    vote_table = vote_counts.orderBy("votes").limit(3 ** len(LABELERS)).toArrow()
    reliabilities = estimate_reliabilities(
        _to_matrix(vote_table["votes"], len(LABELERS)), vote_table["cast"].to_numpy()
    )

    sample_key = F.shiftrightunsigned(F.xxhash64("votes", "traits"), 1).cast(
        "double"
    ) * F.col("examples")
    sample = (
        examples.join(F.broadcast(vote_counts), "votes")
        .orderBy(sample_key, "votes", "traits")
        .limit(max_examples)
        .toArrow()
    )
    votes = _to_matrix(sample["votes"], len(LABELERS))
    features = _to_matrix(sample["traits"], N_HASHED_FEATURES)
    return SpanClassifier.train(
        reliabilities, votes, features, sample["mentions"].to_numpy()
    )


def _find_nested_spans(spans: Sequence[Span]) -> set[Span]:
    """Return the spans that are contained in a longer span."""
    nested_spans, outer_bounds = set(), (0, 0)
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.end > outer_bounds[1]:
            outer_bounds = span.start, span.end
        elif (span.start, span.end) != outer_bounds:
            nested_spans.add(span)
    return nested_spans


def detect_spans(text: str, classifier: SpanClassifier, threshold: float) -> list[Span]:
    """Return all base spans and the candidates above the threshold, resolving overlaps by probability, then order.

    An enclosing span takes precedence over nested ones regardless of probability, to avoid partial redaction.
    """
    detected, candidates = _propose_spans(text)
    if candidates:
        coverage = _Coverage(text)
        scores = classifier.probabilities(
            [Mention.of(text, span) for span in candidates]
        )
        positive_spans = [
            candidates[index]
            for index in np.argsort(-scores, kind="stable")
            if scores[index] > threshold
        ]
        nested_spans = _find_nested_spans(positive_spans)
        for span in sorted(positive_spans, key=lambda span: span in nested_spans):
            if coverage.is_free(span):
                coverage.claim(span)
                detected.append(span)
    return sorted(detected, key=lambda span: span.start)


def redact(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with `[KIND]`, merging overlapping spans. `spans` must be sorted by start offset."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def tag_personal_data(
    documents: DataFrame,
    classifier: SpanClassifier,
    threshold: float = 0.5,
    with_redacted: bool = False,
) -> DataFrame:
    """Return `doc_id`, `spans` and optionally the `redacted` text for every input row, including duplicates.

    Each span has a `kind`, a `start` and an exclusive `end` in code points. Spans are sorted by start, with ties
    in `BASE_KINDS` order. Spans of the `BASE_KINDS` are always reported; the classifier adds spans of other kinds,
    which never overlap another span. Empty texts have no spans.
    """
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "spans": _SPANS_TYPE,
            **({"redacted": pa.string()} if with_redacted else {}),
        }
    )

    def tag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            texts = chunk["text"].to_pylist()
            spans = [detect_spans(text, classifier, threshold) for text in texts]
            redacted = (
                [pa.array(map(redact, texts, spans), pa.string())]
                if with_redacted
                else []
            )
            yield pa.record_batch(
                [chunk["doc_id"], pa.array(spans, _SPANS_TYPE), *redacted],
                schema=schema,
            )

    return select_texts(documents).mapInArrow(tag_batches, from_arrow_schema(schema))
