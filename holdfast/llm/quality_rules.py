"""Rule-based quality filtering using text statistics and a likelihood ratio against a trusted corpus.

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets is estimated from
the trusted texts and another from the raw corpus (Xie et al. 2023, "Data Selection for Language Models via
Importance Resampling"). Only DataFrame expressions are used, and n-gram counts are aggregated map-side.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.corpus import text_hash, select_texts, exclude_documents
from holdfast.llm.text import (
    WORD_PATTERN,
    extract_matches,
    join_window_tokens,
    windows,
    words,
)
from holdfast.operators.joins import broadcast_if_small, lookup_join
from holdfast.session import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = "[#*$%&|<>]"
# Match a run of letters or any other single non-whitespace character, so symbols are not absorbed into rare words.
_TOKEN_PATTERN = r"\p{L}+|\S"
_NGRAMS = ("unigram", "bigram")
_REPEAT_WIDTH = 3
# Log ratios are summed as fixed-point integers, so results do not depend on summation order.
_UNITS_PER_NAT = 1_000_000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and n-gram model settings for quality filtering.

    Text resembling the trusted corpus has a log ratio near or above 0 regardless of how much of the corpus is low
    quality, so `min_log_ratio` (nats per n-gram) is well below 0. `smoothing` is added to each bucket's trusted count.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.3
    buckets: int = 1 << 14
    smoothing: float = 4.0


def _filter_to_duplicate_keys(
    sorted_col: str, key: Callable[[Column], Column]
) -> Column:
    """Filter a sorted array to the entries whose key occurs more than once."""

    def is_duplicate(entry: Column, index: Column) -> Column:
        return (key(entry) == key(F.get(sorted_col, index - 1))) | (
            key(entry) == key(F.get(sorted_col, index + 1))
        )

    return F.filter(sorted_col, is_duplicate)


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add `n_repeat_words`, the number of `words` covered by a window that occurs more than once in the text.

    Each window's hash and position are packed into one integer and sorted to find candidate duplicates. Only the
    candidates are compared as strings, so the count is exact and takes O(n log n).
    """

    def pack_hash_and_start(window: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(window), 32).bitwiseOR(start)

    def to_window_struct(entry: Column) -> Column:
        start = entry.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            join_window_tokens(F.get("windows", start), _REPEAT_WIDTH).alias("text"),
            start.alias("start"),
        )

    duplicates = _filter_to_duplicate_keys(
        "suspects", lambda candidate: candidate["text"]
    )
    positions = F.transform(
        duplicates["start"],
        lambda start: F.array(*(start + offset for offset in range(_REPEAT_WIDTH))),
    )
    candidates = _filter_to_duplicate_keys(
        "hashed", lambda entry: F.shiftright(entry, 32)
    )
    return (
        df.withColumn("windows", windows("words", _REPEAT_WIDTH))
        .withColumn("hashed", F.sort_array(F.transform("windows", pack_hash_and_start)))
        .withColumn("suspects", F.sort_array(F.transform(candidates, to_window_struct)))
        .withColumn("n_repeat_words", F.size(F.array_distinct(F.flatten(positions))))
    )


def _with_counts(texts: DataFrame) -> DataFrame:
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    count_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
    }
    tokenized_df = texts.withColumns({"words": words("text"), "lines": lines})
    return _with_repeat_words(tokenized_df.withColumns(count_exprs)).select(
        *texts.columns, *COUNT_COLUMNS
    )


def _explode_ngram_buckets(texts: DataFrame, n_buckets: int) -> DataFrame:
    """Explode `text` into one row per token, with the hash buckets of the `unigram` and `bigram` starting there.

    The last token has no bigram, and a text without tokens produces one row with null buckets.
    """
    other_cols = [name for name in texts.columns if name != "text"]
    token_pairs = F.arrays_zip("tokens", F.slice("tokens", 2, F.size("tokens")))

    def hash_to_bucket(*tokens: str) -> Column:
        return F.when(
            F.isnotnull(tokens[-1]),
            F.shiftrightunsigned(F.xxhash64(*tokens), 33).cast("int") % n_buckets,
        )

    return (
        texts.withColumn("tokens", extract_matches(F.lower("text"), _TOKEN_PATTERN))
        .select(*other_cols, F.inline_outer(token_pairs).alias("token", "next"))
        .select(
            *other_cols,
            hash_to_bucket("token").alias("unigram"),
            hash_to_bucket("token", "next").alias("bigram"),
        )
    )


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate by `text` so that duplicated texts are not penalised. `is_trusted` is true if any copy is trusted.

    Only rows whose hash occurs more than once are grouped by their full text.
    """
    hashed_df = texts.select("text", "is_trusted", text_hash())
    duplicate_hashes = (
        hashed_df.groupBy("text_hash")
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined_df = lookup_join(hashed_df, duplicate_hashes, ["text_hash"], "left")
    deduped_df = (
        joined_df.filter("copies IS NOT NULL")
        .groupBy("text")
        .agg(F.bool_or("is_trusted").alias("is_trusted"))
    )
    return deduped_df.union(
        joined_df.filter("copies IS NULL").select("text", "is_trusted")
    )


def _with_corpus_flags(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return each `text` used for n-gram counting, with `is_raw` and `is_trusted` flags. Both can be true."""
    if "text" in trusted.columns:
        raw_texts = _deduplicate_texts(
            select_texts(documents, F.lit(False).alias("is_trusted"))
        )
        trusted_texts = _deduplicate_texts(
            select_texts(trusted, F.lit(True).alias("is_trusted"))
        )
        return trusted_texts.union(raw_texts).withColumn("is_raw", ~F.col("is_trusted"))
    trusted_ids = broadcast_if_small(
        trusted.selectExpr("doc_id AS trusted_id").distinct()
    )
    joined_df = select_texts(documents).join(
        trusted_ids, F.col("doc_id") == F.col("trusted_id"), "left"
    )
    return _deduplicate_texts(
        joined_df.withColumn("is_trusted", F.isnotnull("trusted_id"))
    ).withColumn("is_raw", F.lit(True))


def bucket_log_ratios(
    documents: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return at most `rules.buckets` rows of `bucket` and `weight`, which is log(p_trusted / p_raw) in micro-nats."""
    counts = (
        _explode_ngram_buckets(_with_corpus_flags(documents, trusted), rules.buckets)
        .unpivot(["is_raw", "is_trusted"], _NGRAMS, "ngram", "bucket")
        .groupBy("bucket")
        .agg(
            F.count_if("is_trusted").alias("trusted"), F.count_if("is_raw").alias("raw")
        )
        .filter("bucket IS NOT NULL")
    )
    all_buckets = Window.partitionBy(F.col("bucket") >= 0)
    expected_count = F.col("raw") * F.try_divide(
        F.sum("trusted").over(all_buckets), F.sum("raw").over(all_buckets)
    )
    log_ratio = F.log(
        (F.col("trusted") + rules.smoothing) / (expected_count + rules.smoothing)
    )
    return counts.select(
        "bucket", F.round(log_ratio * _UNITS_PER_NAT).cast("bigint").alias("weight")
    )


def evaluate_document_quality(
    documents: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, the `COUNT_COLUMNS`, `base_failed`, `kept`, `log_ratio` and `text_hash` for each document.

    `trusted` contains the reference documents: either just `doc_id` values from this corpus, or external documents
    with their `text`. A document is kept unless it is too short or too repetitive (`base_failed`), or its mean log
    ratio per n-gram is below the threshold.

    An empty text has counts and a log ratio of 0, and fails as too short. A log ratio equal to the threshold
    passes. If the trusted corpus has no words, all log ratios are 0. Duplicate rows produce a single output row.
    """
    weights = materialize(bucket_log_ratios(documents, trusted, rules))
    tokens = _explode_ngram_buckets(
        _with_counts(select_texts(documents, text_hash())), rules.buckets
    )
    for ngram in _NGRAMS:
        tokens = tokens.join(
            F.broadcast(weights.toDF(ngram, f"{ngram}_weight")), ngram, "left"
        )
    total_weight = sum(F.zeroifnull(F.sum(f"{ngram}_weight")) for ngram in _NGRAMS)
    log_ratio = F.zeroifnull(
        F.try_divide(total_weight, sum(map(F.count, _NGRAMS))) / _UNITS_PER_NAT
    )
    is_short = F.col("n_words") < rules.min_words
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return (
        tokens.groupBy("doc_id", "text_hash")
        .agg(
            *(F.max(name).cast("bigint").alias(name) for name in COUNT_COLUMNS),
            log_ratio.alias("log_ratio"),
        )
        .withColumn("base_failed", is_short | is_repetitive)
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("log_ratio") >= rules.min_log_ratio)
        )
        .select(
            "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "log_ratio", "text_hash"
        )
    )


def drop_low_quality(
    documents: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the full rows that pass `evaluate_document_quality`. Duplicate rows are kept or dropped together."""
    return exclude_documents(
        documents,
        evaluate_document_quality(documents, trusted, rules).filter("NOT kept"),
    )
