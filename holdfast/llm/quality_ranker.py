"""A quality classifier trained on pairwise preferences with the Bradley-Terry model.

A text's *strength* is a linear function of language-independent surface features. The probability that one text
is preferred to another is the logistic function of their difference in strength, so the weights are fitted by
minimising a logistic loss on feature differences. Strengths only define a ranking; the classification threshold
is set at a quantile of the strengths of all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.batches import (
    TokenizedTexts,
    to_list_array,
    chain_hash,
    split_words,
    iter_text_chunks,
)
from holdfast.llm.corpus import text_hash, select_texts
from holdfast.llm.logistic import sigmoid
from holdfast.operators.dedup import deduplicate_by_key
from holdfast.session import materialize

FEATURES = (
    "log_words",
    "log_word_length",
    "plain_words",
    "symbol_words",
    "upper_words",
    "title_words",
    "punctuated_words",
    "stuttered_words",
    "repeated_words",
    "repeated_trigrams",
)

_PUNCTUATION = ".,;:?\"'()"
_NEWTON_STEPS = 30
# Strengths are rounded and clipped, so that their exact histogram over any corpus has at most 200,001 rows.
_STRENGTH_DECIMALS, _MAX_STRENGTH = 3, 100.0


@dataclass(frozen=True)
class RankingConfig:
    """Training and cutoff settings for the quality ranker.

    Training uses at most `max_pairs` preferences, sampled by a seeded hash. `drop_share` is the strength quantile
    used as the cutoff; if None, it is the fraction of the corpus that resembles the losers more than the winners.
    A document exactly at the cutoff gets the score `score_at_cut`.
    """

    max_pairs: int = 50_000
    l2: float = 1e-3
    drop_share: float | None = None
    score_at_cut: float = 0.5
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            self.max_pairs < 1
            or self.l2 <= 0
            or not 0 < self.score_at_cut < 1
            or not 0 <= (self.drop_share or 0) <= 1
        ):
            raise ValueError(f"out of range: {self}")


def _count_duplicate_hashes(
    words: TokenizedTexts, hashes: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Count the duplicate hashes in each text, excluding first occurrences."""
    text_bits = np.uint64(words.n_texts.bit_length())
    keys = np.sort(hashes << text_bits | text_indices.astype(np.uint64))
    duplicate_text_indices = keys[1:][keys[1:] == keys[:-1]] & (
        (np.uint64(1) << text_bits) - np.uint64(1)
    )
    return np.bincount(duplicate_text_indices.astype(np.int64), minlength=words.n_texts)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text (zeros if empty). All but the first two are fractions of its word count."""
    words = split_words(texts)
    trimmed_words = pc.utf8_trim(words.distinct, _PUNCTUATION)
    codes = words.codes.astype(np.uint64)
    text_indices = words.text_no
    n_words = words.per_text()

    def sum_per_text(per_distinct_word: pa.Array) -> np.ndarray:
        return words.per_text(
            per_distinct_word.to_numpy(zero_copy_only=False)[words.codes]
        )

    in_same_text = text_indices[2:] == text_indices[:-2]
    trigrams = chain_hash(chain_hash(codes[:-2], codes[1:-1]), codes[2:])
    is_consecutive_repeat = (codes[1:] == codes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    counts = [
        sum_per_text(pc.utf8_is_alpha(trimmed_words)),
        sum_per_text(pc.invert(pc.match_substring_regex(words.distinct, r"[\pL\pN]"))),
        sum_per_text(pc.utf8_is_upper(trimmed_words)),
        sum_per_text(pc.utf8_is_title(trimmed_words)),
        sum_per_text(pc.not_equal(trimmed_words, words.distinct)),
        np.bincount(text_indices[1:][is_consecutive_repeat], minlength=words.n_texts),
        _count_duplicate_hashes(words, codes, text_indices),
        _count_duplicate_hashes(
            words, trigrams[in_same_text], text_indices[2:][in_same_text]
        ),
    ]
    mean_length, *fractions = np.array(
        [sum_per_text(pc.utf8_length(words.distinct)), *counts]
    ) / np.maximum(n_words, 1)
    return np.column_stack([np.log1p(n_words), np.log1p(mean_length), *fractions])


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        features = to_list_array(
            extract_text_features(chunk["text"]).ravel(),
            np.full(len(chunk), len(FEATURES)),
        )
        yield chunk.select(["doc_id", "text_hash"]).append_column("features", features)


def preferences_from_labels(
    labels: DataFrame, config: RankingConfig = RankingConfig(), pairs_per_row: int = 4
) -> DataFrame:
    """Build pairs of a `winner` with `quality` 1 and a `loser` with `quality` 0, ignoring other labels and null ids.

    Up to `max_pairs` ids are sampled per label, and each winner is paired with `pairs_per_row` random losers.
    """

    def sample_ids(quality: int, role: str) -> DataFrame:
        ids = labels.filter(
            (F.col("quality") == quality) & F.isnotnull("doc_id")
        ).select(F.col("doc_id").alias(role))
        return (
            ids.distinct()
            .orderBy(F.xxhash64(F.lit(config.seed), role), role)
            .limit(config.max_pairs)
        )

    loser_index = (
        F.row_number().over(Window.partitionBy(F.isnull("loser")).orderBy("loser")) - 1
    )
    losers = materialize(sample_ids(0, "loser").withColumn("turn", loser_index))
    return (
        sample_ids(1, "winner")
        .withColumn("draw", F.explode(F.lit(list(range(pairs_per_row)))))
        .withColumn(
            "turn",
            F.pmod(
                F.xxhash64(F.lit(config.seed), "winner", "draw"),
                F.lit(max(losers.count(), 1)),
            ),
        )
        .join(F.broadcast(losers), "turn")
        .select("winner", "loser")
    )


def _sample_pair_features(
    features_df: DataFrame, preferences: DataFrame, config: RankingConfig
) -> list[np.ndarray]:
    """Return the winner and loser feature matrices for at most `max_pairs` preferences, in deterministic order."""
    roles = ["winner", "loser"]
    shuffled_pairs = preferences.select(*roles).orderBy(
        F.xxhash64(F.lit(config.seed), *roles), *roles
    )
    pairs = materialize(shuffled_pairs.limit(config.max_pairs))
    sampled_ids = F.broadcast(pairs.select(F.explode(F.array(*roles)).alias("doc_id")))
    lookup = deduplicate_by_key(
        features_df.join(sampled_ids, "doc_id", "left_semi"), ["doc_id"], ["text_hash"]
    ).toArrow()
    features = (
        lookup["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    ids = pairs.toArrow().sort_by([(role, "ascending") for role in roles])
    indices = pa.table(
        {
            role: pc.index_in(ids[role].cast(pa.int64()), lookup["doc_id"])
            for role in roles
        }
    ).drop_null()
    return [features[indices[role].to_numpy()] for role in roles]


def fit_strengths(
    winners: np.ndarray, losers: np.ndarray, l2: float
) -> tuple[np.ndarray, float]:
    """Fit weights by Newton's method, and an offset that equalises the expected error rates of winners and losers."""
    weights = np.zeros(winners.shape[1])
    if not len(winners):
        return weights, 0.0
    scale = np.maximum(np.concatenate([winners, losers]).std(axis=0), 1e-3)
    differences = (winners - losers) / scale
    for _ in range(_NEWTON_STEPS):
        errors = sigmoid(-differences @ weights)
        gradient = l2 * weights - errors @ differences / len(errors)
        hessian = l2 * np.eye(len(weights)) + (
            differences.T * errors * (1 - errors)
        ) @ differences / len(errors)
        weights -= np.linalg.solve(hessian, gradient)
    weights /= scale

    winner_strengths = winners @ weights
    loser_strengths = losers @ weights
    low = min(winner_strengths.min(), loser_strengths.min())
    high = max(winner_strengths.max(), loser_strengths.max())
    while high - low > 1e-6:
        midpoint = (low + high) / 2
        is_too_low = (
            sigmoid(midpoint - winner_strengths).sum()
            < sigmoid(loser_strengths - midpoint).sum()
        )
        low, high = (midpoint, high) if is_too_low else (low, midpoint)
    return weights, -float(low)


def _strength_column(weights: np.ndarray, offset: float) -> Column:
    strength = sum(
        (
            F.col("features")[index] * weight
            for index, weight in enumerate(weights.tolist())
        ),
        F.lit(offset),
    )
    return F.round(
        F.least(F.greatest(strength, F.lit(-_MAX_STRENGTH)), F.lit(_MAX_STRENGTH)),
        _STRENGTH_DECIMALS,
    )


def _find_strength_cutoff(ranked_df: DataFrame, drop_share: float | None) -> float:
    """Find the cutoff between distinct strengths that drops the fraction of documents closest to `drop_share`."""
    histogram = ranked_df.groupBy("strength").count().toArrow().sort_by("strength")
    if not len(histogram):
        return 0.0
    strengths = histogram["strength"].to_numpy()
    counts = histogram["count"].to_numpy()
    n_to_drop = (
        counts[strengths < 0].sum() if drop_share is None else drop_share * counts.sum()
    )
    cutoffs = np.concatenate(
        [strengths[:1] - 1, (strengths[:-1] + strengths[1:]) / 2, strengths[-1:] + 1]
    )
    return float(cutoffs[np.abs(np.cumsum([0, *counts]) - n_to_drop).argmin()])


def rank_quality(
    documents: DataFrame,
    preferences: DataFrame,
    config: RankingConfig = RankingConfig(),
) -> DataFrame:
    """Return `doc_id`, `strength`, `score` and `kept` for every input row, including duplicates.

    `preferences` contains `winner` and `loser` ids; pairs with an unknown or null id are ignored. The score is in
    [0, 1], increases with strength and uses only text features. Empty texts are scored too. Documents with equal
    strength are kept or dropped together. With no usable pairs, all strengths are 0 and by default nothing is dropped.
    """
    schema = "doc_id BIGINT, text_hash BIGINT, features ARRAY<DOUBLE>"
    features_df = materialize(
        select_texts(documents, text_hash()).mapInArrow(_featurize_batches, schema)
    )
    model = fit_strengths(
        *_sample_pair_features(features_df, preferences, config), config.l2
    )
    ranked_df = features_df.select("doc_id", _strength_column(*model).alias("strength"))
    margin = F.col("strength") - _find_strength_cutoff(ranked_df, config.drop_share)
    cutoff_log_odds = math.log(config.score_at_cut / (1 - config.score_at_cut))
    return ranked_df.withColumns(
        {"score": 1 / (1 + F.exp(-margin - cutoff_log_odds)), "kept": margin >= 0}
    )
