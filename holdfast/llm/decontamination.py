"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

A short item has very low Jaccard similarity with a long document that contains it, so no single signature length
suits all documents. As in LSH Ensemble (Zhu et al. 2016), documents are partitioned by size, here in powers of two,
and each partition's upper bound determines its signature length. Signatures use one-permutation hashing: the hash
range is split into bins, and each bin's minimum shingle hash is one band. A document and an item that share a band
form a candidate pair, which is verified by comparing shingles as text. All steps are DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.corpus import text_hash, select_texts, exclude_documents
from holdfast.llm.text import extract_matches
from holdfast.operators.joins import (
    broadcast_if_small,
    lookup_join,
    prefilter_by_key_bitmap,
)
from holdfast.session import materialize

# Ignore case, punctuation and whitespace, since these tend to change when an item is quoted.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Partition p holds documents with up to 2 ** p shingles, and no text can have more than 2 ** 30.
_MAX_SIZE_PARTITION = 30


@dataclass(frozen=True)
class ContainmentConfig:
    """Search settings. An item is leaked if a document contains at least `threshold` of its distinct shingles.

    Signatures are sized so that the false negative rate is about `miss_rate` for pairs exactly at the
    threshold, and much lower for pairs above it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"out of range: {self}")


def _with_tokens(texts: DataFrame) -> DataFrame:
    return texts.withColumn("tokens", extract_matches(F.lower("text"), _TOKEN_PATTERN))


def _shingles(config: ContainmentConfig) -> Column:
    """Build space-joined n-grams from `tokens`. Fewer than n tokens yield one shingle; an empty array yields none."""

    def build_shingle(token: Column, idx: Column) -> Column:
        return F.concat_ws(
            " ",
            token,
            *(
                F.get("tokens", idx + offset)
                for offset in range(1, config.shingle_words)
            ),
        )

    n_shingles = F.greatest(F.size("tokens") - (config.shingle_words - 1), F.lit(1))
    return F.transform(F.slice("tokens", 1, n_shingles), build_shingle)


def _sorted_hashes(config: ContainmentConfig) -> Column:
    return F.sort_array(
        F.transform(_shingles(config), lambda shingle: F.xxhash64(shingle))
    ).alias("hashes")


def _size_partition(n_shingles: Column) -> Column:
    """Return a non-nullable size partition, since a null filter inferred from a join would re-tokenize every text."""
    return F.coalesce(F.ceil(F.log2(n_shingles)).cast("int"), F.lit(0))


def _build_lsh_bands(
    shingle_sets: DataFrame, item_size: Column, config: ContainmentConfig
) -> DataFrame:
    """Explode each set's signature into one row per `band`, sizing the signature by `item_size` and `partition`.

    With `load` shingles per bin, a shared shingle is masked by a smaller hash with probability below
    load / (1 + load), and a pair is missed only if all its shared shingles are masked. Bin counts are powers of
    two, so a longer signature contains all the bands of a shorter one.
    """
    mask_prob = F.pow(
        F.lit(config.miss_rate), 1 / F.greatest(config.threshold * item_size, F.lit(1))
    )
    load = mask_prob / (1 - mask_prob)
    bin_bits = F.col("partition") + F.ceil(-F.log2(config.threshold * load))

    def get_bin(value: Column) -> Column:
        return F.call_function("shiftright", value, F.col("shift"))

    minhashes = F.filter(
        "hashes",
        lambda value, idx: ~F.equal_null(
            get_bin(value), get_bin(F.get("hashes", idx - 1))
        ),
    )
    shift = F.least(F.greatest(64 - bin_bits, F.lit(0)), F.lit(63)).cast("int")
    return (
        shingle_sets.withColumn("shift", shift)
        .withColumn("band", F.explode(minhashes))
        .drop("hashes", "shift")
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, config: ContainmentConfig
) -> DataFrame:
    """Return the distinct (`document`, `item`) pairs that share at least one band."""
    # Skip partitions whose documents are too short to contain the item.
    partitions = F.sequence(
        _size_partition(F.floor(config.threshold * F.col("item_shingles"))),
        F.lit(_MAX_SIZE_PARTITION),
    )
    item_partitions = items.select(
        "item", "item_shingles", "hashes", F.explode(partitions).alias("partition")
    )
    index = materialize(
        _build_lsh_bands(item_partitions, F.col("item_shingles"), config)
        .groupBy("band", "item")
        .agg(F.min("partition").alias("first_partition"))
    )
    min_item_size = items.agg(F.min("item_shingles")).first()[0] or 1
    hashed = _with_tokens(texts).select("document", _sorted_hashes(config))
    bands = _build_lsh_bands(
        hashed.withColumn("partition", _size_partition(F.size("hashes"))),
        F.lit(min_item_size),
        config,
    )
    # If the index is too large to broadcast, the bitmap prefilter still drops nearly all bands before the shuffle.
    matches = lookup_join(
        prefilter_by_key_bitmap(bands, index, ["band"]), index, ["band"], "inner"
    )
    return (
        matches.filter("partition >= first_partition")
        .select("document", "item")
        .distinct()
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return one row for each pair of a document and a benchmark item (`item_id`, `text`) it contains.

    Output columns are `doc_id`, `item_id`, `shared_shingles`, `item_shingles`, their exact ratio `containment`,
    and the document's `text_hash`. The threshold is inclusive. A text shorter than the shingle size is treated as
    one shingle, so such an item only matches documents consisting of exactly those words. Null texts, empty texts
    and an empty benchmark produce no matches. Duplicate rows in either table are counted once.
    """
    items = materialize(
        _with_tokens(
            benchmark.select("item_id", "text")
            .filter(F.col("text").rlike(_TOKEN_PATTERN))
            .distinct()
        )
        .select(
            F.xxhash64("item_id", "text").alias("item"),
            "item_id",
            F.array_distinct(_shingles(config)).alias("wanted"),
            _sorted_hashes(config),
        )
        .withColumn("item_shingles", F.size("wanted").cast("bigint"))
    )
    texts = select_texts(documents).select(
        F.struct("doc_id", text_hash()).alias("document"), "text"
    )
    candidates = materialize(_find_candidate_pairs(texts, items, config))
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("document").distinct()),
        "document",
        "left_semi",
    )
    # Join item shingles to the documents to avoid copying each text once per candidate item.
    candidate_items = lookup_join(candidates, items.drop("hashes"), ["item"], "inner")
    return (
        _with_tokens(candidate_texts.dropDuplicates(["document"]))
        .select("document", _shingles(config).alias("present"))
        .join(candidate_items, "document")
        .withColumn(
            "shared_shingles",
            F.size(F.array_intersect("present", "wanted")).cast("bigint"),
        )
        .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
        .filter(F.col("containment") >= config.threshold)
        .select(
            "document.doc_id",
            "item_id",
            "shared_shingles",
            "item_shingles",
            "containment",
            "document.text_hash",
        )
    )


def drop_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Drop documents flagged by `find_leaks`, preserving all columns. Duplicate rows are kept or dropped together."""
    return exclude_documents(documents, find_leaks(documents, benchmark, config))
