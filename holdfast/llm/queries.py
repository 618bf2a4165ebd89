"""Predefined corpus queries. Each takes a SparkSession and a directory with `documents`, `labels` and `benchmark`."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import INVALID_SETTINGS, ConfigurationError
from holdfast.llm.backoff import score_documents
from holdfast.llm.corpus import read_documents
from holdfast.llm.decontamination import find_leaks
from holdfast.llm.encoders import WordEncoder
from holdfast.llm.mixing import Mixture, assign_cyclic_weights, mix_sources
from holdfast.llm.personal_data.spans import BASE_KINDS
from holdfast.llm.personal_data.tagging import fit_span_classifier, tag_personal_data
from holdfast.llm.quality_ranker import (
    RankingConfig,
    preferences_from_labels,
    rank_quality,
)
from holdfast.llm.quality_rules import evaluate_document_quality
from holdfast.llm.sharding import assign_shards
from holdfast.llm.simhash import group_near_duplicates
from holdfast.llm.token_counts import WordPieceCounter, count_tokens
from holdfast.llm.token_store import TokenStore
from holdfast.session import new_run_folder
from holdfast.sources.tables import read_with_inferred_schema

SOURCE_WEIGHTS = (5, 2, 1)
N_SHARDS = 24
QUALITY_CUT = 0.3
COUNTING_VOCABULARY = "byte_bpe_50k.json"
ENCODING_VOCABULARY = "word_bpe_49k.json"
END_ID = 2


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigurationError(
            INVALID_SETTINGS, f"set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(folder, name)


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `doc_id` of every document marked as high quality in `labels`."""
    return (
        read_with_inferred_schema(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )


def build_standard_mixture(documents: DataFrame) -> Mixture:
    """Build a mixture the same size as the corpus, assigning `SOURCE_WEIGHTS` to the sources round-robin."""
    return mix_sources(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))


def stored_token_digests(
    documents: DataFrame, store_path: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, read it back, and return each document's offset, token count and token id CRC-32."""
    store = TokenStore(documents.sparkSession, store_path)
    store.write(
        documents,
        resolve_tokenizer_path(ENCODING_VOCABULARY, tokenizer_dir),
        END_ID,
        WordEncoder,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    benchmark = read_with_inferred_schema(spark, data_dir, "benchmark")
    return find_leaks(read_documents(spark, data_dir), benchmark).drop("text_hash")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate group."""
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return group_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and perplexity under a trigram model trained on all other documents."""
    return score_documents(read_documents(spark, data_dir))


def mixture_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words `build_standard_mixture` uses from each document, with its source's size and target."""
    return build_standard_mixture(read_documents(spark, data_dir)).usage


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document using greedy word-piece matching."""
    counter = WordPieceCounter.from_tokenizer_file(
        resolve_tokenizer_path(COUNTING_VOCABULARY)
    )
    return count_tokens(read_documents(spark, data_dir), counter)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, holding out the labels for 20% of the ids.

    The fraction of training labels equal to 0 sets the score quantile below which 0 is predicted.
    """
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    train_labels = read_with_inferred_schema(spark, data_dir, "labels").filter(
        ~is_held_out
    )
    negative_rate = (
        train_labels.filter("quality IN (0, 1)")
        .agg(F.avg((F.col("quality") == 0).cast("int")))
        .first()[0]
    )
    config = RankingConfig(drop_share=negative_rate, score_at_cut=QUALITY_CUT)
    preferences = preferences_from_labels(train_labels, config)
    ranked_df = rank_quality(read_documents(spark, data_dir), preferences, config)
    return ranked_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        F.col("kept").cast("int").alias("predicted"),
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, record size (an 8-byte length prefix plus the text) and text CRC-32.

    Shards are balanced by row count. Adding a shard recomputes all shard boundaries, so `grown_shard` is null.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.struct(
        (F.octet_length(text).cast("bigint") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return assign_shards(
        read_documents(spark, data_dir), N_SHARDS, carried=digest
    ).selectExpr(
        "doc_id",
        "carried.*",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
        "source",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `stored_token_digests` on all documents, writing the token store to the shared directory."""
    return stored_token_digests(
        read_documents(spark, data_dir), f"{new_run_folder(spark)}/tokens"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's span count per base kind, a digest of those spans, and all spans as `kind:start:end`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: str | Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    documents = read_documents(spark, data_dir)
    return tag_personal_data(documents, fit_span_classifier(documents)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, likelihood ratio against the `read_trusted_ids` documents, and `kept` flag."""
    return evaluate_document_quality(
        read_documents(spark, data_dir), read_trusted_ids(spark, data_dir)
    ).drop("text_hash")
