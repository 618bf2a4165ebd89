"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.corpus import read_documents, read_texts
from holdfast.llm.decontamination import drop_leaks
from holdfast.llm.quality_rules import drop_low_quality
from holdfast.llm.queries import (
    build_standard_mixture,
    stored_token_digests,
    read_trusted_ids,
)
from holdfast.llm.simhash import drop_near_duplicates
from holdfast.session import new_run_folder
from holdfast.sources.tables import read_with_inferred_schema


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or dissimilar to the trusted documents in `labels`."""
    return drop_low_quality(docs, read_trusted_ids(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_leaks(docs, read_with_inferred_schema(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting a document once for each time it is sampled."""
    return build_standard_mixture(docs).fetch(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token IDs to the shared directory, then read them back and return their digests."""
    return stored_token_digests(docs, f"{new_run_folder(spark)}/tokens")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the `documents` table, materializing each result as Parquet in the shared directory."""
    run_dir = new_run_folder(spark)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = read_texts(spark, f"{run_dir}/{name}")
    return docs
