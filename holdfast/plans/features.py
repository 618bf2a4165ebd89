"""Build the feature matrices used to train each segment's models."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import INVALID_SEGMENT, SchemaValidationFault
from holdfast.operators.profiles import feature_matrices
from holdfast.operators.segmentation import segment_sizes, with_every_segment
from holdfast.plans.workspace import read_clean_table, write_job_report
from holdfast.schema import FEATURE_VIEWS
from holdfast.settings import Settings


def build_training_matrices(
    spark: SparkSession, settings: Settings, views: Iterable[str] = tuple(FEATURE_VIEWS)
) -> DataFrame:
    """Build feature views from the clean table for segments large enough to train; raise SYS-401 if there are none."""
    clean_df = read_clean_table(spark, settings)
    min_rows = settings.splitting.min_segment_rows
    matrices = feature_matrices(
        with_every_segment(clean_df, settings.segmentation), views
    )
    segment_stats = sorted(
        segment_sizes(
            clean_df, {settings.project: settings.segmentation}, min_rows
        ).collect()
    )
    trainable = [row.segment for row in segment_stats if row.status == "trainable"]
    metrics = {
        "segments": {
            row.segment: {"rows": row.n_accounts, "churn_rate": row.churn_rate}
            for row in segment_stats
        },
        "skipped": [
            row.segment for row in segment_stats if row.segment not in trainable
        ],
    }
    write_job_report(spark, settings, "features", metrics)
    if not trainable:
        raise SchemaValidationFault(
            INVALID_SEGMENT, f"no segment has {min_rows} accounts or more"
        )
    return matrices.filter(F.col("segment").isin(trainable))
