"""Default settings and shared input helpers for the predefined queries.

A query whose result depends on settings accepts them as an optional third argument. Their input and output
directories are ignored: the query reads from its second argument and writes any output to a new directory.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from holdfast.errors import INVALID_SEGMENT, PipelineFault
from holdfast.learning.model import Ensemble
from holdfast.operators.cleaning import clean_accounts
from holdfast.operators.segmentation import with_every_segment
from holdfast.plans.workspace import CLEAN_TABLE, read_raw_accounts
from holdfast.schema import with_source_names
from holdfast.session import new_run_folder
from holdfast.settings import Settings
from holdfast.sources.model_store import load_ensembles
from holdfast.sources.storage import write_table
from holdfast.sources.tables import read_table

LIVE = "live"
CANDIDATE = "candidate"
DEFAULTS = Settings(input_dir="(given per query)", output_dir="(new per query)")
BILLING_COLUMNS = ("tenure", "contract", "monthly_charges", "total_charges")


def create_isolated_settings(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Settings:
    """Copy the settings with a new output directory, isolating the query from earlier runs' outputs and models."""
    model_overrides = {
        "gated_release": False,
        "saved_folder": None,
        "deployed_folder": None,
    }
    return replace(
        settings,
        input_dir=data_dir,
        output_dir=new_run_folder(spark),
        **model_overrides,
    )


def get_live_folder(settings: Settings) -> str:
    """Return the folder in the `model_files` table that contains the live models."""
    return settings.deployed_folder or LIVE


def create_live_settings(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Settings:
    """Create isolated settings that score with the models in the folder given by `get_live_folder`."""
    return replace(
        create_isolated_settings(spark, data_dir, settings),
        deployed_folder=get_live_folder(settings),
    )


def read_accounts(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Read the raw export with standard column names."""
    return read_raw_accounts(
        spark, replace(settings, input_dir=data_dir, output_dir=DEFAULTS.output_dir)
    )


def read_clean(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read and clean the accounts directly from the export."""
    return clean_accounts(read_accounts(spark, data_dir, settings))


def write_clean_table(spark: SparkSession, settings: Settings) -> None:
    """Write the clean table for downstream jobs, skipping the preprocessing audit."""
    clean_df = clean_accounts(read_raw_accounts(spark, settings))
    write_table(
        with_source_names(clean_df, settings.columns.own_names),
        settings.output(CLEAN_TABLE),
    )


def read_segmented(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the clean accounts and add `segment`, which is null when no segment matches."""
    return with_every_segment(
        read_clean(spark, data_dir, settings), settings.segmentation
    )


def load_live_models(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Ensemble:
    """Load the live model ensemble, which may be empty."""
    folder = get_live_folder(settings)
    return load_ensembles(
        read_table(spark, data_dir, "model_files"), [folder], settings.capacity
    )[folder]


def run_or_empty_if_untrainable(
    spark: SparkSession, job: Callable[[], DataFrame], schema: str
) -> DataFrame:
    """Run the job, returning an empty DataFrame if it fails because no segment is large enough to train on."""
    try:
        return job()
    except PipelineFault as error:
        if error.code != INVALID_SEGMENT:
            raise
        return spark.createDataFrame([], schema)
