"""Shared fixtures: a local Spark session and input table directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from holdfast.session import CHECKPOINT_SETTING, build_session
from holdfast.settings import Boosting, Settings, Splitting
from tests.made_up import awkward_tables
from tests.support import deliver


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            # AQE would otherwise coalesce these small tables into one partition and hide partition boundary bugs.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.ui.showConsoleProgress": "false",
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write each edge-case table from `awkward_tables` as multiple files and return the directory."""
    input_dir = tmp_path_factory.mktemp("awkward")
    for part in range(3):
        deliver(
            input_dir,
            **{name: rows[part::3] for name, rows in awkward_tables().items()},
        )
    return str(input_dir)


@pytest.fixture
def settings(spark: SparkSession, tmp_path: Path) -> Settings:
    """Return settings with fresh per-test directories and models sized for a few hundred accounts."""
    return Settings(
        input_dir=str(tmp_path / "in"),
        output_dir=str(tmp_path / "out"),
        splitting=Splitting(min_segment_rows=50),
        boosting=Boosting(iterations=25),
    )
