"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import csv
import json
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.errors import PipelineFault
from holdfast.sources.tables import SCHEMAS

Record = dict[str, Any]


def arrow_table(name: str, rows: Sequence[Record]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def input_table(spark: SparkSession, name: str, rows: Sequence[Record]) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(name, rows), StructType.fromDDL(SCHEMAS[name])
    )


def deliver(data_dir: str | Path, **tables: Sequence[Record]) -> None:
    """Append one Parquet part file to each named input table under `data_dir`."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )


def read_json(path: str) -> Any:
    return json.loads(Path(path).read_bytes())


def read_json_lines(directory: str) -> list[Record]:
    return [
        json.loads(line)
        for part in sorted(Path(directory).glob("*.json"))
        for line in part.read_bytes().splitlines()
    ]


def read_csv_parts(directory: str) -> list[Record]:
    parts = sorted(Path(directory).glob("*.csv"))
    return [
        row
        for part in parts
        for row in csv.DictReader(part.read_text(encoding="utf-8").splitlines())
    ]


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time of every file under the directory, recursively."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@contextmanager
def raises_fault(code: str, match: str | None = None) -> Iterator[None]:
    with pytest.raises(PipelineFault, match=match) as exc_info:
        yield
    assert exc_info.value.code == code


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables present in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sort_key(value: Any) -> Any:
    if isinstance(value, list | tuple):
        return (2, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, round(value, 7))
    return (0, 0) if value is None else (2, value)


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _to_sorted_tuples(table: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*table.to_pydict().values())
    return sorted(table, key=_sort_key)


def assert_rows(
    actual: DataFrame | Iterable[tuple],
    expected: DataFrame | pa.Table | Iterable[tuple],
) -> None:
    """Assert that both inputs have the same rows, ignoring row order and floating-point rounding error."""
    actual_rows = _to_sorted_tuples(actual)
    expected_rows = _to_sorted_tuples(expected)
    mismatch = next(
        (pair for pair in zip(actual_rows, expected_rows) if not _values_match(*pair)),
        None,
    )
    assert mismatch is None, f"found    {mismatch[0]}\nexpected {mismatch[1]}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> int:
    """Assert that the DataFrame matches the DuckDB query's columns, types and rows, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_rows(actual, expected)
    return expected.num_rows


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Return the number of rows written by each shuffle in the DataFrame's most recent execution."""
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return counts


@contextmanager
def recorded_traffic(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Record row counts for each checkpoint in the context (`checkpointed`) and its shuffles (`shuffled`)."""
    df_class = type(spark.range(0))
    row_counts = SimpleNamespace(checkpointed=[], shuffled=[])
    original_checkpoint = df_class.checkpoint

    def checkpoint_and_record(df: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(df)
        row_counts.checkpointed.append(checkpointed_df.count())
        row_counts.shuffled += _get_shuffle_row_counts(df)
        return checkpointed_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "checkpoint", checkpoint_and_record)
        yield row_counts


def expected_ranking_metrics(
    scores: Sequence[float], labels: Sequence[int]
) -> tuple[float | None, float | None]:
    """Compute ROC-AUC over all positive-negative pairs, and average precision with each positive's score as a threshold."""
    scores, labels = np.asarray(scores), np.asarray(labels)
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    concordance = (np.sign(positives[:, None] - negatives) + 1) / 2
    precisions = [labels[scores >= threshold].mean() for threshold in positives]
    return concordance.mean() if concordance.size else None, (
        np.mean(precisions) if precisions else None
    )
