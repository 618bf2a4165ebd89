"""Parse CSV exports into typed account rows, from either many landed files or a single file of any size.

Spark's built-in CSV source binds columns by position and applies one header to all files. Exports vary in which
columns they contain and in what order, so each file's header is resolved once and its fields are mapped by name.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import INVALID_INPUT, SchemaValidationFault
from holdfast.functions.numbers import parse_number, int_or_null
from holdfast.schema import (
    ACCOUNT_COLUMNS,
    ACCOUNT_FIELDS,
    EXTERNAL_NAMES,
    SERVICE_COLUMNS,
)
from holdfast.sources.storage import escape_glob, require_path

# Field values that are parsed as null.
NULL_MARKERS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"]
LONG_FILE_BYTES = 16 << 20

_BYTE_ORDER_MARK = "\ufeff"
_FIELD_PATTERN = r',((?:"(?:[^"]++|"")*+)?[^,]*+)'
_QUOTING_PATTERN = r'\A"|"("?)'
# `monotonically_increasing_id` stores the row number within a partition in its lower bits.
_ROW_COUNTER_MASK = (1 << 33) - 1


def _strip_byte_order_mark(text: Column) -> Column:
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def _unquote(field: Column) -> Column:
    return F.when(
        field.startswith('"'), F.regexp_replace(field, _QUOTING_PATTERN, "$1")
    ).otherwise(field)


def _fields(line: Column) -> Column:
    """Split a line into unquoted fields. An unclosed quote in a truncated file extends to the end of the line."""
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN))
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _get_column_positions(header: Column, field_names: Mapping[str, str]) -> Column:
    """Return the zero-based index of each account column in the header, or -1 if it is missing."""
    expected_names = F.lit([field_names[column] for column in ACCOUNT_COLUMNS])
    return F.transform(
        expected_names, lambda name: F.array_position(header, name).cast("int") - 1
    )


def _cast_field(text: Column, raw_type: str) -> Column:
    if raw_type == "STRING":
        return text
    return int_or_null(parse_number(text)) if raw_type == "INT" else parse_number(text)


def _parse_lines(lines: DataFrame, *keep_cols: str | Column) -> DataFrame:
    """Select `keep_cols`, followed by the account columns parsed from `line` using `positions`."""
    strings = F.transform("fields", lambda text: F.when(~text.isin(NULL_MARKERS), text))
    positions = F.col("positions")
    values = (
        _cast_field(F.get("texts", positions[index]), field.raw_type).alias(
            field.column
        )
        for index, field in enumerate(ACCOUNT_FIELDS)
    )
    return (
        lines.withColumn("fields", _fields(F.col("line")))
        .withColumn("texts", strings)
        .select(*keep_cols, *values)
    )


def _split_lines(files: DataFrame, field_names: Mapping[str, str]) -> DataFrame:
    text = F.concat(_strip_byte_order_mark(F.col("content")), F.lit("\n"))
    service_names = F.lit([field_names[column] for column in SERVICE_COLUMNS])
    return (
        files.withColumn(
            "lines",
            F.array_remove(
                F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"), ""
            ),
        )
        .withColumn("header", _fields(F.get("lines", 0)))
        .withColumn("positions", _get_column_positions(F.col("header"), field_names))
        .withColumn(
            "absent_services", F.array_size(F.array_except(service_names, "header"))
        )
        .select(
            "file_path",
            "positions",
            "absent_services",
            F.posexplode_outer("lines").alias("row_no", "line"),
        )
        .fillna({"row_no": 0, "line": ""})
    )


def parse_export_records(
    files: DataFrame, field_names: Mapping[str, str] = EXTERNAL_NAMES
) -> DataFrame:
    """Parse each file's `content` into one row per line, with `file_path`, `row_no` and the raw account columns.

    Every file, even an empty one, has a row 0 whose `header` lists its field names; `header` is null on data rows.
    Columns missing from a header are null, and `absent_services` counts the missing service columns. Small files
    are parsed without a shuffle. The lines of large files are rebalanced first to avoid straggler tasks.
    """
    is_large = F.octet_length("content") > LONG_FILE_BYTES
    lines = _split_lines(files.filter(~is_large), field_names)
    large_files = files.filter(is_large)
    if not large_files.isEmpty():
        lines = lines.union(
            _split_lines(large_files, field_names).hint(
                "rebalance", "file_path", "row_no"
            )
        )
    row_no = F.col("row_no").cast("bigint").alias("row_no")
    header = F.when(F.col("row_no") == 0, F.col("fields")).alias("header")
    return _parse_lines(lines, "file_path", row_no, header, "absent_services")


def parse_export_rows(
    files: DataFrame, field_names: Mapping[str, str] = EXTERNAL_NAMES
) -> DataFrame:
    """Return the files' data rows, with `file_path`, a one-based `row_no` and the raw account columns."""
    return (
        parse_export_records(files, field_names)
        .filter("row_no > 0")
        .drop("header", "absent_services")
    )


def read_export(
    spark: SparkSession, path: str, field_names: Mapping[str, str] = EXTERNAL_NAMES
) -> DataFrame:
    """Read a single CSV file in parallel splits as an `accounts` table with the columns present in its header.

    `line_no` increases in file order but is not consecutive: it is the split's byte offset plus the line number
    within the split, which avoids both a second pass and a sort.
    """
    require_path(spark, path, "deliver the export first")
    raw_df = spark.read.text(escape_glob(path), lineSep="\n")
    if len(raw_df.inputFiles()) > 1:
        raise SchemaValidationFault(
            INVALID_INPUT, f"{path} holds several files; name it as csv_dir instead"
        )
    line_no = F.col(
        "_metadata.file_block_start"
    ) + F.monotonically_increasing_id().bitwiseAND(_ROW_COUNTER_MASK)
    value = F.regexp_replace("value", r"\r\z", "")
    line = F.when(F.col("line_no") == 0, _strip_byte_order_mark(value)).otherwise(value)
    lines = (
        raw_df.withColumn("line_no", line_no)
        .withColumn("line", line)
        .filter("line != ''")
    )

    header_no, header = lines.select("line_no", _fields(F.col("line"))).first() or (
        0,
        [""],
    )
    data_df = lines.filter(F.col("line_no") > header_no).withColumn(
        "positions", _get_column_positions(F.lit(header), field_names)
    )
    missing_cols = (
        column for column in ACCOUNT_COLUMNS if field_names[column] not in header
    )
    return _parse_lines(data_df, "line_no").drop(*missing_cols)
