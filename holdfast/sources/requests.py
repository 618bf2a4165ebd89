"""Parse JSON scoring requests into typed feature rows.

A body is `{"segment": ..., "features": ...}`, where the features are either an array of objects or an object
of equal-length arrays. Bodies are parsed as VARIANT because `from_json` would silently coerce numbers to strings,
and a request with a field of the wrong type must be rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.schema import ACCOUNT_COLUMNS, EXTERNAL_NAMES, NUMERIC_COLUMNS

JSON_CONTENT_TYPE = "application/json"
DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"
REQUEST_COLUMNS = tuple(name for name in ACCOUNT_COLUMNS if name != "churn")

_COLUMN_TYPES = {
    name: "DOUBLE" if name in NUMERIC_COLUMNS else "STRING" for name in REQUEST_COLUMNS
}
_FIELD_TYPES = {
    EXTERNAL_NAMES[column]: dtype for column, dtype in _COLUMN_TYPES.items()
}
# The `schema_of_variant` type names accepted for each field type; VOID means null or missing.
_ACCEPTED_TYPE_PATTERNS = {
    "DOUBLE": "(?:VOID|BIGINT|DECIMAL|DOUBLE)",
    "STRING": "(?:VOID|STRING)",
}


def _struct_ddl(types: dict[str, str]) -> str:
    return f"STRUCT<{', '.join(f'{name}: {dtype}' for name, dtype in types.items())}>"


_ACCOUNT_ROWS_SCHEMA = f"ARRAY<{_struct_ddl(_COLUMN_TYPES)}>"
_REQUEST_ROWS_SCHEMA = f"ARRAY<{_struct_ddl(_FIELD_TYPES)}>"
_REQUEST_LISTS_SCHEMA = _struct_ddl(
    {name: f"ARRAY<{dtype}>" for name, dtype in _FIELD_TYPES.items()}
)
_VARIANT_FIELDS_SCHEMA = _struct_ddl(dict.fromkeys(_FIELD_TYPES, "VARIANT"))


def _with_envelope(requests: DataFrame) -> DataFrame:
    """Add an `envelope` struct of `segment` and `features`; null unless the body is exactly one JSON object.

    The JSON parser stops after the first value. To detect trailing content, the body is wrapped in an array
    with its own hash as a sentinel, which must parse as the second element.
    """
    sentinel = F.xxhash64("body")
    framed = F.try_parse_json(
        F.concat(F.lit("["), "body", F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    is_single = F.try_variant_get("framed", "$[1]", "BIGINT") == sentinel
    envelope = F.try_variant_get(
        "framed", "$[0]", "STRUCT<segment: VARIANT, features: VARIANT>"
    )
    return (
        requests.withColumn("framed", framed)
        .withColumn("envelope", F.when(is_single, envelope))
        .drop("framed")
    )


def _is_well_typed(known_fields: Column, template: str) -> Column:
    """Check that every field's inferred type matches its accepted types, substituted into the regex `template`."""
    mismatch_patterns = (
        f"{name}: (?!{template.format(_ACCEPTED_TYPE_PATTERNS[dtype])})"
        for name, dtype in _FIELD_TYPES.items()
    )
    return ~F.schema_of_variant(F.to_variant_object(known_fields)).rlike(
        f"[< ](?:{'|'.join(mismatch_patterns)})"
    )


def _rows_from_objects(features: Column) -> Column:
    """Parse an array of objects into rows, with null for non-object elements. Return null for any other value."""
    has_valid_types = _is_well_typed(
        features.try_cast(f"ARRAY<{_VARIANT_FIELDS_SCHEMA}>"), "{}"
    )
    return F.when(
        has_valid_types,
        features.try_cast(_REQUEST_ROWS_SCHEMA).cast(_ACCOUNT_ROWS_SCHEMA),
    )


def _parse_field_lists(features: Column) -> Column:
    """Parse an object of arrays into a struct with one typed array per field. Return null for any other value."""
    has_valid_types = _is_well_typed(
        features.try_cast(_VARIANT_FIELDS_SCHEMA), "VOID|ARRAY<{}"
    )
    return F.when(has_valid_types, features.try_cast(_REQUEST_LISTS_SCHEMA))


def _rows_from_lists(field_lists: Column) -> Column:
    """Zip the output of `_parse_field_lists` into rows. Return null unless the provided arrays have equal length."""
    arrays = [field_lists[name] for name in _FIELD_TYPES]
    empty_array = F.array()
    lengths = F.array(*map(F.array_size, arrays))
    rows = F.arrays_zip(*(F.coalesce(values, empty_array) for values in arrays))
    return F.when(
        F.array_min(lengths) == F.array_max(lengths), rows.cast(_ACCOUNT_ROWS_SCHEMA)
    )


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Parse each request body into `fault`, `segment` and `feature_rows` columns, without a shuffle.

    `fault` is `bad_content_type`, `bad_json` or `no_segment` if one of these applies. `segment` is the requested
    segment if it is a string. `feature_rows` contains the submitted rows, or null unless the content type is JSON
    and the features are well-formed.

    A body with duplicate keys is still valid JSON, and the last value is used. Spark supports this only through a
    session option, so this function enables it on the session of `requests` as a side effect.
    """
    requests.sparkSession.conf.set(DUPLICATE_KEYS_SETTING, "true")
    segment = F.col("envelope.segment")
    features = F.col("envelope.features")
    rows = F.col("rows")
    is_json = F.col("content_type").eqNullSafe(JSON_CONTENT_TYPE)
    has_rows = (F.array_size(rows) > 0) & F.forall(rows, lambda row: row.isNotNull())
    error_code = (
        F.when(~is_json, "bad_content_type")
        .when(F.col("envelope").isNull(), "bad_json")
        .when(segment.isNull() | F.is_variant_null(segment), "no_segment")
    )
    parsed_cols = {
        "fault": error_code,
        "segment": F.when(
            F.schema_of_variant(segment) == "STRING", segment.cast("string")
        ),
        "feature_rows": F.when(is_json & has_rows, rows),
    }
    return (
        _with_envelope(requests)
        .withColumn("lists", _parse_field_lists(features))
        .withColumn(
            "rows",
            F.coalesce(_rows_from_objects(features), _rows_from_lists(F.col("lists"))),
        )
        .withColumns(parsed_cols)
        .drop("envelope", "lists", "rows")
    )
