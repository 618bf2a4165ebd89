"""Segmentation driven by a `segment_bounds` table of any size.

A small table is collected and compiled into the query plan, so segment assignment needs no join. A large table is
joined to the distinct tenure values instead. Both strategies return the same rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from holdfast.functions.columns import explode_variants
from holdfast.functions.segments import first_matching_segment
from holdfast.operators.joins import lookup_join
from holdfast.operators.segmentation import (
    explode_segment_memberships,
    summarize_segment_counts,
    segment_sizes,
    sum_where,
)
from holdfast.operators.totals import append_padding_row
from holdfast.session import materialize
from holdfast.settings import Segment, Segmentation

FALLBACK_SEGMENT = "guest"
MAX_COMPILED_BOUNDS = 200

# Join sentinels: a null tenure or lower bound maps to just below the int32 range, a null upper bound to its maximum.
_NO_TENURE, _LAST_TENURE = -(2**31) - 1, 2**31 - 1


def parse_schemes(bounds: Iterable[Row]) -> dict[str, Segmentation]:
    """Parse `segment_bounds` rows into tenure segmentation configs, keyed by scheme."""
    schemes: dict[str, list[Segment]] = {}
    for row in sorted(bounds, key=lambda bound: bound.bound_no):
        schemes.setdefault(row.scheme, []).append(
            Segment(row.segment, row.min_tenure, row.max_tenure)
        )
    return {
        scheme: Segmentation(tuple(segments)) for scheme, segments in schemes.items()
    }


def _collect_schemes_if_small(bounds: DataFrame) -> dict[str, Segmentation] | None:
    rows = bounds.take(MAX_COMPILED_BOUNDS + 1)
    return parse_schemes(rows) if len(rows) <= MAX_COMPILED_BOUNDS else None


def _with_tenure_join_key(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "_point", F.coalesce(F.col("tenure").cast("bigint"), F.lit(_NO_TENURE))
    )


def _range_join_bounds(points: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return one row per distinct `_point` and matching bound, plus one per point and scheme with a null `bound_no`.

    A range of up to 2 ** level tenures overlaps at most two bins of that width. Each point therefore probes its
    own bin at every level, which turns the range join into an equi-join.
    """

    def bin_index(column: str) -> Column:
        return F.call_function("shiftright", F.col(column), F.col("level"))

    endpoints = {
        "low": F.col("min_tenure").cast("bigint"),
        "high": F.col("max_tenure").cast("bigint"),
    }
    binned_bounds = (
        bounds.unionByName(bounds.select("scheme").distinct(), allowMissingColumns=True)
        .withColumns(endpoints)
        .fillna({"low": _NO_TENURE, "high": _LAST_TENURE})
        .filter("low <= high")
        .withColumn("level", F.length(F.bin(F.col("high") - F.col("low"))))
        .withColumn("cell", F.explode(F.sequence(bin_index("low"), bin_index("high"))))
    )
    levels = range(1, (_LAST_TENURE - _NO_TENURE).bit_length() + 1)
    probes = points.withColumn("level", F.explode(F.lit(list(levels)))).withColumn(
        "cell", bin_index("_point")
    )
    matched = probes.join(binned_bounds, ["level", "cell"]).filter(
        "_point BETWEEN low AND high"
    )
    return matched.select(*points.columns, "scheme", "segment", "bound_no")


def first_segment_per_scheme(accounts: DataFrame, bounds: DataFrame) -> DataFrame:
    """Assign each account its first matching segment per scheme, or the fallback with `is_matched` set to false."""
    if schemes := _collect_schemes_if_small(bounds):
        variants = (
            {"scheme": name, "segment": first_matching_segment(scheme)}
            for name, scheme in schemes.items()
        )
        assigned = accounts.select("*", explode_variants(variants))
    else:
        accounts = materialize(_with_tenure_join_key(accounts))
        matches = _range_join_bounds(accounts.select("_point").distinct(), bounds)
        segment_lookup = matches.groupBy("_point", "scheme").agg(
            F.min_by("segment", "bound_no").alias("segment")
        )
        assigned = lookup_join(accounts, segment_lookup, ["_point"], "inner").drop(
            "_point"
        )
    return assigned.withColumn("is_matched", F.isnotnull("segment")).fillna(
        {"segment": FALLBACK_SEGMENT}
    )


def every_segment_per_scheme(accounts: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return one row per account, scheme and matching segment."""
    if schemes := _collect_schemes_if_small(bounds):
        return (
            accounts.select("*", explode_segment_memberships(schemes))
            .filter("holds")
            .drop("holds")
        )
    accounts = materialize(_with_tenure_join_key(accounts))
    segment_lookup = (
        _range_join_bounds(accounts.select("_point").distinct(), bounds)
        .dropna()
        .drop("bound_no")
        .distinct()
    )
    return lookup_join(accounts, segment_lookup, ["_point"], "inner").drop("_point")


def scheme_coverage(accounts: DataFrame, bounds: DataFrame) -> DataFrame:
    """Count accounts matching zero, one or multiple ranges per scheme, and list the tenures in gaps and overlaps."""
    counts = (
        append_padding_row(accounts)
        .groupBy("tenure")
        .agg(F.count_if(F.isnull("_is_padding")).alias("n"))
    )
    n_ranges = F.col("n_ranges")
    tenure = F.col("tenure")
    return (
        _range_join_bounds(_with_tenure_join_key(counts), bounds)
        .groupBy("scheme", "tenure", "n")
        .agg(F.count("bound_no").alias("n_ranges"))
        .groupBy("scheme")
        .agg(
            F.sum("n").alias("n_accounts"),
            sum_where(n_ranges == 0, "n").alias("n_unassigned"),
            sum_where(n_ranges == 1, "n").alias("n_single"),
            sum_where(n_ranges > 1, "n").alias("n_multiple"),
            F.sort_array(F.collect_set(F.when(n_ranges == 0, tenure))).alias(
                "gap_tenures"
            ),
            F.sort_array(F.collect_set(F.when(n_ranges > 1, tenure))).alias(
                "overlap_tenures"
            ),
        )
        .withColumn("is_partition", F.col("n_single") == F.col("n_accounts"))
    )


def scheme_profiles(
    clean_df: DataFrame, bounds: DataFrame, min_segment_rows: int
) -> DataFrame:
    """Compute `segment_sizes` for every scheme in the bounds table."""
    if schemes := _collect_schemes_if_small(bounds):
        return segment_sizes(clean_df, schemes, min_segment_rows)
    counts = (
        _with_tenure_join_key(clean_df)
        .groupBy("_point")
        .agg(F.count("*").alias("n"), F.sum("churn").alias("churned"))
    )
    matches = (
        _range_join_bounds(counts, bounds)
        .dropna()
        .drop("bound_no")
        .distinct()
        .withColumn("holds", F.lit(True))
    )
    return summarize_segment_counts(
        matches.unionByName(bounds, allowMissingColumns=True), min_segment_rows
    )
