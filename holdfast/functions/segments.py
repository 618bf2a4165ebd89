"""Segment assignment. Bounds are inlined as literals in the query plan, which avoids a join."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.columns import first_match
from holdfast.settings import Segment, Segmentation


def in_segment(value: Column, segment: Segment) -> Column:
    """Check whether a value is within the segment's range. Null and NaN never match."""
    return value.between(
        segment.minimum, math.inf if segment.maximum is None else segment.maximum
    )


def first_matching_segment(segmentation: Segmentation) -> Column:
    """Return the name of the first segment that matches the row, or null if none does."""
    value = F.col(segmentation.column)
    return first_match(
        (in_segment(value, segment), segment.name) for segment in segmentation.segments
    )


def matching_segments(segmentation: Segmentation) -> Column:
    """Return an array with the names of all segments that match the row."""
    value = F.col(segmentation.column)
    names = (
        F.when(in_segment(value, segment), segment.name)
        for segment in segmentation.segments
    )
    return F.array_compact(F.array(*names))
