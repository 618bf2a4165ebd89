"""Numeric parsing, rounding and division that never fail a job on bad input."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches an ASCII decimal number or infinity, optionally surrounded by Unicode whitespace.
_AMOUNT_PATTERN = (
    r"\A\p{IsWhite_Space}*+"
    r"([+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:inf(?:inity)?)))"
    r"\p{IsWhite_Space}*+\z"
)
_BLANK_PATTERN = r"\A\p{IsWhite_Space}*+\z"


def parse_number(text: Column) -> Column:
    """Parse a string as a double, or null if invalid. A plain cast would also accept `nan`, `1.0d` and `45f`."""
    return F.regexp_extract(text, _AMOUNT_PATTERN, 1).try_cast("double")


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or only whitespace."""
    return text.isNull() | text.rlike(_BLANK_PATTERN)


def int_or_null(value: Column) -> Column:
    """Cast a double to int, returning null if it has a fractional part or would overflow."""
    return F.when(value == F.rint(value), value.try_cast("int"))


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN (which Spark orders above infinity). Nulls propagate."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def is_probability(value: Column) -> Column:
    """Check whether a value is in [0, 1]. NaN returns false and nulls propagate."""
    return value.between(0.0, 1.0)


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale, round half to even and scale back in double precision. `round` and `bround` differ on near ties."""
    scale = 10.0**decimals
    return F.rint(value * scale) / scale


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 on division by zero, as is conventional for precision, recall and F1."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
