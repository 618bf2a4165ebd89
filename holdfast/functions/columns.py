"""Helpers for building column expressions from collections, such as configured segments or feature views."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(
    branches: Iterable[tuple[Column, Any]], otherwise: Any = None
) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching branch."""
    case_expr = None
    for condition, value in branches:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def alias_columns(columns: Mapping[str, Any]) -> list[Column]:
    """Alias each column or literal with its key in the mapping."""
    return [F.lit(value).alias(name) for name, value in columns.items()]


def explode_variants(variants: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each row into one row per variant, where a variant is a mapping accepted by `alias_columns`."""
    return F.inline(
        F.array(*(F.struct(*alias_columns(variant)) for variant in variants))
    )
