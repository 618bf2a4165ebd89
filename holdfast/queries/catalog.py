"""Registry of all predefined queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from holdfast.queries import (
    accounts,
    evaluation,
    files,
    monitoring,
    requests,
    runs,
    scoring,
    segments,
    streams,
    training,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (
        files,
        accounts,
        segments,
        training,
        scoring,
        requests,
        evaluation,
        runs,
        monitoring,
        streams,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
