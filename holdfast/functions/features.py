"""Label encoding and derived features."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.numbers import parse_number, round_half_even

# Service column values that mean the customer is not subscribed.
NOT_SUBSCRIBED = ["No", "No phone service", "No internet service"]

SPEND_DECIMALS = 4


def encode_label(churn: Column) -> Column:
    """Encode exact matches of "Yes" as 1 and "No" as 0, and anything else as null."""
    return F.when(churn == "Yes", 1).when(churn == "No", 0)


def parse_total_charges(text: Column) -> Column:
    """Parse lifetime charges, defaulting to 0 because the field is blank for accounts not yet billed."""
    return F.coalesce(parse_number(text), F.lit(0.0))


def avg_monthly_spend(total_charges: Column, tenure: Column) -> Column:
    """Divide lifetime charges by tenure (at least one month). Return null if either input is null."""
    return round_half_even(
        total_charges / F.when(tenure < 1, 1).otherwise(tenure), SPEND_DECIMALS
    )


def services_subscribed(services: Iterable[Column]) -> Column:
    """Count subscribed services. A null value counts as subscribed."""
    not_subscribed = F.lit(NOT_SUBSCRIBED)
    return sum(
        (
            F.when(F.array_contains(not_subscribed, service), 0).otherwise(1)
            for service in services
        ),
        F.lit(0),
    )
