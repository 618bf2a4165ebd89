"""Account schema: column definitions, their external names in exports and requests, and the feature views."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from holdfast.errors import (
    INVALID_SETTINGS,
    MISSING_COLUMNS,
    ConfigurationError,
    SchemaValidationFault,
)


class AccountField(NamedTuple):
    """One account column, with its name in CSV headers and JSON requests and its type before cleaning."""

    column: str
    external_name: str
    raw_type: str


# The 21 columns of a billing export, in export order.
ACCOUNT_FIELDS = (
    AccountField("customer_id", "customerID", "STRING"),
    AccountField("gender", "gender", "STRING"),
    AccountField("senior_citizen", "SeniorCitizen", "INT"),
    AccountField("partner", "Partner", "STRING"),
    AccountField("dependents", "Dependents", "STRING"),
    AccountField("tenure", "tenure", "INT"),
    AccountField("phone_service", "PhoneService", "STRING"),
    AccountField("multiple_lines", "MultipleLines", "STRING"),
    AccountField("internet_service", "InternetService", "STRING"),
    AccountField("online_security", "OnlineSecurity", "STRING"),
    AccountField("online_backup", "OnlineBackup", "STRING"),
    AccountField("device_protection", "DeviceProtection", "STRING"),
    AccountField("tech_support", "TechSupport", "STRING"),
    AccountField("streaming_tv", "StreamingTV", "STRING"),
    AccountField("streaming_movies", "StreamingMovies", "STRING"),
    AccountField("contract", "Contract", "STRING"),
    AccountField("paperless_billing", "PaperlessBilling", "STRING"),
    AccountField("payment_method", "PaymentMethod", "STRING"),
    AccountField("monthly_charges", "MonthlyCharges", "DOUBLE"),
    AccountField("total_charges", "TotalCharges", "STRING"),
    AccountField("churn", "Churn", "STRING"),
)
ACCOUNT_COLUMNS = tuple(field.column for field in ACCOUNT_FIELDS)
EXTERNAL_NAMES = {field.column: field.external_name for field in ACCOUNT_FIELDS}
DERIVED_COLUMNS = ("avg_monthly_spend", "services_subscribed")
NUMERIC_COLUMNS = (
    "senior_citizen",
    "tenure",
    "monthly_charges",
    "total_charges",
    *DERIVED_COLUMNS,
)
CATEGORICAL_COLUMNS = tuple(
    column
    for column in ACCOUNT_COLUMNS
    if column not in ("customer_id", "churn", *NUMERIC_COLUMNS)
)

# The products that an account can subscribe to.
SERVICE_COLUMNS = (
    "phone_service",
    "multiple_lines",
    "internet_service",
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
)

# Input columns of each feature view. The views are disjoint, so their models' errors are less correlated.
FEATURE_VIEWS = {
    "activity": (
        "tenure",
        "monthly_charges",
        "total_charges",
        "avg_monthly_spend",
        "services_subscribed",
        "contract",
        "paperless_billing",
        "payment_method",
    ),
    "profile": ("gender", "senior_citizen", "partner", "dependents", *SERVICE_COLUMNS),
}
VIEW_PROBABILITIES = tuple(f"p_{view}" for view in FEATURE_VIEWS)


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "the input"
) -> None:
    """Raise SYS-101 listing any required columns that are missing. Only inspects the schema."""
    present = set(df.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise SchemaValidationFault(
            MISSING_COLUMNS, f"{table_name} lacks the columns {', '.join(missing)}"
        )


def with_standard_names(df: DataFrame, source_names: Mapping[str, str]) -> DataFrame:
    """Copy source columns to the standard names that the operators expect.

    An existing column with a conflicting name is prefixed with `_own_` until `with_source_names` restores it.
    """
    column_map = {
        standard: source
        for standard, source in source_names.items()
        if source in df.columns
    }
    original_cols = (
        df[f"`{name}`"].alias(f"_own_{name}" if name in column_map else name)
        for name in df.columns
    )
    return (
        df.select(
            *original_cols,
            *(df[source].alias(standard) for standard, source in column_map.items()),
        )
        if column_map
        else df
    )


def with_source_names(df: DataFrame, source_names: Mapping[str, str]) -> DataFrame:
    """Restore the source column names after `with_standard_names`, keeping any changes to the standard columns."""
    column_map = {
        standard: source
        for standard, source in source_names.items()
        if standard in df.columns
    }
    for standard, source in column_map.items():
        df = (
            df.drop(source)
            .withColumnRenamed(standard, source)
            .withColumnRenamed(f"_own_{standard}", standard)
        )
    return df


def view_inputs(view: str, available_columns: Collection[str]) -> tuple[str, ...]:
    """Return the feature view's available input columns, in view order. Exports may omit optional columns."""
    if view not in FEATURE_VIEWS:
        raise ConfigurationError(
            INVALID_SETTINGS,
            f"feature view {view!r} is not one of {list(FEATURE_VIEWS)}",
        )
    inputs = tuple(
        column for column in FEATURE_VIEWS[view] if column in available_columns
    )
    if not inputs:
        raise SchemaValidationFault(
            MISSING_COLUMNS, f"the table has no input of feature view {view!r}"
        )
    return inputs
