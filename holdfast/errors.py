"""Error codes and exceptions. Fatal errors are raised; rejected rows and files carry the same error fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.columns import alias_columns

MISSING_COLUMNS = "SYS-101"
INVALID_LABEL = "SYS-102"
INVALID_INPUT = "SYS-103"
MISSING_SETTINGS = "SYS-201"
INVALID_SETTINGS = "SYS-202"
MISSING_MODEL = "SYS-301"
SCORING_FAILED = "SYS-302"
INVALID_SEGMENT = "SYS-401"

# Public message for each error code. Log alerts match on these strings.
ERROR_MESSAGES = {
    MISSING_COLUMNS: "Required features missing from input dataset",
    INVALID_LABEL: "Schema mapping violation detected",
    INVALID_INPUT: "Data quality bounds check failed",
    MISSING_SETTINGS: "Failed to locate configuration file",
    INVALID_SETTINGS: "Configuration parsing error",
    MISSING_MODEL: "Model artifact not found in registry",
    SCORING_FAILED: "Inference execution failed",
    INVALID_SEGMENT: "Invalid user segment or optimization goal",
}
UNREGISTERED_MESSAGE = "Unregistered system error"


class PipelineFault(Exception):
    """Base exception with a stable, machine-readable code and human-readable context."""

    def __init__(self, code: str, context: str) -> None:
        super().__init__(code, context)
        self.code = code
        self.context = context

    def record(self) -> dict[str, str]:
        """Return the error as a structured log record."""
        return {
            "error_code": self.code,
            "error_type": type(self).__name__,
            "message": ERROR_MESSAGES.get(self.code, UNREGISTERED_MESSAGE),
            "context": self.context,
        }

    def __str__(self) -> str:
        return "{error_code} {message}: {context}".format(**self.record())


class ConfigurationError(PipelineFault):
    """Raised when settings are missing, unreadable or inconsistent."""


class SchemaValidationFault(PipelineFault):
    """Raised when data is missing or does not match the expected schema."""


def error_record_columns(code: Column, context: Column) -> list[Column]:
    """Build the error columns for a rejected row or file, matching the fields of `PipelineFault.record`."""
    message = F.map_from_arrays(
        F.lit(list(ERROR_MESSAGES)), F.lit(list(ERROR_MESSAGES.values()))
    )[code]
    return alias_columns(
        {
            "error_code": code,
            "error_type": SchemaValidationFault.__name__,
            "message": message,
            "context": context,
        }
    )
