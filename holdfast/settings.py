"""Typed settings. A run is configured by one JSON file matching `Settings`; only its two directories are required."""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field, fields, is_dataclass
from itertools import pairwise
from pathlib import Path
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from holdfast.errors import INVALID_SETTINGS, MISSING_SETTINGS, ConfigurationError
from holdfast.schema import (
    ACCOUNT_COLUMNS,
    CATEGORICAL_COLUMNS,
    EXTERNAL_NAMES,
    FEATURE_VIEWS,
)

HEADLINE_METRICS = ("roc_auc", "pr_auc", "f1")
MAX_TREE_DEPTH = 12


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ConfigurationError(INVALID_SETTINGS, message)


@dataclass(frozen=True)
class Columns:
    """Names of the customer ID, label and numeric row-ordering columns in an accounts table.

    The cleaned table and the risk tables keep these names.
    """

    id: str = "customer_id"
    label: str = "churn"
    order: str = "line_no"

    def __post_init__(self) -> None:
        _require(all(vars(self).values()), "column names must not be empty")
        _require(
            self.label not in (self.id, self.order),
            "the label needs a column of its own",
        )

    @property
    def own_names(self) -> dict[str, str]:
        """Mapping from default name to custom name for each overridden column."""
        return {
            attr.default: name
            for attr in fields(self)
            if (name := getattr(self, attr.name)) != attr.default
        }


@dataclass(frozen=True)
class Cleaning:
    """Columns an export must contain besides the label, and whether an invalid label fails the run.

    `renamed_fields` maps account columns to their CSV header names where these differ from the defaults.
    """

    mandatory_columns: tuple[str, ...] = (
        "customer_id",
        "tenure",
        "monthly_charges",
        "total_charges",
    )
    strict_labels: bool = False
    renamed_fields: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        columns = set(self.mandatory_columns)
        _require(
            columns <= set(ACCOUNT_COLUMNS), "mandatory_columns must be account columns"
        )
        _require(
            set(self.renamed_fields) <= set(ACCOUNT_COLUMNS),
            "renamed_fields must be keyed by account columns",
        )
        _require(
            columns >= {"customer_id", "tenure", "total_charges"},
            "mandatory_columns must include customer_id, tenure and total_charges, which cleaning reads",
        )

    @property
    def required_columns(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys((*self.mandatory_columns, "churn")))

    @property
    def field_names(self) -> dict[str, str]:
        return EXTERNAL_NAMES | self.renamed_fields


@dataclass(frozen=True)
class Segment:
    """A named range with inclusive bounds. It has no upper bound if `maximum` is None."""

    name: str
    minimum: float
    maximum: float | None = None


@dataclass(frozen=True)
class Segmentation:
    """Segments defined as ranges over a single numeric account column, in order of precedence."""

    segments: tuple[Segment, ...] = (
        Segment("power_user", 25),
        Segment("casual", 5, 24),
        Segment("guest", 0, 4),
    )
    column: str = "tenure"

    def __post_init__(self) -> None:
        if not self.segments:
            raise ConfigurationError(MISSING_SETTINGS, "no segments are configured")
        _require(
            self.column not in ("", *CATEGORICAL_COLUMNS),
            "the segmentation column must be a numeric one",
        )

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys(segment.name for segment in self.segments))

    @property
    def may_overlap(self) -> bool:
        sorted_segments = sorted(self.segments, key=lambda segment: segment.minimum)
        return any(
            low.maximum is None or low.maximum >= high.minimum
            for low, high in pairwise(sorted_segments)
        )

    def require_folder_names(self) -> None:
        """Raise SYS-202 unless every segment name is a valid model folder name."""
        _require(
            all(name[:1].isalnum() and "/" not in name for name in self.names),
            "segment names become folder names: they must start with a letter or digit and have no slash",
        )


@dataclass(frozen=True)
class Splitting:
    """Holdout fractions for each segment, and the minimum number of accounts required for training."""

    test_share: float = 0.2
    val_share: float = 0.2
    seed: int = 42
    min_segment_rows: int = 200

    def __post_init__(self) -> None:
        _require(
            min(self.test_share, self.val_share) > 0
            and self.test_share + self.val_share < 1,
            "test_share and val_share must be positive and leave rows to train on",
        )


@dataclass(frozen=True)
class Boosting:
    """Boosted-tree hyperparameters. Training stops early `patience` iterations after the best validation score."""

    iterations: int = 500
    learning_rate: float = 0.05
    depth: int = 6
    l2_leaf_reg: float = 3.0
    random_strength: float = 1.0
    eval_metric: str = "roc_auc"
    patience: int = 50
    seed: int = 42

    def __post_init__(self) -> None:
        _require(
            self.iterations > 0 and self.patience > 0,
            "iterations and patience must be positive",
        )
        _require(0 < self.learning_rate <= 1, "learning_rate must lie in (0, 1]")
        _require(
            1 <= self.depth <= MAX_TREE_DEPTH,
            f"depth must lie between 1 and {MAX_TREE_DEPTH}",
        )
        _require(self.l2_leaf_reg > 0, "l2_leaf_reg must be positive")
        _require(
            self.random_strength >= 0 and self.seed >= 0,
            "random_strength and seed must not be negative",
        )
        _require(
            self.eval_metric in ("roc_auc", "log_loss"),
            "eval_metric must be roc_auc or log_loss",
        )


@dataclass(frozen=True)
class Tuning:
    """The target model of a hyperparameter search, and the minimum metrics for a trial to be eligible.

    The last `guided_trials` of the `n_trials` are proposed based on the results of the other trials.
    """

    segment: str = "casual"
    feature_view: str = "activity"
    n_trials: int = 30
    guided_trials: int = 0
    min_precision: float = 0.5
    min_recall: float = 0.5
    val_share: float = 0.2
    seed: int = 42

    def __post_init__(self) -> None:
        _require(
            self.feature_view in FEATURE_VIEWS,
            f"feature_view must be one of {list(FEATURE_VIEWS)}",
        )
        _require(
            0 <= self.guided_trials < self.n_trials,
            "guided_trials must lie between 0 and n_trials - 1",
        )
        _require(0 < self.val_share < 1, "val_share must lie in (0, 1)")
        _require(self.seed >= 0, "seed must not be negative")


@dataclass(frozen=True)
class Gate:
    """The minimum value of each headline metric, and its allowed deviation from the committed baseline."""

    floors: dict[str, float] = field(
        default_factory=lambda: {"roc_auc": 0.7, "pr_auc": 0.3, "f1": 0.35}
    )
    tolerance: float = 0.01

    def __post_init__(self) -> None:
        _require(
            set(self.floors) <= set(HEADLINE_METRICS),
            f"floors can be set for {HEADLINE_METRICS} only",
        )
        _require(self.tolerance >= 0, "tolerance must not be negative")


@dataclass(frozen=True)
class Capacity:
    """Limits on per-process memory use. None of them affects results.

    The models' distinct rows are partitioned into tasks of about `rows_per_task`, or fewer if cores would be idle.
    Training rejects inputs with more than `max_categories` distinct categorical values rather than dropping any.
    Scoring rejects models with more than `max_model_leaves` leaves, because they are sent to every task.
    """

    rows_per_task: int = 1_000_000
    max_categories: int = 1_000_000
    max_model_leaves: int = 20_000_000

    def __post_init__(self) -> None:
        _require(min(vars(self).values()) > 0, "capacities must be positive")


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for a run.

    `input_dir` contains the input tables as `<name>.parquet`, and all outputs are written under `output_dir`.
    `accounts_table` (a Parquet path) or `csv_file` (a single CSV export of any size) can replace the `accounts`
    table, and `csv_dir` (a folder of CSV exports) can replace the `landed_files` table.
    Scoring uses the latest training run or, with `gated_release`, the latest that passed the metrics gate.
    `saved_folder` rolls back to that run's folder under `models`, and `deployed_folder` selects a folder from the
    `model_files` table instead.
    `trials_dir`, if set, trains each model with the parameters of its best trial in the `tuning_trials` there.
    `stream_partitions`, if set, overrides the session's shuffle partitions for streaming queries. Spark keeps one
    state store per partition, and fixes the partition count when a query first starts.
    `spark_options` apply to the session built by the CLI and override `session.SESSION_DEFAULTS`.
    """

    input_dir: str
    output_dir: str
    accounts_table: str | None = None
    csv_file: str | None = None
    csv_dir: str | None = None
    gated_release: bool = False
    saved_folder: str | None = None
    deployed_folder: str | None = None
    trials_dir: str | None = None
    stream_partitions: int | None = None
    spark_options: dict[str, str] = field(default_factory=dict)
    project: str = "churn"
    columns: Columns = field(default_factory=Columns)
    cleaning: Cleaning = field(default_factory=Cleaning)
    segmentation: Segmentation = field(default_factory=Segmentation)
    splitting: Splitting = field(default_factory=Splitting)
    boosting: Boosting = field(default_factory=Boosting)
    tuning: Tuning = field(default_factory=Tuning)
    gate: Gate = field(default_factory=Gate)
    capacity: Capacity = field(default_factory=Capacity)

    def __post_init__(self) -> None:
        _require(
            bool(self.input_dir and self.output_dir),
            "input_dir and output_dir must not be empty",
        )
        _require(
            self.input_dir.rstrip("/") != self.output_dir.rstrip("/"),
            "output_dir must differ from input_dir, because some outputs have the names of input tables",
        )
        _require(
            not (self.accounts_table and self.csv_file),
            "set only one of accounts_table and csv_file",
        )
        _require(
            not (self.saved_folder and self.deployed_folder),
            "set only one of saved_folder and deployed_folder",
        )
        _require(
            self.stream_partitions is None or self.stream_partitions > 0,
            "stream_partitions must be positive",
        )

    def output(self, *parts: str) -> str:
        """Return the path of an output under `output_dir`."""
        return "/".join((self.output_dir.rstrip("/"), *parts))


def load_settings(path: str | Path) -> Settings:
    """Load a settings file. Raise SYS-201 if it is missing or SYS-202 if it is invalid."""
    try:
        document = json.loads(Path(path).read_text(encoding="utf-8"))
    except OSError as error:
        raise ConfigurationError(
            MISSING_SETTINGS, f"cannot open {path}: {error.strerror}"
        ) from error
    except ValueError as error:
        raise ConfigurationError(
            INVALID_SETTINGS, f"{path} is not JSON: {error}"
        ) from error
    settings = _convert_value(document, Settings, "settings")
    settings.segmentation.require_folder_names()
    return settings


def _convert_value(value: Any, target_type: Any, key_path: str) -> Any:
    """Convert a JSON value to the annotated type, reporting the key path of any invalid value."""
    origin = get_origin(target_type)
    type_args = get_args(target_type)
    if origin is UnionType:
        return None if value is None else _convert_value(value, type_args[0], key_path)
    if origin is tuple:
        _require(isinstance(value, list), f"{key_path} must be a list")
        return tuple(
            _convert_value(item, type_args[0], f"{key_path}[{index}]")
            for index, item in enumerate(value)
        )
    if origin is dict:
        _require(isinstance(value, dict), f"{key_path} must be an object")
        return {
            key: _convert_value(item, type_args[1], f"{key_path}.{key}")
            for key, item in value.items()
        }
    if is_dataclass(target_type):
        return _parse_section(value, target_type, key_path)
    if target_type is float:
        _require(
            type(value) in (int, float) and math.isfinite(value),
            f"{key_path} must be a finite number",
        )
        return float(value)
    _require(
        type(value) is target_type, f"{key_path} must be of type {target_type.__name__}"
    )
    return value


def _parse_section(value: Any, config_cls: type, key_path: str) -> Any:
    _require(isinstance(value, dict), f"{key_path} must be an object")
    hints = get_type_hints(config_cls)
    unknown_keys = sorted(set(value) - set(hints))
    _require(not unknown_keys, f"{key_path} has the unknown keys {unknown_keys}")
    kwargs = {
        key: _convert_value(item, hints[key], f"{key_path}.{key}")
        for key, item in value.items()
    }
    try:
        return config_cls(**kwargs)
    except TypeError as error:
        raise ConfigurationError(
            INVALID_SETTINGS, f"{key_path} is incomplete: {error}"
        ) from error
