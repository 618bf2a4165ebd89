"""Test data builders. All customers, files and requests are synthetic, and the invalid data is intentional."""

from __future__ import annotations

import csv
import hashlib
import io
import json
import math
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import cache
from random import Random
from typing import Any

from holdfast.schema import (
    ACCOUNT_COLUMNS,
    CATEGORICAL_COLUMNS,
    EXTERNAL_NAMES,
    FEATURE_VIEWS,
)
from tests.support import Record

NAN, INF = math.nan, math.inf
SEGMENTS = ("guest", "casual", "power_user")

_EDGE_CASE_IDS = (
    None,
    "",
    " ",
    "c1",
    "C1 ",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "\U0001f600",
    "\uffee",
    'o\'brien,"jr"',
)
_EDGE_CASE_VALUES = {
    "tenure": (None, -1, 999, 2**31 - 1),
    "senior_citizen": (None, 7),
    "monthly_charges": (None, NAN, INF, -INF, -0.0, -3.5, 1e300),
    "total_charges": (
        None,
        "",
        " ",
        "nan",
        "1.0d",
        "45f",
        "1,234.50",
        "-INF",
        "\xa0+75. ",
        "\t.5",
        "１２",
        "-2e1",
    ),
    "churn": (None, "", "yes", "No ", "Maybe"),
    **dict.fromkeys(CATEGORICAL_COLUMNS, (None, "", "no", "Sí", "x" * 300)),
}
_EDGE_CASE_PROBABILITIES = (
    None,
    NAN,
    -0.1,
    1.5,
    INF,
    0.0,
    1.0,
    0.4,
    0.5,
    0.7,
    0.6999999,
)


def moment(days: float = 0) -> datetime:
    return datetime(2025, 1, 1) + timedelta(days=days)


def account(customer_id: str | None, **overrides: Any) -> Record:
    """Build an account record from default values and the given overrides."""
    defaults = {
        "senior_citizen": 0,
        "tenure": 10,
        "monthly_charges": 50.0,
        "total_charges": "500",
        "churn": "No",
    }
    return {
        "customer_id": customer_id,
        **dict.fromkeys(CATEGORICAL_COLUMNS, "No"),
        **defaults,
        **overrides,
    }


def update(
    update_id: int, customer_id: str | None, day: float, **overrides: Any
) -> Record:
    return account(
        customer_id,
        update_id=update_id,
        changed_at=moment(day),
        arrived_at=moment(day),
        **overrides,
    )


def add_row_numbers(rows: Sequence[Record], column: str = "line_no") -> list[Record]:
    return [{**row, column: row_number} for row_number, row in enumerate(rows, 1)]


def make_learnable_accounts(n_rows: int, seed: int = 0) -> list[Record]:
    """Generate valid accounts whose churn depends only on contract, monthly charges and internet service."""
    rng, rows = Random(seed), []
    for i in range(n_rows):
        tenure = rng.randint(*rng.choice([(0, 4), (5, 24), (25, 72)]))
        price = round(rng.uniform(20, 120), 2)
        row = account(
            f"C{i}",
            tenure=tenure,
            monthly_charges=price,
            senior_citizen=rng.randint(0, 1),
        )
        row |= {column: rng.choice(["Yes", "No"]) for column in CATEGORICAL_COLUMNS}
        row["total_charges"] = f"{tenure * price:.2f}" if tenure else " "
        row["contract"] = rng.choice(["Month-to-month", "Two year"])
        row["internet_service"] = rng.choice(["Fiber optic", "DSL", "No"])
        margin = 2.5 * (row["contract"] == "Month-to-month") + 2.5 * (
            row["internet_service"] == "Fiber optic"
        )
        row["churn"] = (
            "Yes"
            if rng.random() < 1 / (1 + math.exp(4 - margin - price / 60))
            else "No"
        )
        rows.append(row)
    return add_row_numbers(rows)


def csv_text(
    rows: Sequence[Record], columns: Sequence[str] = ACCOUNT_COLUMNS, **dialect: Any
) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, **dialect)
    writer.writerow(EXTERNAL_NAMES.get(column, column) for column in columns)
    writer.writerows([row.get(column) for column in columns] for row in rows)
    return buffer.getvalue()


def landed(contents: dict[str, str]) -> list[Record]:
    return [
        {"file_path": path, "landed_at": moment(), "content": text}
        for path, text in contents.items()
    ]


def make_manifest_rows(contents: dict[str, str]) -> list[Record]:
    return [
        {
            "file_path": path,
            "source_url": f"https://example.org/{path}",
            "sha256": hashlib.sha256(data).hexdigest(),
        }
        for path, data in zip(contents, map(str.encode, contents.values()))
    ]


def make_feature_row(row: Record) -> Record:
    """Convert an account record to a feature row for a scoring request."""
    payload = {**row, "total_charges": None if row["tenure"] == 0 else 123.45}
    sanitized = {
        name: None if isinstance(v, float) and not math.isfinite(v) else v
        for name, v in payload.items()
    }
    return {
        EXTERNAL_NAMES[column]: sanitized[column]
        for column in ACCOUNT_COLUMNS
        if column != "churn"
    }


def make_request(request_id: int, body: Any, **overrides: Any) -> Record:
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    defaults = {
        "received_at": moment(),
        "caller": "desk",
        "content_type": "application/json",
    }
    return {"request_id": request_id, **defaults, "body": text, **overrides}


def make_tree(leaves: Sequence[float], **splits: float | str) -> Record:
    """Build a serialized tree whose splits compare a feature with a numeric threshold or a string category."""
    conditions = (
        (name, None, value) if isinstance(value, str) else (name, value, None)
        for name, value in splits.items()
    )
    return {
        "splits": [
            dict(zip(("feature", "threshold", "category"), cond)) for cond in conditions
        ],
        "leaves": list(leaves),
    }


def make_model_file(name: str, *trees: Record, bias: float | None = 0.0) -> Record:
    return {"file_path": f"{name}/model.cb", "bias": bias, "trees": list(trees)}


def _random_customer_id(rng: Random, n_ids: int) -> str | None:
    """Sample a customer ID, skewed so that one hot key accounts for about a third of all rows."""
    return rng.choices(
        ["HOT", rng.choice(_EDGE_CASE_IDS), f"C{rng.randrange(n_ids)}"], [34, 5, 61]
    )[0]


def _random_probability(rng: Random, decimals: int = 4) -> float | None:
    return (
        rng.choice(_EDGE_CASE_PROBABILITIES)
        if rng.random() < 0.2
        else round(rng.random(), decimals)
    )


def _make_dirty_accounts(rng: Random, n_rows: int, n_ids: int) -> list[Record]:
    rows = make_learnable_accounts(n_rows, rng.randrange(1000))
    for row in rows:
        row["customer_id"] = _random_customer_id(rng, n_ids)
        row |= {
            column: rng.choice(values)
            for column, values in _EDGE_CASE_VALUES.items()
            if rng.random() < 0.06
        }
    return rows


def _add_duplicates(rng: Random, rows: list[Record], id_column: str) -> list[Record]:
    rows = add_row_numbers(rows, id_column)
    return rows + rng.choices(rows, k=len(rows) // 8)


def _make_updates(rng: Random) -> list[Record]:
    rows = _make_dirty_accounts(rng, 400, 300)
    for row in rows:
        day = rng.randrange(150)
        row |= {
            "changed_at": moment(day),
            "arrived_at": moment(day + rng.choice([0, 0, 1, 30])),
        }
        row["payment_method"] = rng.choice([row["payment_method"]] * 9 + ["Wallet"])
    return _add_duplicates(rng, rows, "update_id")


def _make_score_log(rng: Random) -> list[Record]:
    rows = [
        {
            "customer_id": _random_customer_id(rng, 150),
            "segment": rng.choice([*SEGMENTS * 4, "Guest"]),
            "scored_at": moment(day),
            "logged_at": moment(day + rng.choice([0, 1 / 24, 1 / 23, 40])),
            "p_activity": _random_probability(rng),
            "p_profile": _random_probability(rng),
        }
        for day in rng.choices([*range(59), *range(90, 150)], k=700)
    ]
    return _add_duplicates(rng, rows, "score_id")


def _make_holdout_scores(rng: Random) -> list[Record]:
    rows = []
    # Use 15 decimals or 1 so that no mean lands on a rounding tie, where either output score would be valid.
    for run_tag, decimals in [("fine", 15), ("tied", 1)] * 250:
        case = {
            "run_tag": run_tag,
            "segment": rng.choice(SEGMENTS),
            "split_name": rng.choice(["val", "test"]),
        }
        case |= {
            "customer_id": _random_customer_id(rng, 900),
            "label": rng.choice([0, 0, 0, 0, 1, 1, 1, 2, None]),
        }
        for view in rng.choice(
            [FEATURE_VIEWS] * 5 + [["activity"], ["profile", "profile", "other"]]
        ):
            rows.append(
                {
                    **case,
                    "feature_view": view,
                    "probability": _random_probability(rng, decimals),
                }
            )
    singleton = {
        "run_tag": "lone",
        "feature_view": "activity",
        "customer_id": "C1",
        "probability": 0.3,
    }
    for segment, split_name, label in [
        ("a", "val", 0),
        ("a", "test", 0),
        ("b", "test", 1),
        ("c", "val", 1),
    ]:
        rows.append(
            {**singleton, "segment": segment, "split_name": split_name, "label": label}
        )
    return add_row_numbers(rows + rng.choices(rows, k=50), "holdout_id")


def _make_csv_files(rng: Random) -> dict[str, str]:
    def make_rows(n_rows: int) -> list[Record]:
        return [
            {**row, "churn": rng.choice(["Yes", "No"])}
            for row in _make_dirty_accounts(rng, n_rows, 200)
        ]

    shuffled_columns = rng.sample([*ACCOUNT_COLUMNS, "Notes"], len(ACCOUNT_COLUMNS) + 1)
    return {
        "plain.csv": csv_text(make_rows(150), lineterminator="\n"),
        "Quoted.csv": "\ufeff\r\n"
        + csv_text(make_rows(30), shuffled_columns, quoting=csv.QUOTE_ALL),
        "narrow.csv": csv_text(
            make_rows(30),
            ["churn", "total_charges", "monthly_charges", "tenure", "customer_id"],
        ),
        "spaced.csv": csv_text(make_rows(30), lineterminator="\n\n").rstrip("\n"),
        "cut.csv": csv_text(make_rows(5), quoting=csv.QUOTE_ALL)[:-40],
        "lacking.csv": csv_text(
            [account("A", churn="?")], ["tenure", "churn", "contract"]
        ),
        "mislabelled.csv": csv_text(
            [account("A", churn="yes"), account("B", churn="NA"), account("customerID")]
        ),
        "label on a repeat.csv": csv_text(
            [account("customerID"), account("customerID", churn="Maybe")]
        ),
        "header.csv": csv_text([]),
        "empty.csv": "",
        "tampered.csv": csv_text(make_rows(3)),
        "unlisted.csv": csv_text(make_rows(3)),
    }


def _make_requests(rng: Random) -> list[Record]:
    bodies: list[Any] = [
        None,
        "",
        "7",
        "[]",
        "null",
        '{"segment": "guest"',
        '{"segment": "guest"} {}',
        {},
    ]
    for _ in range(90):
        rows = [
            make_feature_row(row)
            for row in _make_dirty_accounts(rng, rng.choice([1, 1, 2, 12]), 2000)
        ]
        rows[0] |= rng.choice(
            [{}] * 8
            + [{"tenure": 4.5}, {"TotalCharges": "12"}, {"gender": 1}, {"tenure": True}]
        )
        columnar = {
            name: [row[name] for row in rows]
            for name in rng.sample(sorted(rows[0]), 15)
        }
        features = rng.choice(
            [rows] * 6
            + [columnar] * 4
            + [[], [*rows, None], {**columnar, "tenure": [1] * 5}]
        )
        bodies.append(
            {
                "segment": rng.choice([*SEGMENTS * 5, None, "Casual", 3]),
                "features": features,
            }
        )
    content_types = ["application/json"] * 12 + [None, "application/JSON"]
    rows = [
        make_request(
            0,
            body,
            caller=rng.choice(["desk", "app", None]),
            content_type=rng.choice(content_types),
        )
        for body in bodies
    ]
    return _add_duplicates(rng, rows, "request_id")


def _make_model_files(rng: Random) -> list[Record]:
    def make_trees() -> list[Record]:
        splits = {
            "tenure": 12.0,
            "monthly_charges": 70.0,
            "avg_monthly_spend": 60.0,
            "total_charges": 0.0,
        }
        splits |= {
            "services_subscribed": 4.0,
            "contract": "Two year",
            "gender": "",
            "customer_id": "HOT",
        }
        splits |= {"no_such_input": 1.0, "partner": 0.5, "senior_citizen": "1"}
        return [
            make_tree(
                [rng.gauss(0, 0.8) for _ in range(2**depth)],
                **dict(rng.sample(sorted(splits.items()), depth)),
            )
            for depth in (0, 1, 3, 6, 6)
        ]

    names = "casual_activity casual_profile power_user_activity power_user_extra Guest_activity scratch old/guest_x"
    return [
        *(
            make_model_file(f"live/{name}", *make_trees(), bias=0.1)
            for name in names.split()
        ),
        make_model_file("live/guest_activity", *make_trees(), bias=None),
        make_model_file("candidate/guest_profile", *make_trees()),
        make_model_file("candidate/casual_profile", bias=0.9),
        {"file_path": "live/guest_profile/model.cb", "bias": 0.0},
        {"file_path": "live/guest_profile/Model.cb", "bias": 0.0, "trees": []},
    ]


def _make_reports(rng: Random) -> list[Record]:
    def sample_metric() -> float | None:
        return rng.choice([0.75, 0.755, 0.76, 0.7] * 6 + [0.2, 0.9, None, NAN, INF])

    rows = []
    for run_id in range(1, 21):
        baseline = rng.choice([1, 1, run_id - 1, run_id, 99, None])
        for segment, view in rng.sample(
            [(s, v) for s in SEGMENTS[:2] for v in FEATURE_VIEWS], rng.randint(3, 4)
        ):
            importances = [
                {"feature": rng.choice(["a", "b", None]), "importance": sample_metric()}
                for _ in range(7)
            ]
            curve = [
                rng.choice([round(rng.random(), 2)] * 9 + [None, NAN, INF])
                for _ in range(140)
            ]
            row = {
                "run_id": run_id,
                "baseline_run_id": rng.choice([baseline] * 9 + [2]),
                "segment": segment,
            }
            row |= {
                "feature_view": view,
                "trained_at": moment(run_id + rng.randint(0, 1)),
            }
            row |= {
                "roc_auc": sample_metric(),
                "pr_auc": sample_metric(),
                "f1": sample_metric(),
            }
            row["n_test"] = rng.choice([701, 997, 701, 0, -5, None])
            row["importances"] = rng.choice(
                [importances, [None, *importances[:3]], [], None]
            )
            row["val_auc"] = rng.choice(
                [curve, curve[:9], [NAN] * 60 + curve, [0.5] * 50 + [0.6], [None], None]
            )
            rows.append(row)
    return add_row_numbers(rows, "report_id")


def _make_trials(rng: Random) -> list[Record]:
    rows = []
    for study_id in rng.choices([1, 1, 2, 3, 4, 5], k=90):
        row = {
            "study_id": study_id,
            "model_name": "casual_activity",
            "iterations": rng.choice([5, 300, 900, None]),
        }
        row |= {
            "learning_rate": rng.choice([0.0, 0.01, 0.05, NAN]),
            "depth": rng.randint(4, 10),
        }
        row |= {"l2_leaf_reg": rng.uniform(1, 10), "random_strength": rng.random()}
        rows.append(
            row
            | {
                name: _random_probability(rng, 1)
                for name in ("val_precision", "val_recall", "val_f1")
            }
        )
    return add_row_numbers(
        [*rows, {"study_id": 6, "model_name": "crashed"}], "trial_id"
    )


@cache
def awkward_tables() -> dict[str, list[Record]]:
    """Build a small, shuffled version of each input table, with nulls, ties, duplicates, non-finite values and a hot key."""
    rng = Random(7)
    files = _make_csv_files(rng)
    manifest_files = {
        path: text for path, text in files.items() if path != "unlisted.csv"
    }
    bounds = [
        ("one", "late", 25, None),
        ("one", "early", 0, 30),
        ("two", "reversed", 9, 3),
        ("two", "zero", 0, 0),
    ]
    tables = {
        "accounts": _make_dirty_accounts(rng, 1500, 2000),
        "account_updates": _make_updates(rng),
        "landed_files": landed(files),
        "file_manifest": [
            *make_manifest_rows(manifest_files | {"tampered.csv": "before"}),
            {"file_path": "never landed.csv"},
        ],
        "scoring_requests": _make_requests(rng),
        "model_files": _make_model_files(rng),
        "segment_bounds": add_row_numbers(
            [
                dict(zip(("scheme", "segment", "min_tenure", "max_tenure"), bound))
                for bound in bounds
            ],
            "bound_no",
        ),
        "score_log": _make_score_log(rng),
        "holdout_scores": _make_holdout_scores(rng),
        "model_reports": _make_reports(rng),
        "tuning_trials": _make_trials(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
