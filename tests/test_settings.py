"""Tests for settings files, error codes and feature views. These do not require Spark."""

import json
import pickle
from dataclasses import replace
from pathlib import Path

import pytest

from holdfast.errors import PipelineFault, SchemaValidationFault
from holdfast.schema import FEATURE_VIEWS, view_inputs
from holdfast.settings import Segment, Settings, load_settings
from tests.support import raises_fault

DIR_SETTINGS = {"input_dir": "in", "output_dir": "out"}


def load(tmp_path, document):
    path = tmp_path / "settings.json"
    path.write_text(document if isinstance(document, str) else json.dumps(document))
    return load_settings(path)


def test_example_settings_match_defaults():
    example = load_settings(Path(__file__).parents[1] / "settings.example.json")
    assert replace(example, **DIR_SETTINGS) == Settings(**DIR_SETTINGS)


def test_overrides_preserve_other_defaults(tmp_path):
    segments = [
        {"name": "new", "minimum": 0, "maximum": 9},
        {"name": "old", "minimum": 10},
    ]
    settings = load(
        tmp_path,
        {
            **DIR_SETTINGS,
            "segmentation": {"segments": segments},
            "boosting": {"depth": 4},
        },
    )
    assert settings.segmentation.segments == (Segment("new", 0, 9), Segment("old", 10))
    assert (settings.boosting.depth, settings.boosting.iterations) == (4, 500)


def test_missing_file_and_empty_segmentation_raise_sys_201(tmp_path):
    with raises_fault("SYS-201"):
        load_settings(tmp_path / "nowhere.json")
    with raises_fault("SYS-201"):
        load(tmp_path, {**DIR_SETTINGS, "segmentation": {"segments": []}})


@pytest.mark.parametrize(
    ("document", "complaint"),
    [
        ("{", "not JSON"),
        ([], "must be an object"),
        ({"input_dir": "in"}, "output_dir"),
        ({"input_dir": "in", "output_dir": "in/"}, "must differ"),
        ({**DIR_SETTINGS, "bosting": {}}, "bosting"),
        ({**DIR_SETTINGS, "boosting": {"depth": "6"}}, "boosting.depth"),
        ({**DIR_SETTINGS, "boosting": {"iterations": True}}, "boosting.iterations"),
        (
            {**DIR_SETTINGS, "splitting": {"test_share": 0.5, "val_share": 0.5}},
            "leave rows",
        ),
        ({**DIR_SETTINGS, "gate": {"floors": {"accuracy": 0.5}}}, "floors"),
        (
            {**DIR_SETTINGS, "cleaning": {"renamed_fields": {"id": "Id"}}},
            "renamed_fields",
        ),
        (
            {
                **DIR_SETTINGS,
                "segmentation": {"segments": [{"name": "../up", "minimum": 0}]},
            },
            "folder names",
        ),
    ],
)
def test_invalid_settings_raise_sys_202_with_context(tmp_path, document, complaint):
    with raises_fault("SYS-202", complaint):
        load(tmp_path, document)


def test_error_is_picklable_and_provides_structured_record():
    assert pickle.loads(
        pickle.dumps(SchemaValidationFault("SYS-102", "line 3"))
    ).record() == {
        "error_code": "SYS-102",
        "error_type": "SchemaValidationFault",
        "message": "Schema mapping violation detected",
        "context": "line 3",
    }
    assert (
        PipelineFault("SYS-999", "").record()["message"] == "Unregistered system error"
    )


def test_feature_views_are_disjoint():
    assert not set(FEATURE_VIEWS["activity"]) & set(FEATURE_VIEWS["profile"])


def test_view_inputs_preserves_order_and_requires_at_least_one_column():
    assert view_inputs("activity", ["contract", "gender", "tenure"]) == (
        "tenure",
        "contract",
    )
    with raises_fault("SYS-101"):
        view_inputs("profile", ["tenure"])
    with raises_fault("SYS-202", "activity"):
        view_inputs("billing", ["tenure"])
