"""Tests for settings that customize the jobs: input table, segments, models and parameters."""

from dataclasses import replace

import numpy as np
import pytest
from holdfast.queries import scoring, segments
from holdfast.settings import Segment, Segmentation
from tests.made_up import account, make_learnable_accounts, add_row_numbers, update
from tests.support import assert_rows, deliver, input_table

PRICE_TIERS = Segmentation((Segment("cheap", 0, 70), Segment("dear", 70)), "price")


@pytest.fixture(scope="module")
def accounts(spark):
    return input_table(
        spark,
        "accounts",
        [*make_learnable_accounts(599), account(None, line_no=0, monthly_charges=70.0)],
    )


def test_segment_migration_uses_configured_segments(spark, settings):
    deliver(
        settings.input_dir,
        accounts=add_row_numbers([account("A")]),
        account_updates=[update(1, "A", 1, tenure=12)],
    )
    custom_settings = replace(
        settings,
        segmentation=Segmentation((Segment("first year", 0, 11), Segment("later", 12))),
    )
    assert_rows(
        segments.segment_migration(spark, settings.input_dir),
        [("casual", "casual", 1, 1)],
    )
    assert_rows(
        segments.segment_migration(spark, settings.input_dir, custom_settings),
        [("first year", "later", 1, 1)],
    )


def test_scoring_returns_status_for_every_row_without_models_or_bounds(spark, settings):
    deliver(
        settings.input_dir,
        accounts=add_row_numbers([account("A")] * 2),
        model_files=[],
        segment_bounds=[],
    )
    status_df = scoring.score_supplied_table(spark, settings.input_dir).select(
        "line_no", "status"
    )
    assert_rows(status_df, [(1, "no_segment"), (2, "no_segment")])
