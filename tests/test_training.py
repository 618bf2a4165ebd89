"""Tests for the training, retraining and tuning jobs, and for model quality on the sample tables."""

import json
import math
import threading
from dataclasses import replace

import pandas as pd
import pytest
from holdfast.learning.model import Ensemble, ModelKey, TreeModel
from holdfast.operators.cleaning import clean_accounts
from holdfast.queries import runs
from holdfast.queries.evaluation_sql import EVALUATE_MODELS
from holdfast.queries.training_sql import SPLIT_CLASS_WEIGHTS
from holdfast.settings import Capacity
from holdfast.sources.model_store import save_ensemble
from tests.made_up import make_learnable_accounts
from tests.support import input_table, raises_fault, run_sql


def get_split_class_weights(data_dir):
    return run_sql(data_dir, SPLIT_CLASS_WEIGHTS).to_pandas().set_index("segment")


@pytest.fixture(scope="module")
def sample(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def clean(spark):
    return clean_accounts(input_table(spark, "accounts", make_learnable_accounts(600)))


def test_save_ensemble_rejects_model_keys_that_do_not_round_trip(spark, tmp_path):
    ambiguous_ensemble = Ensemble({ModelKey("guest", "two_words"): TreeModel(0.0, ())})
    with raises_fault("SYS-302", "differ"):
        save_ensemble(spark, ambiguous_ensemble, str(tmp_path), "run", Capacity())
