"""Tests for the boosted-tree learner and the model format."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from holdfast.learning.model import InputBatch, Split, Tree, TreeModel, sigmoid
from holdfast.session import materialize
from tests.made_up import INF, NAN, make_learnable_accounts, make_tree
from tests.support import input_table, expected_ranking_metrics

N_ROWS = 4000
FEATURES = ("monthly_charges", "contract", "internet_service", "gender")


@pytest.fixture(scope="module")
def rows(spark):
    accounts = input_table(spark, "accounts", make_learnable_accounts(N_ROWS))
    split_expr = "CASE line_no % 5 WHEN 0 THEN 'test' WHEN 1 THEN 'val' ELSE 'train' END AS split_name"
    return materialize(
        accounts.selectExpr(
            *FEATURES, "'one' AS segment", split_expr, "int(churn = 'Yes') AS churn"
        )
    )


def part(df, split_name):
    (batch,) = (
        df.filter(F.col("split_name") == split_name)
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    return InputBatch(batch), batch["churn"].to_numpy()


def test_split_outcomes_determine_leaf_index():
    trees = [
        make_tree([0.0, 1.0, 2.0, 3.0], tenure=5.0, contract="Two year"),
        make_tree([0.25]),
        make_tree([0, 9], unknown=0.0),
    ]
    model = TreeModel.from_document({"bias": -1.0, "trees": trees})
    features = {
        "tenure": [5.0, 6.0, None, INF, NAN],
        "contract": ["two year", None, "Two year", "Two year", ""],
    }
    margins = np.array([0, 1, 2, 3, 0]) - 0.75
    assert model.probabilities(InputBatch(pa.record_batch(features))) == pytest.approx(
        sigmoid(margins)
    )
    assert (
        TreeModel.from_document(model.to_document()).to_document()
        == model.to_document()
    )


def test_computes_leaf_indices_for_trees_of_mixed_depth():
    inputs = InputBatch(pa.record_batch({"tenure": [0.0, 2.0, 20.0, None]}))
    splits = [Split("tenure", level + 0.5, None) for level in range(10)]
    trees = [Tree(tuple(splits[:depth]), np.zeros(1 << depth)) for depth in (1, 10, 0)]
    assert inputs.positions(trees).tolist() == [
        [0, 1, 1, 0],
        [0, 3, 1023, 0],
        [0, 0, 0, 0],
    ]
    assert inputs.positions(trees[2:]).tolist() == [[0, 0, 0, 0]]


def make_labelled_accounts(spark, segment, margins, **features):
    """Build accounts with labels sampled from the given log odds and a 60/20/20 train/val/test split."""
    rng = np.random.default_rng(1)
    columns = {
        "segment": [segment] * len(margins),
        "split_name": rng.choice(
            ["train", "val", "test"], len(margins), p=[0.6, 0.2, 0.2]
        ),
        "churn": (rng.random(len(margins)) < sigmoid(margins)).astype(np.int32),
    }
    return spark.createDataFrame(pa.table(columns | features))


def held_out_auc(fit_result, accounts):
    inputs, labels = part(accounts, "test")
    return expected_ranking_metrics(fit_result.model.probabilities(inputs), labels)[0]
