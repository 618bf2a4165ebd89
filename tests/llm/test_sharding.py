"""Tests for stratified interleaving of documents into shards."""

import pandas as pd

from holdfast.llm.sharding import assign_shards, write_shards
from tests.llm.made_up import documents
from tests.support import assert_rows


def test_shards_are_stratified_and_independent_of_input_order_and_partitioning(spark):
    sources = ["hot"] * 700 + ["b"] * 200 + [None] * 100 + ["rare"] * 3
    rows = [
        (doc_id, f"text {doc_id % 50}", source) for doc_id, source in enumerate(sources)
    ]
    layout_df = assign_shards(documents(spark, rows), 7)
    layout_pdf = layout_df.toPandas().fillna({"source": "null"})
    assert sorted(layout_pdf.doc_id) == list(range(1003)) and set(
        layout_pdf.shard.value_counts()
    ) == {143, 144}
    assert all(
        sorted(shard.slot) == list(range(len(shard)))
        for _, shard in layout_pdf.groupby("shard")
    )
    assert (
        pd.crosstab(layout_pdf.shard, layout_pdf.source)
        - layout_pdf.source.value_counts() / 7
    ).abs().max(axis=None) < 1.5
    assert (
        abs(
            layout_pdf[layout_pdf.source == "hot"][["doc_id", "shard"]]
            .corr()
            .iloc[0, 1]
        )
        < 0.15
    )

    assert_rows(assign_shards(documents(spark, rows[::-1]).coalesce(1), 7), layout_df)
    assert (
        assign_shards(documents(spark, rows), 7, seed=1).exceptAll(layout_df).count()
        > 900
    )


def test_write_shards_round_trips_edge_case_rows(spark, odd, tmp_path):
    write_shards(odd, str(tmp_path / "shards"), 4, run_rows=5)
    shards_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(shards_df.select("document.*"), odd)
    assert shards_df.select("shard", "slot").distinct().count() == odd.count()


def test_assign_shards_handles_fewer_rows_than_shards(spark, empty):
    small_df = documents(spark, [(1, "a", None), (2, "b", None)])
    assert_rows(assign_shards(small_df, 24).select("shard", "slot"), [(0, 0), (12, 0)])
    assert assign_shards(empty, 24).isEmpty()
