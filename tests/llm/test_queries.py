"""Tests for the built-in corpus queries and the corpus pipeline, using the sample tables."""

import hashlib
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from holdfast.llm import queries, queries_sql
from holdfast.llm.personal_data.spans import find_base_spans
from tests.llm.made_up import documents, junk, make_numbered_documents, prose
from tests.support import assert_rows


@pytest.fixture(scope="module")
def sample(samples):
    return str(samples / "sf0.01")


def run_and_join_inputs(query, spark, data_dir):
    """Run the query, assert that it returns exactly one row per document, and join the text and labels."""
    inputs, labels = (
        pd.read_parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    rows = query(spark, data_dir).toPandas().sort_values("doc_id")
    assert list(rows.doc_id) == sorted(inputs.doc_id)
    return rows.merge(inputs[["doc_id", "text"]]).merge(labels, how="left")


@pytest.mark.parametrize("name", ["benchmark_leaks", "language_model_scores"])
def test_query_matches_reference_sql(spark, sample, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    actual = getattr(queries, name)(spark, sample)
    assert actual.columns == expected.column_names and len(expected)
    assert_rows(actual, expected)


def test_quality_scores_predict_held_out_labels(spark, sample):
    rows = run_and_join_inputs(queries.quality_scores, spark, sample)
    assert list(rows.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in rows.doc_id
    ]
    assert (rows.predicted == (rows.score >= 0.3)).all()
    holdout = rows[rows.held_out].dropna(subset="quality")
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() > 0.9


def test_predicted_low_quality_rate_matches_training_labels(spark, tmp_path):
    texts = [" ".join(map(str, range(1000, 1001 + doc_id))) for doc_id in range(100)]
    make_numbered_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    holdout_ids = [
        doc_id for doc_id in range(100) if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    train_ids = [doc_id for doc_id in range(100) if doc_id not in holdout_ids]
    labels = (
        dict.fromkeys(holdout_ids + train_ids[:2], 0)
        | dict.fromkeys(train_ids[-18:], 1)
        | {train_ids[2]: None}
    )
    spark.createDataFrame(labels.items(), "doc_id BIGINT, quality INT").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    predictions_df = queries.quality_scores(spark, str(tmp_path)).select(
        "doc_id", "predicted"
    )
    assert_rows(predictions_df, [(doc_id, int(doc_id >= 10)) for doc_id in range(100)])


def test_quality_verdicts_match_labels_for_documents_passing_base_rules(spark, sample):
    verdicts = (
        run_and_join_inputs(queries.quality_verdicts, spark, sample)
        .query("not base_failed")
        .dropna(subset="quality")
    )
    assert (verdicts.kept == verdicts.quality).groupby(
        verdicts.quality
    ).mean().min() > 0.95


def test_shard_layout_is_balanced_and_reports_record_sizes_and_checksums(spark, sample):
    rows = run_and_join_inputs(queries.shard_layout, spark, sample)
    records = [text.encode() for text in rows.text]
    assert list(zip(rows["size"], rows.text_crc32)) == [
        (len(data) + 8, zlib.crc32(data)) for data in records
    ]
    assert set(rows.shard) == set(range(24)) and np.ptp(rows.shard.value_counts()) <= 1


def test_personal_data_report_hashes_and_counts_base_spans(spark, sample):
    rows = run_and_join_inputs(queries.personal_data_report, spark, sample)
    for row in rows.itertuples():
        base_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in find_base_spans(row.text)
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(base_spans)
        assert set(base_spans) <= set(row.spans.split(","))
    assert 0 < (rows.spans != "").mean() < 0.2


def write_reference_tables(data_dir, high_quality_ids, benchmark_text):
    pd.DataFrame({"doc_id": high_quality_ids, "quality": 1}).to_parquet(
        data_dir / "labels.parquet"
    )
    pd.DataFrame({"item_id": [0], "text": benchmark_text}).to_parquet(
        data_dir / "benchmark.parquet"
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    benchmark_text = prose(999, 20)
    valid_rows = [(i, prose(i, 100), "a" if i < 4 else None) for i in range(20)]
    rejected_texts = [
        None,
        junk(0),
        prose(5, 10),
        valid_rows[6][1].replace("b", "B"),
        f"{prose(50)} {benchmark_text}",
    ]
    corpus_df = documents(
        spark,
        [
            *valid_rows,
            valid_rows[0],
            *((100 + i, text, "a") for i, text in enumerate(rejected_texts)),
        ],
    )
    corpus_df.write.parquet(f"{tmp_path}/documents.parquet")
    write_reference_tables(tmp_path, range(15), benchmark_text)

    result = corpus_pipeline.run(spark, str(tmp_path)).toPandas().sort_values("start")
    # Source "a" is capped at three epochs, which leaves room for eight of the other sixteen documents.
    assert list(result.doc_id[:12]) == sorted([*range(4)] * 3) and len(result) == 20
    assert (
        result.doc_id[12:].is_unique
        and result.doc_id.is_monotonic_increasing
        and result.doc_id.max() < 20
    )
    assert list(result.start) == list(result.n_tokens.cumsum() - result.n_tokens)
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.ENCODING_VOCABULARY)
    )
    encoded = (
        tokenizer.encode(valid_rows[doc_id][1], add_special_tokens=False).ids
        for doc_id in result.doc_id
    )
    assert list(result.ids_crc32) == [
        zlib.crc32(np.array([*ids, 2], "<u4")) for ids in encoded
    ]


@pytest.mark.parametrize("table", ["odd", "empty"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_only_input_rows_for_edge_case_and_empty_tables(
    spark, request, tmp_path, table, name
):
    docs_df = request.getfixturevalue(table)
    stage = dict(corpus_pipeline.STAGES)[name]
    write_reference_tables(tmp_path, range(24, 60), prose(5))
    result_df = stage(spark, docs_df, str(tmp_path))
    if stage is corpus_pipeline.encode:
        assert_rows(result_df.select("doc_id"), docs_df.select("doc_id"))
    else:
        rows = set(result_df.collect())
        assert (
            result_df.dtypes == docs_df.dtypes
            and rows <= set(docs_df.collect())
            and bool(rows) == (table == "odd")
        )
