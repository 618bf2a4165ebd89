"""Tests for reading CSV exports, using synthetic files that include deliberately malformed ones."""

import csv
from random import Random

import pytest

from holdfast.schema import CATEGORICAL_COLUMNS
from holdfast.sources.csv_exports import parse_export_rows, read_export
from tests.made_up import account, csv_text, landed, make_learnable_accounts
from tests.support import assert_rows, input_table, raises_fault


def parse_csv_contents(spark, **contents):
    return parse_export_rows(input_table(spark, "landed_files", landed(contents)))


@pytest.mark.parametrize(
    "dialect", [{"lineterminator": "\n"}, {"quoting": csv.QUOTE_ALL}]
)
def test_arbitrary_text_round_trips_through_csv(spark, dialect):
    rng = Random(1)
    rows = [
        {
            column: "".join(rng.choices('"",,a \\$é😀', k=rng.randint(1, 5)))
            for column in CATEGORICAL_COLUMNS
        }
        for _ in range(200)
    ]
    columns = rng.sample(CATEGORICAL_COLUMNS, len(CATEGORICAL_COLUMNS))
    parsed = parse_csv_contents(
        spark, export=csv_text(rows, columns, **dialect)
    ).select("row_no", *CATEGORICAL_COLUMNS)
    assert_rows(parsed, [(row_no, *row.values()) for row_no, row in enumerate(rows, 1)])


def test_fields_map_to_first_exact_header_match(spark):
    content = '\ufeff\n"tenure",Notes,customerID,tenure,churn\r\n3,x,A,9,Yes,surplus\n\n\r\n4.5,x\n1e1,,"NA"\n7,x,"cut'
    parsed = parse_csv_contents(spark, export=content, empty="", header="customerID\n")
    expected = [
        (1, "A", 3, None),
        (2, None, None, None),
        (3, None, 10, None),
        (4, "cut", 7, None),
    ]
    assert_rows(parsed.select("row_no", "customer_id", "tenure", "churn"), expected)


def test_trims_numbers_but_not_text(spark):
    parsed = parse_csv_contents(
        spark,
        export="customerID,MonthlyCharges,TotalCharges\n A , 7.5 , \n NA,1.0d,null",
    )
    expected = [(" A ", 7.5, " "), (" NA", None, None)]
    assert_rows(
        parsed.select("customer_id", "monthly_charges", "total_charges"), expected
    )


def test_large_file_is_split_into_partitions_and_preserves_row_order(spark, tmp_path):
    rows = make_learnable_accounts(500)
    columns = ["churn", "tenure", "customer_id"]
    path = tmp_path / "export [1].csv"
    path.write_text(
        "\ufeff\r\n" + csv_text([*rows, account("customerID")], columns),
        encoding="utf-8",
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "512")

    accounts = read_export(session, str(path))
    assert accounts.columns == ["line_no", "customer_id", "tenure", "churn"]
    assert accounts.selectExpr("spark_partition_id()").distinct().count() > 10
    actual = sorted(accounts.collect())
    assert len({row.line_no for row in actual}) == len(actual)
    assert [row.customer_id for row in actual] == [
        *(row["customer_id"] for row in rows),
        "customerID",
    ]


def test_read_export_requires_single_existing_file(spark, tmp_path):
    with raises_fault("SYS-103"):
        read_export(spark, str(tmp_path / "absent.csv"))
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(csv_text([]))
    with raises_fault("SYS-103", "csv_dir"):
        read_export(spark, str(tmp_path))
