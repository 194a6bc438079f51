"""Tests for schema drift: loading files whose headers differ from the declared schema and from each other."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfline.jobs.transfer import load_drifted_files
from shelfline.jobs.workspace import Workspace
from shelfline.sources.column_reports import profile_columns
from shelfline.sources.drift import read_drifted_csv
from shelfline.sources.files import write_parquet
from tests.builders import values


def test_reads_each_file_with_its_own_header_without_data_loss(spark, tmp_path, caplog):
    source_dir = tmp_path / "landing" / "supplier_quotes.csv"
    (source_dir / "late").mkdir(parents=True)
    (source_dir / "one [1].csv").write_text(
        '﻿product_id,supplier_id,pack.size,note\r\n007,S1,4,""\r\n007,S1,4,""\r\n'
    )
    (source_dir / "late" / "two.csv").write_text(
        ',Note,pack.size,Product_ID\n0," a ""b""\nc",1.5,軽量\n'
    )
    (source_dir / "blank.csv").write_text("")
    workspace = Workspace(spark, str(tmp_path / "landing"), str(tmp_path / "out"))
    load_drifted_files(workspace, "drifted")
    report_df = load_drifted_files(workspace, "drifted")["schema_drift"]
    assert values(report_df, *report_df.columns[1:]) == [
        ("Note", "extra", "text", 3, 3, 2),
        ("_c0", "extra", "integer", 3, 1, 1),
        ("alt_unit_cost", "missing", "number", 3, 0, 0),
        ("pack.size", "extra", "number", 3, 3, 2),
        ("product_id", "present", "text", 3, 3, 2),
        ("supplier_id", "partial", "text", 3, 2, 1),
    ]
    assert values(
        spark.table("drifted.supplier_quotes"), "product_id", "`pack.size`", "note"
    ) == [
        *[("007", 4, "")] * 2,
        ("軽量", Decimal("1.5"), ' a "b"\nc'),
    ]
    assert all(
        f"column {name};" in caplog.text
        for name in ("alt_unit_cost", "supplier_id", "pack.size")
    )


def test_large_file_is_split_across_tasks_and_uses_first_line_as_header(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "10k",
            "spark.sql.files.openCostInBytes": "1k",
        }
    )
    (tmp_path / "large.csv").write_text(
        "supplier_id,product_id\n" + "".join(f"S1,P{n}\n" for n in range(20_000))
    )
    df = read_drifted_csv(spark, str(tmp_path / "large.csv"), "supplier_quotes").rows
    assert df.select(spark_partition_id()).distinct().count() > 10
    assert values(df.groupBy("supplier_id").count(), "supplier_id", "count") == [
        ("S1", 20_000)
    ]


def test_rejects_duplicate_column_names_in_header(spark, tmp_path):
    (tmp_path / "twice.csv").write_text("product_id,PRODUCT_ID\nP1,P2\n")
    with pytest.raises(ValueError, match="names a column twice"):
        read_drifted_csv(spark, str(tmp_path), "supplier_quotes")


def test_files_with_different_headers_are_read_in_place(spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        'product_id,alt_unit_cost\r\nP1,1.5\r\n"P,2",+2\r\n"",\r\n'
    )
    (tmp_path / "two.csv").write_text("alt_unit_cost,supplier_id,product_id\n3,,P3 \n")
    df = read_drifted_csv(spark, str(tmp_path), "supplier_quotes").rows
    assert {"one.csv", "two.csv"} <= {
        file.rpartition("/")[2] for file in df.inputFiles()
    }
    assert values(df, "product_id", "alt_unit_cost") == [
        ("", None),
        ("P,2", 2),
        ("P1", 1.5),
        ("P3 ", 3),
    ]
    assert values(df.filter("alt_unit_cost > 1.5"), "product_id") == ["P,2", "P3 "]


def test_keeps_data_row_identical_to_header(spark, tmp_path):
    (tmp_path / "one.csv").write_text("product_id\nproduct_id\n")
    (tmp_path / "two.csv").write_text("supplier_id,product_id\nS1,P1\n")
    assert values(
        read_drifted_csv(spark, str(tmp_path), "supplier_quotes").rows, "product_id"
    ) == ["P1", "product_id"]


def test_distinct_counts_avoid_expand_operator(spark):
    df = spark.createDataFrame(
        [("x", "x", 1), ("x", "", None), (None, "y", 1)], "a string, b string, n int"
    )
    report_df = profile_columns(df, dict.fromkeys(df.columns, "present"))
    assert "Expand" not in report_df._jdf.queryExecution().toString()
    counts = values(
        report_df, "column_name", "row_count", "filled_rows", "distinct_values"
    )
    assert counts == [("a", 3, 2, 1), ("b", 3, 3, 3), ("n", 3, 2, 1)]


def count_file_scans(df, file_format: str) -> int:
    return (
        df._jdf.queryExecution().sparkPlan().toString().count(f"FileScan {file_format}")
    )


def test_files_with_different_headers_are_read_in_one_scan(spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        'product_id,alt_unit_cost\nP1,1.5\nP1,1.5\n,\n"",+2\n'
    )
    (tmp_path / "two.csv").write_text(
        'packs,supplier_id,product_id\n3,,P2\n"",S1,"P,3"\n'
    )
    (tmp_path / "three.csv").write_text('alt_unit_cost,packs\n4,"5"\n')
    (tmp_path / "four.csv").write_text("supplier_id,note\n")
    df = read_drifted_csv(spark, str(tmp_path), "supplier_quotes").rows
    assert count_file_scans(df, "text") == 1
    assert df.dtypes[3:] == [("packs", "bigint"), ("note", "string")]
    assert Counter(map(tuple, df.collect())) == {
        ("P1", None, Decimal("1.5"), None, None): 2,
        (None, None, None, None, None): 1,
        ("", None, 2, None, None): 1,
        ("P2", None, None, 3, None): 1,
        ("P,3", "S1", None, None, None): 1,
        (None, None, 4, 5, None): 1,
    }


def test_date_boolean_integer_and_decimal_columns_are_profiled_in_one_scan(
    spark, tmp_path
):
    schema_ddl = "t string, d date, n bigint, i int, b boolean, m decimal(18,2), r decimal(18,18), w decimal(38,0)"
    amount = Decimal("9" * 16 + ".98")
    rate = Decimal("0." + "9" * 17 + "8")
    base_row = ("a", date(1970, 1, 2), 2**53, 1, True, amount, rate, Decimal(2**64))
    other_row = (
        "",
        date(1969, 12, 31),
        2**53 + 1,
        1,
        False,
        amount + Decimal("0.01"),
        rate + Decimal("1e-18"),
        Decimal(0),
    )
    df = write_parquet(
        spark.createDataFrame([base_row, base_row, other_row, (None,) * 8], schema_ddl),
        str(tmp_path / "t"),
    )
    statuses = dict.fromkeys(df.columns, "present")
    report_df = profile_columns(df, statuses)
    # The other two scans cover the string column and the decimals too wide for a bigint.
    assert count_file_scans(report_df, "parquet") == 3
    expected = {name: (4, 3, 1 if name == "i" else 2) for name in df.columns}
    assert {row[0]: row[3:] for row in report_df.collect()} == expected
    assert [row[3:] for row in profile_columns(df.limit(0), statuses).collect()] == [
        (0, 0, 0)
    ] * 8
