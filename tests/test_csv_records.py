"""Tests for splitting CSV files across tasks regardless of quote and newline positions, using synthetic edge cases."""

import csv
import gzip
import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from shelfline.sources.csv_layouts import create_csv_reader, detect_separator
from shelfline.sources.drift import read_drifted_csv
from shelfline.sources.files import read_csv, write_csv
from shelfline.sources.schemas import BIGINT, STRING, schema
from tests.builders import values
from tests.test_sources import EDGE_CASE_TEXTS

CSV_FRAGMENTS = [
    "a",
    "word ",
    ",",
    '"',
    '""',
    "\n",
    "\n\n",
    "\r\n",
    "\r",
    '",\n"',
    "\\",
    "軽量",
    "n,a,b\n",
    " ",
    "#",
]


def small_split_conf(max_partition_bytes: int) -> dict[str, str]:
    return {
        "spark.sql.files.maxPartitionBytes": str(max_partition_bytes),
        "spark.sql.files.openCostInBytes": "1",
    }


def test_parallel_read_of_random_files_matches_written_rows(
    spark, tmp_path, configure, as_on_a_cluster
):
    rng, expected = random.Random(0), Counter()
    for name, line_terminator, quoting in [
        ("unix", "\n", csv.QUOTE_ALL),
        ("windows", "\r\n", csv.QUOTE_MINIMAL),
    ]:
        texts = [
            "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(1, 7)))
            for _ in range(1_000)
        ]
        # Two values span several splits, and one of them contains no embedded quotes.
        texts[100], texts[701] = "plain line\n" * 400, 'a "quoted" line,\n' * 300
        rows = [(str(i), *texts[2 * i : 2 * i + 2]) for i in range(500)] + [
            ("n", "a", "b")
        ] * 2
        with open(tmp_path / f"{name}.csv", "w", newline="") as file:
            csv.writer(file, lineterminator=line_terminator, quoting=quoting).writerows(
                [("n", "a", "b"), *rows]
            )
        expected.update(rows)
    configure(small_split_conf(997))
    rows = read_csv(spark, str(tmp_path))
    # The executor count, and therefore the split size, may change before the DataFrame is evaluated.
    configure(small_split_conf(50_000))
    assert Counter(map(tuple, rows.collect())) == expected


def test_large_file_with_embedded_newline_is_split_across_tasks(
    spark, tmp_path, configure
):
    configure(small_split_conf(40_000))
    lines = [f"{n},text {n}\n" for n in range(40_000)]
    lines[20_000] = '20000,"two\nlines"\n'
    (tmp_path / "large.csv").write_text("n,text\n" + "".join(lines))
    df = read_csv(spark, str(tmp_path / "large.csv"), schema(n=BIGINT, text=STRING))
    rows = df.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < 4_000
    expected = {n: f"text {n}" for n in range(40_000)} | {20_000: "two\nlines"}
    assert sorted(row[:2] for row in rows) == list(expected.items())
    assert values(df.filter("n = 20000"), "text") == ["two\nlines"]


def test_round_trip_distinguishes_nulls_from_empty_strings(spark, tmp_path):
    df = spark.createDataFrame(
        [(text, n, text) for n, text in enumerate(EDGE_CASE_TEXTS)],
        "a string, n int, b string",
    )
    write_csv(df, str(tmp_path / "t.csv"))
    assert values(
        read_csv(spark, str(tmp_path / "t.csv"), df.schema), "n", "a", "b"
    ) == values(df, "n", "a", "b")


def test_reads_gzip_file_with_unescaped_quotes_and_multiline_header(spark, tmp_path):
    text = (
        '﻿"item\nname",n\n27" screen,1\n"two\nlines",2\n\nscreen 24",3\n13" case,"4\n"'
    )
    (tmp_path / "t.csv.gz").write_bytes(gzip.compress(text.encode()))
    df = read_csv(spark, str(tmp_path))
    assert df.columns == ["item\nname", "n"]
    assert dict(df.collect()) == {
        '27" screen': "1",
        "two\nlines": "2",
        'screen 24"': "3",
        '13" case': "4\n",
    }


@pytest.mark.parametrize(
    ("rest", "complaint"),
    [
        ('2,"cut\noff', "never closed"),
        ("2\n", "MALFORMED"),
        ("2,b,c\n", "MALFORMED"),
        ("many,b\n", "MALFORMED"),
    ],
    ids=["open quote", "short row", "long row", "wrong type"],
)
def test_malformed_record_fails_read(spark, tmp_path, rest, complaint):
    (tmp_path / "t.csv").write_text('n,text\n1,"a\nb"\n' + rest)
    with pytest.raises(Exception, match=complaint):
        read_csv(
            spark, str(tmp_path), schema(n=BIGINT, text=STRING), line_breaks=True
        ).collect()


@pytest.mark.parametrize("line_breaks", [None, False])
def test_rejects_files_with_mismatched_headers(spark, tmp_path, line_breaks):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n3,4\n")
    with pytest.raises(Exception, match="have the columns|header does not conform"):
        read_csv(spark, str(tmp_path), line_breaks=line_breaks).collect()


def test_detect_separator_ignores_quoted_text_and_prefers_comma():
    expected = {
        "a": ",",
        "a;b;c,d": ",",
        '"a;b"': ",",
        '"a,b";c': ";",
        "a|b\tc\td": "\t",
        '"a ""x,y"""|b': "|",
    }
    assert {header: detect_separator(header) for header in expected} == expected


@pytest.mark.parametrize(
    ("separator", "line_break", "line_breaks"),
    [(";", "", None), ("\t", "", False), ("|", "\n", None)],
)
def test_reads_files_with_non_comma_separators(
    spark, tmp_path, configure, separator, line_break, line_breaks
):
    rng = random.Random(0)
    fragments = ["a", " ", ',"', '"', ";", "\t", "|", f"b{line_break}"]
    rows = [
        (str(n), *("".join(rng.choices(fragments, k=4)) for _ in "ab"))
        for n in range(300)
    ]
    with open(tmp_path / "t.csv", "w", newline="") as file:
        csv.writer(file, delimiter=separator).writerows([("n", "a", "b"), *rows])
    configure(small_split_conf(997))
    df = read_csv(spark, str(tmp_path), line_breaks=line_breaks)
    assert df.columns == ["n", "a", "b"] and Counter(
        map(tuple, df.collect())
    ) == Counter(rows)


def test_rejects_files_with_mismatched_separators(spark, tmp_path):
    (tmp_path / "one.csv").write_text("product_id,supplier_id\nP1,S1\n")
    (tmp_path / "two.csv").write_text("product_id;supplier_id\nP2;S2\n")
    with pytest.raises(ValueError, match="are separated by"):
        read_drifted_csv(spark, str(tmp_path), "supplier_quotes")


def test_file_list_is_not_collected_or_embedded_in_query_plan(
    spark, tmp_path, configure, monkeypatch
):
    def spy_collect(self):
        collected.append(original_collect(self))
        return collected[-1]

    for n in range(30):
        content = (
            f'product_id,supplier_id\nP{n},"S\n{n}"\n'
            if n % 2
            else f'supplier_id,product_id\n"S\n{n}",P{n}\n'
        )
        (tmp_path / f"delivery{n}.csv").write_text(content)
    configure({"spark.sql.maxMetadataStringLength": "100000"})
    collected = []
    original_collect = type(spark.range(0)).collect
    with monkeypatch.context() as patch:
        patch.setattr(type(spark.range(0)), "collect", spy_collect)
        df = read_drifted_csv(spark, str(tmp_path), "supplier_quotes").rows
    # One file path is collected per distinct header, in case it needs to be reported.
    assert max(str(result).count("/delivery") for result in collected) == 2
    assert "/delivery" not in df._jdf.queryExecution().toString()
    assert dict(values(df, "product_id", "supplier_id")) == {
        f"P{n}": f"S\n{n}" for n in range(30)
    }


CANONICAL_VALUES = {
    "d date": ["2024-02-29", "2023-12-31", "1999-04-30", ""],
    "t string": [" a ", "軽量😀", "#\\", "null", ""],
    "n bigint": ["-0", "007", "9" * 18, ""],
    "i int": ["-999999999", ""],
    "m decimal(18,2)": ["-0.5", "12", "9" * 16 + ".99", ""],
    "x double": ["0.1", "-12.000000000000000000001", ""],
    "b boolean": ["true", "false"],
}


@pytest.mark.parametrize("separator", [",", "\t", "|"])
def test_fast_path_bypasses_csv_parser_and_matches_its_output(
    spark, tmp_path, configure, separator
):
    rng = random.Random(0)
    csv_schema = StructType.fromDDL(", ".join(CANONICAL_VALUES))
    for name in ("one", "two"):
        rows = [
            csv_schema.names,
            *(
                [rng.choice(choices) for choices in CANONICAL_VALUES.values()]
                for _ in range(200)
            ),
        ]
        (tmp_path / f"{name}.csv").write_text(
            "\n" + "\r\n".join(map(separator.join, rows))
        )
    configure(small_split_conf(2_000))
    actual_df = read_csv(spark, str(tmp_path), csv_schema)
    expected_df = create_csv_reader(spark).csv(str(tmp_path), csv_schema, separator)
    assert "FileScan csv" not in actual_df._jdf.queryExecution().toString()
    assert actual_df.schema == expected_df.schema and Counter(
        actual_df.collect()
    ) == Counter(expected_df.collect())


@pytest.mark.parametrize(
    "line", ["yesterday,1", "2023-01-01,three", f"2023-01-01,{'9' * 19}", "1"]
)
def test_malformed_value_is_detected_eagerly(spark, tmp_path, line):
    (tmp_path / "good.csv").write_text("d,n\n" + "2023-01-01,1\n" * 100)
    (tmp_path / "bad [1] 5%.csv").write_text(f"d,n\n{line}\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("d date, n bigint"))


@pytest.mark.parametrize(
    "line", ["2023-02-29,1,1", "2023-01-01,-,1", "2023-01-01,1,.", "2023-01-01,1,100"]
)
def test_invalid_value_that_looks_canonical_fails_with_ansi_mode_disabled(
    spark, tmp_path, configure, line
):
    configure({"spark.sql.ansi.enabled": "false"})
    (tmp_path / "t.csv").write_text(f"d,n,m\n{line}\n")
    with pytest.raises(Exception, match=r"(?s)/t\.csv.*MALFORMED"):
        read_csv(
            spark, str(tmp_path), StructType.fromDDL("d date, n bigint, m decimal(4,2)")
        ).collect()
