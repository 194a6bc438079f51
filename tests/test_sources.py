import json
from datetime import date
from string import ascii_lowercase
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id
from shelfline.sources import files, incremental, storage
from shelfline.sources.schemas import BIGINT, SCHEMAS, schema
from tests.builders import values

# Synthetic strings that exercise CSV quoting and escaping edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " a ",
    '"',
    '""',
    "a\\",
    'a\\"b',
    "a\nb",
    "a\r\nb",
    "\r",
    "a,b",
    "#a",
    "NULL",
    "軽量 é",
]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    df = spark.createDataFrame(
        [(text, n, text) for n, text in enumerate(EDGE_CASE_TEXTS)],
        "a string, n int, b string",
    )
    assert values(
        files.write_csv(df, str(tmp_path / "t.csv")), "n", "a", "b"
    ) == values(df, "n", "a", "b")


def test_reads_single_line_and_multiline_csv_files_together(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "10k",
            "spark.sql.files.openCostInBytes": "1k",
        }
    )
    (tmp_path / "large.csv").write_text(
        "n,text\n" + "".join(f'{n},"a ""b"", c"\n' for n in range(10_000))
    )
    (tmp_path / "with breaks.csv").write_text('n,text\n-1,"one\n""two""\r\nthree"\n')
    df = files.read_csv(spark, str(tmp_path))
    assert df.select(spark_partition_id()).distinct().count() > 10
    assert values(df, "n", "text") == values(
        files.read_csv(spark, str(tmp_path), line_breaks=True), "n", "text"
    )
    assert df.count() == 10_001


def test_batch_log_prunes_month_partitions_not_in_batch(spark, tmp_path, table):
    batch_log = incremental.BatchLog(
        spark, str(tmp_path / "log"), SCHEMAS["daily_sales"], "sale_date"
    )
    january, june = ({"sale_date": date(2023, month, 1)} for month in (1, 6))
    batch_log.append(table("daily_sales", january, june), 0)
    previous_df = batch_log.before(
        1, on_days_of=batch_log.append(table("daily_sales", june), 1)
    )
    assert (
        values(previous_df, "sale_date") == [june["sale_date"]]
        and batch_log.read().count() == 3
    )
    assert all("part=202306" in path for path in previous_df.inputFiles())


def test_read_csv_raises_on_type_mismatch(spark, tmp_path):
    (tmp_path / "t.csv").write_text("n\n1\nmany\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        files.read_csv(spark, str(tmp_path / "t.csv"), schema(n=BIGINT)).collect()


def test_reads_pretty_printed_json_report(spark, tmp_path):
    (tmp_path / "r.json").write_text(json.dumps({"n": 3, "other": 1}, indent=2))
    assert values(
        files.read_json_report(spark, str(tmp_path / "r.json"), schema(n=BIGINT)), "n"
    ) == [3]


def test_json_report_round_trip_preserves_all_rows(spark, tmp_path):
    files.write_report(spark.range(8, numPartitions=1), str(tmp_path / "r.json"))
    assert values(
        files.read_json_report(spark, str(tmp_path / "r.json"), schema(id=BIGINT)), "id"
    ) == list(range(8))


def test_run_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir, second_dir = (storage.new_run_dir(spark, "test") for _ in range(2))
    assert first_dir != second_dir
    assert first_dir.startswith(
        spark.conf.get(storage.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_local_session_creates_checkpoint_dir_when_unset():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        storage.get_scratch_dir(session)
        == storage.get_scratch_dir(session)
        == checkpoint_dirs[1]
    )


def test_cluster_session_raises_when_checkpoint_dir_is_unset():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_scratch_dir(SimpleNamespace(conf={}, sparkContext=context))
