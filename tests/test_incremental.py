"""Tests that incremental tables recover from interruption at any point and never delete files from earlier runs."""

from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit, raise_error

from shelfline.sources import incremental, storage
from shelfline.sources.schemas import BIGINT, DATE, schema
from tests.builders import day, values


def read_data_files(directory: Path) -> set[bytes]:
    return {path.read_bytes() for path in directory.rglob("part-*.parquet")}


def reopen_table(table: incremental.MergeTable) -> incremental.MergeTable:
    return incremental.MergeTable(
        table.spark, table.path, table.columns, table.partition
    )


@pytest.fixture
def merge_table(spark, tmp_path):
    table = incremental.MergeTable(
        spark, str(tmp_path / "t"), schema(id=BIGINT, n=BIGINT), expr("int(id % 2)")
    )
    table.replace(spark.range(4).withColumn("n", lit(0)))
    return table


def test_merge_rewrites_only_affected_partitions(spark, tmp_path, merge_table):
    unaffected_files = set((tmp_path / "t" / "part=0").iterdir())
    merge_table.upsert(spark.range(3, 6, 2).withColumn("n", lit(1)), ["id"])
    assert values(merge_table.read(), "id", "n") == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 1),
        (5, 1),
    ]
    assert set((tmp_path / "t" / "part=0").iterdir()) == unaffected_files


@pytest.mark.parametrize(
    "halfway", [False, True], ids=["before the rename", "amid its files"]
)
@pytest.mark.parametrize("stop_at", range(4))
def test_merge_interrupted_during_partition_swap_is_recovered(
    spark, merge_table, configure, monkeypatch, stop_at, halfway
):
    original_rename = storage._rename
    call_counter = count()

    def failing_rename(session, source, target):
        if next(call_counter) < stop_at:
            return original_rename(session, source, target)
        if halfway:
            first_file = min(storage.list_dir(session, source))
            original_rename(
                session,
                storage.join(source, first_file),
                storage.join(target, first_file),
            )
        raise InterruptedError

    configure({"spark.sql.files.maxRecordsPerFile": "1"})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "_rename", failing_rename)
        merge_table.upsert(spark.range(3, 6).withColumn("n", lit(1)), ["id"])
    reopen_table(merge_table).upsert(spark.range(1).withColumn("n", lit(2)), ["id"])
    assert values(merge_table.read(), "id", "n") == [
        (0, 2),
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 1),
        (5, 1),
    ]


def test_run_archives_files_from_earlier_runs_and_cleans_up_its_own(
    spark, tmp_path, merge_table
):
    previous_files = read_data_files(tmp_path)
    table = reopen_table(merge_table)
    for step in (1, 2, 3):
        table.upsert(spark.range(2).withColumn("n", lit(step)), ["id"])
    assert values(table.read(), "id", "n") == [(0, 3), (1, 3), (2, 0), (3, 0)]
    assert read_data_files(tmp_path / "_previous") == previous_files
    assert read_data_files(tmp_path) == previous_files | read_data_files(
        tmp_path / "t"
    ) and not list(tmp_path.glob("_writing*"))


def test_partition_can_be_emptied_and_repopulated(spark, merge_table):
    merge_table.merge(
        spark.range(1, 4, 2),
        lambda target_df, deletes_df: target_df.join(deletes_df, "id", "left_anti"),
    )
    assert values(merge_table.read(), "id") == [0, 2]
    merge_table.upsert(spark.range(5, 6).withColumn("n", lit(1)), ["id"])
    assert values(merge_table.read(), "id") == [0, 2, 5]


def test_failed_write_leaves_table_unchanged(spark, tmp_path, merge_table):
    failing_df = spark.range(1, numPartitions=1).withColumn(
        "n", raise_error("broken on purpose").cast("long")
    )
    with pytest.raises(Exception, match="broken on purpose"):
        merge_table.replace(failing_df)
    with pytest.raises(Exception, match="broken on purpose"):
        merge_table.merge(spark.range(1), lambda target_df, updates_df: failing_df)
    assert merge_table.exists() and values(merge_table.read(), "id") == [0, 1, 2, 3]


def test_first_write_archives_existing_files_at_table_path(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "t"))
    existing_files = read_data_files(tmp_path)
    table = incremental.MergeTable(
        spark, str(tmp_path / "t"), schema(id=BIGINT), lit(0)
    )
    table.upsert(spark.range(7, 8), ["id"])
    assert (
        values(table.read(), "id") == [7]
        and read_data_files(tmp_path / "_previous") == existing_files
    )


def test_retried_batch_replaces_first_attempt_in_all_months(spark, tmp_path):
    def make_batch(*offsets: int):
        return spark.createDataFrame(
            [(day(offset),) for offset in offsets], log.columns
        )

    log = incremental.BatchLog(
        spark, str(tmp_path / "log"), schema(sale_date=DATE), "sale_date"
    )
    log.append(make_batch(0), 0)
    log.append(make_batch(1, 40), 1)
    previous_files = read_data_files(tmp_path)
    assert values(log.append(make_batch(2), 1), "sale_date") == [day(2)]
    assert log.append(make_batch(), 2).isEmpty()
    assert values(log.read(), "sale_date") == [
        day(0),
        day(2),
    ] and previous_files < read_data_files(tmp_path)


def test_change_log_is_consistent_across_compactions_and_deletes_only_its_own_versions(
    spark, tmp_path, merge_table
):
    def open_log() -> incremental.ChangeLog:
        return incremental.ChangeLog(
            spark, merge_table.path, merge_table.columns, ["id"], compact_every=2
        )

    # The change log starts from an existing MergeTable and is updated by two consecutive runs.
    expected = dict.fromkeys(range(4), 0)
    first_run_log = open_log()
    second_run_log = open_log()
    for step in range(1, 10):
        changes_df = spark.range(step, step + 2, numPartitions=1).withColumn(
            "n", lit(step).cast("long")
        )
        (first_run_log if step <= 2 else second_run_log).upsert(changes_df)
        expected |= {step: step, step + 1: step}
        assert dict(
            open_log().read().collect()
        ) == expected and open_log().read().count() == len(expected)
    assert sorted(
        int(path.name[:10]) for path in (tmp_path / "t.versions").iterdir()
    ) == [1, 3, 4]
