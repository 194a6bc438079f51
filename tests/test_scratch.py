"""Test that a scratch space cleans up only the tables materialized within its scope."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from shelfline.cli import main
from shelfline.concurrency import run_concurrently
from shelfline.sources.storage import (
    join,
    glob_paths,
    materialized,
    scratch_space,
    get_scratch_dir,
)


def stored(spark) -> set[str]:
    return set(glob_paths(spark, join(get_scratch_dir(spark), "*")))


def test_cleanup_removes_scope_and_worker_thread_tables_but_keeps_outer_tables(spark):
    existing_df = materialized(spark.range(1))
    paths_before = stored(spark)
    with scratch_space(spark):
        outer_df = materialized(spark.range(2))
        with scratch_space(spark):
            assert (
                run_concurrently(
                    spark, {"inner": partial(materialized, spark.range(3))}
                )["inner"].count()
                == 3
            )
        assert outer_df.count() == 2
    assert stored(spark) == paths_before and existing_df.count() == 1


def test_cleanup_keeps_tables_from_unrelated_threads(spark):
    with scratch_space(spark), ThreadPoolExecutor(1) as pool:
        unrelated_df = pool.submit(materialized, spark.range(4)).result()
    assert unrelated_df.count() == 4


def test_exception_triggers_cleanup_and_restores_default_location(spark):
    paths_before = stored(spark)
    with pytest.raises(InterruptedError), scratch_space(spark):
        materialized(spark.range(1))
        raise InterruptedError
    assert stored(spark) == paths_before
    assert "scratch" not in materialized(spark.range(1)).inputFiles()[0].removeprefix(
        get_scratch_dir(spark)
    )


def test_cli_command_removes_scratch_data_and_keeps_output(spark, odd_dir, tmp_path):
    paths_before = stored(spark)
    main(
        [
            "query",
            "number_orders",
            "--input",
            odd_dir,
            "--save",
            str(tmp_path / "numbered"),
        ]
    )
    assert (
        stored(spark) == paths_before
        and not spark.read.parquet(str(tmp_path / "numbered")).isEmpty()
    )
