"""Versioned Parquet tables with atomic overwrites.

Each write goes to a new numbered directory in `<path>.versions` and commits by creating an empty marker file there.
The current version is the latest directory with a marker. Nothing is renamed or overwritten, so commits are also atomic
on object stores and do not disrupt readers of earlier versions. Concurrent writers to a table are not supported.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfline.sources.storage import NewFolder, exists, join, list_dir, write_marker

VERSIONS_SUFFIX = ".versions"

_COMMIT_MARKER = "_COMPLETE"


def _list_all_versions(spark: SparkSession, path: str) -> list[str]:
    return sorted(
        (name for name in list_dir(spark, path + VERSIONS_SUFFIX) if name[0].isdigit()),
        reverse=True,
    )


def iter_committed_versions(spark: SparkSession, path: str) -> Iterator[str]:
    """Iterate over the directories of committed versions, newest first."""
    version_dirs = (
        join(path + VERSIONS_SUFFIX, name) for name in _list_all_versions(spark, path)
    )
    return (
        version_dir
        for version_dir in version_dirs
        if exists(spark, join(version_dir, _COMMIT_MARKER))
    )


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest committed version, or `path` itself if there is none."""
    return next(iter_committed_versions(spark, path), path)


def write_new_version(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> NewFolder:
    """Commit the DataFrame as a new table version. It may be derived from the previous version, which is left intact."""
    spark = df.sparkSession
    latest_version = next(
        (int(name.partition("-")[0]) for name in _list_all_versions(spark, path)), 0
    )
    with NewFolder(
        spark, path + VERSIONS_SUFFIX, f"{latest_version + 1:010}"
    ) as version_dir:
        df.write.partitionBy(*partition_by).parquet(version_dir.path)
    write_marker(spark, join(version_dir.path, _COMMIT_MARKER))
    return version_dir
