"""Helpers for paths, marker files and scratch space on storage shared by all executors."""

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCRATCH_PROPERTY = "shelfline.scratch"


def join(folder: str, *parts: str) -> str:
    """Join path components, preserving a URI scheme such as hdfs://."""
    return "/".join([str(folder).rstrip("/"), *parts])


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, without listing the contents of matched directories."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, str(folder))
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [status.getPath().getName() for status in statuses]


def has_visible_files(spark: SparkSession, path: str) -> bool:
    """Return whether the path is or contains a file that Spark does not treat as hidden. Stops at the first match."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    pending_paths = [hadoop_path] if fs.exists(hadoop_path) else []
    while pending_paths:
        statuses = fs.listStatusIterator(pending_paths.pop())
        while statuses.hasNext():
            status = statuses.next()
            if not status.getPath().getName().startswith(("_", ".")):
                if status.isFile():
                    return True
                pending_paths.append(status.getPath())
    return False


class NewFolder:
    """A uniquely named output `path` for this run. As a context manager, it deletes partial output on failure."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = join(parent, f"{label}-{uuid.uuid4().hex}")
        self._file_system, self._location = _get_fs_and_path(spark, self.path)

    @classmethod
    def beside(cls, spark: SparkSession, path: str) -> "NewFolder":
        """Return a hidden staging directory next to `path`, so that its files can be renamed into place."""
        parent, _, name = qualify_path(spark, path).rpartition("/")
        return cls(spark, parent, f"_writing-{name}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._location, True)

    def __enter__(self) -> "NewFolder":
        return self

    def __exit__(self, exc_type: type | None, *_) -> None:
        if exc_type:
            self.remove()


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"{source} could not be renamed to {target}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory of files, resuming an interrupted move, since object stores rename one file at a time."""
    if not exists(spark, target):
        _rename(spark, source, target)
        return
    for name in set(list_dir(spark, source)) - set(list_dir(spark, target)):
        _rename(spark, join(source, name), join(target, name))


def set_aside(spark: SparkSession, path: str, *inner: str) -> None:
    """Archive an output, or only its `inner` subdirectory, by moving it to `_previous` next to the output."""
    parent, _, name = qualify_path(spark, path).rpartition("/")
    _rename(
        spark,
        join(path, *inner),
        join(parent, "_previous", f"{name}-{time.time_ns()}", *inner),
    )


class ReusableSubdirs:
    """Manages the subdirectories of a table that a single run, such as a stream, overwrites repeatedly."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._made_here: set[str] = set()

    def fill(self, name: str, source: str, made_here: bool) -> None:
        """Move `source` to a cleared subdirectory. `made_here` indicates that the current run wrote it."""
        move(self._spark, source, join(self._path, name))
        if made_here:
            self._made_here.add(name)

    def vacate(self, name: str) -> None:
        """Clear a subdirectory: delete it if the current run wrote it, otherwise archive it."""
        fs, hadoop_path = _get_fs_and_path(self._spark, join(self._path, name))
        if name in self._made_here:
            fs.delete(hadoop_path, True)
            self._made_here.remove(name)
        elif fs.exists(hadoop_path):
            set_aside(self._spark, self._path, name)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a write location for `path` such that a failed write leaves any existing output intact.

    If `path` exists, the block writes to a staging directory that replaces it on success. The old output is archived in
    a sibling `_previous` directory. The path is briefly missing between the two renames; `versions` has no such gap.
    """
    if not exists(spark, path):
        yield path
        return
    with NewFolder.beside(spark, path) as staging_dir:
        yield staging_dir.path
    set_aside(spark, path)
    _rename(spark, staging_dir.path, path)
    spark.catalog.refreshByPath(path)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small marker file, overwriting any existing one."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the contents of a marker file, or an empty string if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the shared directory for intermediate data. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfline-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch directory, for jobs run without an explicit output directory."""
    parent = spark.sparkContext.getLocalProperty(_SCRATCH_PROPERTY) or get_scratch_dir(
        spark
    )
    return join(parent, f"{label}-{uuid.uuid4().hex}")


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Create a temporary directory for the block's intermediate tables and delete it on exit, even on failure.

    Write or collect results inside the block, since DataFrames that scan these tables cannot be read afterwards. The
    scope is this thread and any that inherit its job group, so other work in the session is unaffected.
    """
    sc = spark.sparkContext
    outer_dir = sc.getLocalProperty(_SCRATCH_PROPERTY)
    scratch_dir = new_run_dir(spark, "shelfline-scratch")
    fs, hadoop_path = _get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    sc.setLocalProperty(_SCRATCH_PROPERTY, scratch_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_PROPERTY, outer_dir)
        fs.delete(hadoop_path, True)


def materialized(frame: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared scratch directory, where it survives executor loss, and read it back.

    Parquet is more compact than a checkpoint and gives Spark accurate size statistics for join planning.
    """
    path = new_run_dir(frame.sparkSession, "shelfline-step")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def persisted(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Lineage is kept, so lost partitions can be recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
