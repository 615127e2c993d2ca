"""File operations on any Hadoop-compatible file system, and shared scratch space."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

# Run ID embedded in the name of every table file this run creates, to identify the files it owns.
_RUN_MARK = uuid.uuid4().hex[:16]


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on the local file system."""
    fs, _ = _resolve_path(spark, path)
    return fs.getUri().getScheme() == "file"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory tree."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Return a path for a file stream source: a directory unchanged, or a glob matching just the given file."""
    return f"{_escape_glob(path[:-1])}[{path[-1]}]" if is_file(spark, path) else path


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern, sorted by name."""
    fs, glob_path = _resolve_path(spark, f"{_escape_glob(folder)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(glob_path) or ()]


def get_latest_entry(spark: SparkSession, folder: str) -> str:
    """Return the path of the most recently modified entry in a directory."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return (
        max(fs.listStatus(hadoop_path), key=lambda status: status.getModificationTime())
        .getPath()
        .toString()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory without overwriting the target. A missing source is treated as already moved."""
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(source_path) and not fs.exists(target_path):
        fs.rename(source_path, target_path)
    if fs.exists(source_path):
        raise OSError(f"could not move {source} to {target}")


def make_run_scoped_name(name: str) -> str:
    """Insert this run's ID into a file or directory name, before any extensions."""
    stem, dot, extensions = name.partition(".")
    return f"{stem}-{_RUN_MARK}{dot}{extensions}"


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete a path only if this run named it with ``make_run_scoped_name``. Return whether it was deleted."""
    fs, hadoop_path = _resolve_path(spark, path)
    return _RUN_MARK in hadoop_path.getName() and fs.delete(hadoop_path, True)


def shared_root(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a local session without that setting is given a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_temp_root()


@cache
def _local_temp_root() -> str:
    return tempfile.mkdtemp(prefix="gaugeline-")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    path = f"{shared_root(spark)}/gaugeline-{purpose}-{uuid.uuid4().hex}"
    make_folder(spark, path)
    fs, hadoop_path = _resolve_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch directory and delete it when the block exits."""
    path = create_scratch_folder(spark, purpose)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Cache a DataFrame for the duration of the block. If it was already cached, it stays cached."""
    if rows.is_cached:
        yield
        return
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back.

    This truncates the lineage, so the result is computed once and stays the same
    even if executors are lost afterwards.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, purpose)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
