"""Shared storage: file system helpers and scratch tables that survive executor loss.

Intermediate results are written as Parquet under the directory set by `spark.checkpoint.dir`. This
truncates their lineage, enables column pruning in later steps and gives the optimizer accurate
size statistics.
"""

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache, wraps
from typing import Any

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kerbflow.session import session_settings

_SCRATCH_SETTINGS = {
    # Upstream shuffle files are never read once a table is written, so Spark can clean them up.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: each is buffered several times on its way to a Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# Scratch directories created by this process, and names it generated for paths elsewhere.
# Nothing else is ever deleted.
_owned_folders: set[str] = set()
_own_names: set[str] = set()
_scratch_scope: ContextVar[list[str]] = ContextVar(
    "scratch folders of the innermost scope"
)


def _hadoop_path(spark: SparkSession | SparkContext, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists, on any file system Spark can access."""
    fs, hadoop_path = _hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path: absolute and including the file system scheme."""
    fs, hadoop_path = _hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = _hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it doesn't exist."""
    fs, hadoop_path = _hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not exist."""
    fs, hadoop_path = _hadoop_path(spark, path)
    if not fs.rename(hadoop_path, _hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}.")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. The path must not already exist."""
    temp_path = f"{posixpath.dirname(path)}/{generate_owned_name('_unfinished')}"
    fs, hadoop_path = _hadoop_path(spark, temp_path)
    try:
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())
        if exists(spark, path) or not fs.rename(
            hadoop_path, _hadoop_path(spark, path)[1]
        ):
            raise (FileExistsError if exists(spark, path) else OSError)(
                f"Could not create {path}."
            )
    finally:
        remove_if_owned(spark, temp_path)


def generate_owned_name(prefix: str) -> str:
    """Generate a unique file or directory name and register it as deletable by this process."""
    name = f"{prefix}-{uuid.uuid4().hex[:16]}"
    _own_names.add(name)
    return name


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete a path if its name came from `generate_owned_name`. Return whether it was deleted."""
    fs, hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getName() in _own_names and fs.delete(hadoop_path, True)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    fs, hadoop_path = _hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def _scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


@cache
def _run_folder(context: SparkContext, root: str) -> str:
    """Create a per-run directory under `root` that is deleted when the application exits."""
    folder = f"{root}/kerbflow-{uuid.uuid4().hex}"
    fs, hadoop_path = _hadoop_path(context, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path in shared scratch space, cleaned up on application exit."""
    run_folder = _run_folder(spark.sparkContext, _scratch_root(spark))
    folder = f"{run_folder}/{purpose}-{uuid.uuid4().hex}"
    _owned_folders.add(folder)
    _scratch_scope.get([]).append(folder)
    return folder


def release_scratch(spark: SparkSession, *folders: str) -> None:
    """Delete the given scratch directories owned by this process, or all if none are given.

    DataFrames that read from them can no longer be used.
    """
    for folder in _owned_folders.intersection(folders or _owned_folders):
        fs, hadoop_path = _hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)
        _owned_folders.discard(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch directories created inside the `with` block."""
    folders: list[str] = []
    token = _scratch_scope.set(folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in folders:
            release_scratch(spark, folder)


@dataclass(frozen=True)
class ScratchTable:
    """A scratch table, with its row count and the metrics observed during the write."""

    rows: DataFrame
    count: int
    figures: dict[str, Any]
    folder: str

    def release(self) -> None:
        """Delete the table's scratch directory."""
        release_scratch(self.rows.sparkSession, self.folder)


def _write_and_reopen(rows: DataFrame, folder: str) -> DataFrame:
    with session_settings(rows.sparkSession, _SCRATCH_SETTINGS):
        rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch space and read them back, so they are computed only once."""
    return _write_and_reopen(rows, scratch_folder(rows.sparkSession, "table"))


def _write_scratch_table(
    folder: str, rows: DataFrame, metrics: dict[str, Column]
) -> ScratchTable:
    observation = Observation()
    exprs = [metric.alias(name) for name, metric in metrics.items()]
    df = _write_and_reopen(
        rows.observe(observation, F.count("*").alias("_rows"), *exprs), folder
    )
    observed_metrics = dict(observation.get)
    return ScratchTable(df, observed_metrics.pop("_rows"), observed_metrics, folder)


def materialize_with_metrics(rows: DataFrame, **metrics: Column) -> ScratchTable:
    """Materialize `rows`, collecting the row count and aggregate `metrics` in the same pass."""
    return _write_scratch_table(
        scratch_folder(rows.sparkSession, "table"), rows, metrics
    )


def materialize_and_clean_up(
    spark: SparkSession, steps: Callable[[], DataFrame]
) -> ScratchTable:
    """Materialize the result of `steps` and delete its intermediate scratch tables."""
    folder = scratch_folder(spark, "table")
    with scratch_scope(spark):
        return _write_scratch_table(folder, steps(), {})


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap an operator in `materialize_and_clean_up`. Its first argument must be a DataFrame."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        return materialize_and_clean_up(
            rows.sparkSession, lambda: operator(rows, *args, **kwargs)
        ).rows

    return wrapper
