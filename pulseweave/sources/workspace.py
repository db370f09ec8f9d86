"""Scratch space on the storage that the cluster shares, named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pulseweave.sources.filesystem import OwnedFolder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Each open file needs its own buffers. Beyond this many output partitions, a task sorts its remaining rows.
_OPEN_FILES_PER_TASK = 32


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared storage root. Falls back to a local temporary folder only in local mode."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="pulseweave-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Create an empty folder under the shared root, to be deleted when the application exits."""
    folder = OwnedFolder(
        spark,
        f"{get_shared_root(spark).rstrip('/')}/pulseweave-{purpose}-{uuid.uuid4().hex}",
    )
    folder.create()
    folder.remove_at_exit()
    return folder


def create_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder and return its path."""
    return create_scratch_folder(spark, purpose).path


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a reused DataFrame to shared storage so that it survives executor loss."""
    return _written(df, create_scratch_folder(df.sparkSession, purpose))


@contextmanager
def staging(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a scoped version of ``materialize`` whose intermediate tables are deleted when the context exits."""
    folder = create_scratch_folder(spark, purpose)
    try:
        yield lambda df: _written(df, folder)
    finally:
        folder.remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query. Intended for steps whose outputs are all written to tables."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def allow_unsorted_writes(spark: SparkSession) -> None:
    """Enable concurrent output writers so that tasks can write partitioned tables without sorting first.

    The setting is never restored, as that would fail writes that other threads have already planned without a sort.
    """
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, _OPEN_FILES_PER_TASK)


def _written(df: DataFrame, folder: OwnedFolder) -> DataFrame:
    path = f"{folder.path}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
