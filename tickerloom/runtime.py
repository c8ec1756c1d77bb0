"""Execution helpers: shared scratch space, lineage truncation and parallelism."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tickerloom.sources import folders

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SPLIT_BYTES = 128 << 20
MAX_CONCURRENT_ACTIONS = 8

_scoped_paths: ContextVar[list[str] | None] = ContextVar("paths_of_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the scratch directory, which all executors share and which survives executor loss."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickerloom-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    path = f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    if (scratch_paths := _scoped_paths.get()) is not None:
        scratch_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the intermediate results written within this context.

    This covers paths from `make_unique_path`, including those created in `run_concurrently`
    actions. It keeps long-running jobs from accumulating scratch data, but nothing returned
    from the block may read from these paths.
    """
    scratch_paths: list[str] = []
    token = _scoped_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = folders.get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)


def write_once(df: DataFrame, path: str) -> None:
    """Write a new Parquet table with eager shuffle file cleanup enabled.

    Otherwise, shuffle files accumulate on executor disks until a later garbage collection.
    """
    conf = df.sparkSession.conf
    if was_disabled := conf.get(SHUFFLE_CLEANUP_SETTING) != "true":
        conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path)
    finally:
        if was_disabled:
            conf.set(SHUFFLE_CLEANUP_SETTING, "false")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to Parquet in the shared scratch directory and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also gives the
    optimizer accurate size statistics, so joins broadcast the result only if it really is small.
    """
    path = make_unique_path(df.sparkSession, label)
    write_once(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `df` within the context, giving the optimizer accurate size statistics.

    Lineage is preserved, so Spark can recompute partitions after executor loss.
    """
    if df.is_cached:
        yield df
        return
    try:
        df.persist().count()
        yield df
    finally:
        df.unpersist()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, based on its input file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(df: DataFrame) -> bool:
    """Return whether `df` is estimated to fit in a single input split."""
    return estimate_size_bytes(df) <= SPLIT_BYTES


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row processing.

    Larger inputs already have enough splits and are returned without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism, *keys) if is_small(df) else df


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]
