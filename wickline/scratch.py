"""Scratch storage for intermediate results that are reused and must survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wickline.sources.files import Location, ManagedFolder, enable_timestamp_statistics

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_ROWS_PER_TASK = 1_000_000
_scope: ContextVar[list[ManagedFolder]] = ContextVar("scratch_scope")


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """A new folder in this application's part of ``spark.checkpoint.dir``, which all executors reach."""
    app_dir = f"{_scratch_root(spark)}/wickline-{spark.sparkContext.applicationId}"
    folder = ManagedFolder(Location(spark, app_dir), label)
    _scope.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created within this context.

    Folders created outside a scope are left in place, because a returned DataFrame may still read them.
    """
    created_folders: list[ManagedFolder] = []
    token = _scope.set(created_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and gives the optimizer accurate size statistics for choosing broadcast joins.
    """
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession, "rows"))


def materialize_and_clean_up(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate scratch tables it created."""
    folder = create_scratch_folder(spark, "rows")
    with scratch_scope():
        return _write_and_reload(build_fn(), folder)


def materialize_and_measure(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and compute the aggregate ``metric`` in a single pass, returning both."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, metric.alias("value"))),
        observation.get["value"],
    )


def coalesce_for_workload(rows: DataFrame, row_count: int) -> DataFrame:
    """Coalesce partitions for a workload of ``row_count`` narrow input rows, targeting at least two tasks per core."""
    return rows.coalesce(
        max(
            2 * rows.sparkSession.sparkContext.defaultParallelism,
            row_count // _ROWS_PER_TASK,
        )
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lost partitions are recomputed."""
    if rows.storageLevel.useMemory:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def _write_and_reload(rows: DataFrame, folder: ManagedFolder) -> DataFrame:
    spark = rows.sparkSession
    with enable_timestamp_statistics(spark):
        rows.write.parquet(folder.uri)
    return spark.read.schema(rows.schema).parquet(folder.uri)


def _scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(_CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise ValueError(
            f"set {_CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file://{_local_root().name}"


@cache
def _local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="wickline-", ignore_cleanup_errors=True)
