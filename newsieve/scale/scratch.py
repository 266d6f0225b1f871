"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Results that are read more than once are written there as Parquet. This truncates the lineage, survives executor loss,
enables column pruning downstream, and provides a measured size for broadcast decisions.
"""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from newsieve.sources.files import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_managed_folders: dict[str, ManagedFolder] = {}
_materialized_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()
_current_scope: ContextVar[ManagedFolder | None] = ContextVar(
    "scratch scope", default=None
)


def _get_checkpoint_root(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def _create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    parent = _current_scope.get()
    if parent is None:
        root = _get_checkpoint_root(spark)
        parent = _managed_folders.get(root) or _managed_folders.setdefault(
            root, ManagedFolder(spark, root, "newsieve")
        )
    return ManagedFolder(spark, parent.uri, prefix)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new folder path, cleaned up when the enclosing :func:`scratch_scope` (or else the process) exits."""
    return _create_scratch_folder(spark, prefix).uri


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit. Write or collect results before leaving it."""
    with ManagedFolder(spark, _get_checkpoint_root(spark), "newsieve") as folder:
        token = _current_scope.set(folder)
        try:
            yield
        finally:
            _current_scope.reset(token)


@atexit.register
def _cleanup_managed_folders() -> None:
    for folder in _managed_folders.values():
        with suppress(Py4JError, ConnectionError):
            folder.remove()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {
        name: current
        for name, value in settings.items()
        if (current := spark.conf.get(name, None)) != value
    }
    for name in previous:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _materialize_to_folder(
    rows: DataFrame, spark: SparkSession, folder: ManagedFolder
) -> DataFrame:
    # The shuffle files are not needed after the write, but Spark would otherwise keep them until garbage collection.
    with session_settings(rows.sparkSession, {_SHUFFLE_CLEANUP: "true"}):
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(folder.uri)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.uri)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and read them back, in ``spark`` if given or else their own session."""
    if rows in _materialized_folders:
        return rows
    spark = spark or rows.sparkSession
    return _materialize_to_folder(rows, spark, _create_scratch_folder(spark, "table"))


def materialize_counting(
    rows: DataFrame, *conditions: Column
) -> tuple[DataFrame, list[int]]:
    """Like :func:`materialize`, but also count the rows matching each condition without running an extra job."""
    observation = Observation()
    df = materialize(
        rows.observe(
            observation,
            *(count_if(cond).alias(f"_{i}") for i, cond in enumerate(conditions)),
        )
    )
    return df, list(observation.get.values())


def drop_materialized(df: DataFrame) -> None:
    """Delete a table that this process materialized and no longer needs, such as a previous iteration's result."""
    _materialized_folders.pop(df).remove()


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    folder = _create_scratch_folder(spark, "table")
    with scratch_scope(spark):
        return _materialize_to_folder(compute(), spark, folder)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
