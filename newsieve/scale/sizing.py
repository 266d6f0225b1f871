"""Broadcast and partitioning decisions based on the actual size of a DataFrame's input files."""

from __future__ import annotations

import math
import re
from functools import lru_cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from newsieve.sources.files import SharedPath

# Up to this much input per core, a small number of files may have too few row groups to keep every core busy.
_BYTES_PER_CORE = 256 * 2**20
# Compressed postings expand about 100x during a join.
_BYTES_PER_TASK = 4 * 2**20
# The session's broadcast threshold applies to compressed files. Allow this multiple of it for the in-memory size.
_EXPANSION_FACTOR = 8


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(amount) * 1024 ** " kmgtp".index(unit or " ")


def estimate_scan_bytes(df: DataFrame) -> int:
    """Return the total size of the source tables of ``df``, based on Spark's file listing statistics.

    Only leaf scans are used, because estimates higher in the plan are unreliable. A source of unknown size is treated
    as very large.
    """
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size()))


def broadcast_budget(spark: SparkSession) -> int:
    """Return the maximum in-memory size of a broadcast, in bytes."""
    return _EXPANSION_FACTOR * _get_conf_bytes(
        spark, "spark.sql.autoBroadcastJoinThreshold"
    )


def looks_small(df: DataFrame) -> bool:
    """Return whether the input files are within the session's broadcast threshold, the only check Spark makes."""
    return _EXPANSION_FACTOR * estimate_scan_bytes(df) <= broadcast_budget(
        df.sparkSession
    )


@lru_cache(maxsize=1024)
def _decoded_bytes(spark: SparkSession, file: str, _stored_bytes: int) -> int:
    return SharedPath(spark, unquote(file)).decoded_size()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized table, or a subset of it, is small enough to broadcast on disk and in memory."""
    spark = df.sparkSession
    scan_bytes = estimate_scan_bytes(df)
    budget = broadcast_budget(spark)
    if _EXPANSION_FACTOR * scan_bytes > budget:
        return False
    return (
        sum(
            _decoded_bytes(spark, file, scan_bytes)
            for file in df.inputFiles()
            if file.endswith(".parquet")
        )
        <= budget
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input with few files across all cores before expensive per-row work; otherwise a no-op."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_scan_bytes(df) <= cores * _BYTES_PER_CORE
        and len(df.inputFiles()) < cores
    ):
        return df.repartition(cores)
    return df


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys`` for work that is much more expensive than the input size suggests.

    Adaptive query execution would coalesce a small input's partitions by size, so their count is set explicitly.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    scan_bytes = estimate_scan_bytes(df)
    if scan_bytes > cores * _BYTES_PER_CORE:
        return df.repartition(*keys)
    return df.repartition(
        cores * max(1, math.ceil(scan_bytes / cores / _BYTES_PER_TASK)), *keys
    )
