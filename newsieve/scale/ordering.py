"""Rank rows within groups without sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyarrow.compute import cumulative_sum
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from newsieve.scale.joins import broadcast_if_small
from newsieve.scale.scratch import materialize
from newsieve.scale.sizing import fits_broadcast


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank`` column.

    Spark applies the window group limit in each map task, so a skewed group shuffles only ``limit`` rows per task.
    That optimization covers only small limits; larger ones fall back to :func:`add_row_numbers`.
    """
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            rank, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        return ranked_df.filter(col(rank) <= limit)
    return (
        add_row_numbers(df, keys, order_by, rank)
        .filter(col(rank) <= limit)
        .withColumn(rank, col(rank).cast("int"))
    )


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add 1-based row numbers within each group, equivalent to ``row_number``. Keys must not be null.

    Range partitioning lets a group span multiple sorted partitions, which are then numbered consecutively.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    indexed_df = sorted_df.withColumns(
        {"_part": spark_partition_id(), output_col: monotonically_increasing_id()}
    )
    return globalize_row_numbers(materialize(indexed_df), keys, ["_part"], output_col)


def globalize_row_numbers(
    df: DataFrame, keys: Sequence[str], partition_cols: Sequence[str], index_col: str
) -> DataFrame:
    """Convert ``index_col`` from consecutive per-partition values to 1-based row numbers across each group.

    ``df`` must be materialized. Each partition is offset by the row count of the preceding partitions, computed as a
    cumulative sum over one row per partition. ``partition_cols`` identify and order the partitions and are dropped.
    """
    stats_df = df.groupBy(*keys, *partition_cols).agg(
        count("*").alias("_rows"), F.max(index_col).alias("_last")
    )
    if keys:
        offsets_df = stats_df.withColumn(
            "_so_far",
            F.sum("_rows").over(Window.partitionBy(*keys).orderBy(*partition_cols)),
        )
        offsets_df = offsets_df if fits_broadcast(df) else materialize(offsets_df)
    else:
        stats = stats_df.toArrow().sort_by(
            [(column, "ascending") for column in partition_cols]
        )
        offsets_df = df.sparkSession.createDataFrame(
            stats.append_column("_so_far", cumulative_sum(stats["_rows"]))
        )
    joined_df = df.join(broadcast_if_small(offsets_df), [*keys, *partition_cols])
    numbered_df = joined_df.withColumn(
        index_col, col(index_col) - col("_last") + col("_so_far")
    )
    return numbered_df.select(
        *(column for column in df.columns if column not in partition_cols)
    )
