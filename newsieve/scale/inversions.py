"""Count, for each row of a large sequence, the preceding rows with a greater value, without pairwise comparisons."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, floor, lit, sequence

BLOCK_ROWS = 2**21
_GRID_SCHEMA = "place long, value long, column long, row long, inversions long"


def count_preceding_greater(values: np.ndarray) -> np.ndarray:
    """Count the greater values preceding each value, comparing ranks at their most significant differing bit."""
    ranks = np.argsort(np.argsort(values, kind="stable"))
    order = np.arange(len(values))
    counts = np.zeros(len(values), np.int64)
    for bit in reversed(range(len(values).bit_length())):
        prefixes = ranks[order] >> bit
        is_set = prefixes & 1
        ones_before = np.cumsum(is_set) - is_set
        counts[order] += (ones_before - ones_before[(prefixes - is_set) << bit]) * (
            1 - is_set
        )
        order = order[np.argsort(prefixes, kind="stable")]
    return counts


def _count_inversions_by_group(
    points_df: DataFrame, group_col: str, compare_col: str
) -> DataFrame:
    def count_inversions(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        totals = group["inversions"].to_numpy() + count_preceding_greater(
            group[compare_col].to_numpy()
        )
        return group.drop_columns("inversions").append_column(
            "inversions", pa.array(totals)
        )

    return points_df.groupBy(group_col).applyInArrow(count_inversions, _GRID_SCHEMA)


def with_inversions(
    points_df: DataFrame, size: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add ``inversions`` to materialized ``(place, value)`` rows. Each column must be unique, from 0 to ``size``.

    Points are bucketed into a grid with bounded-size columns (by ``place``) and rows (by ``value``). Inversions within
    a grid column or grid row are counted in a single task. Those from cells with both lower places and higher values
    are counted with cumulative sums over the cell counts.
    """
    buckets = {
        "column": floor(col("place") / block_rows),
        "row": floor(col("value") / block_rows),
    }
    grid_df = points_df.select("place", "value").withColumns(
        buckets | {"inversions": lit(0).cast("long")}
    )
    local_df = _count_inversions_by_group(
        _count_inversions_by_group(grid_df, "column", "row"), "row", "value"
    )

    cell_counts_df = grid_df.groupBy("column", "row").count()
    grid_columns = explode(sequence(F.min("column"), lit(size // block_rows))).alias(
        "column"
    )
    cells_df = (
        cell_counts_df.groupBy("row")
        .agg(grid_columns)
        .join(cell_counts_df, ["column", "row"], "left")
    )
    earlier_cols = (
        Window.partitionBy("row")
        .orderBy("column")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    higher_rows = (
        Window.partitionBy("column")
        .orderBy(desc("row"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums_df = cells_df.withColumn("far", F.sum("count").over(earlier_cols)).withColumn(
        "far", F.sum("far").over(higher_rows)
    )
    inversions = (col("inversions") + coalesce("far", lit(0))).alias("inversions")
    return local_df.join(sums_df.dropna(subset="count"), ["column", "row"]).select(
        "place", "value", inversions
    )
