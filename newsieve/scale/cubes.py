"""Compute sums and exact distinct counts for multiple grouping sets in a single scan.

Spark would expand every row once per grouping set and per distinct count before its first shuffle. This module first
pre-aggregates rows to the finest-grained cells. A value that occurs in only one cell, as most ids do, contributes 1 to
every parent group and can be summed. Only values that span multiple cells are expanded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    inline,
    lit,
    struct,
    when,
)


def aggregate_subtotals(
    df: DataFrame,
    dimensions: Sequence[str],
    sums: Mapping[str, Column],
    distinct_columns: Mapping[str, str],
    rollup: bool = False,
) -> DataFrame:
    """Aggregate over every subset of ``dimensions`` (a cube), or over every prefix if ``rollup`` is set.

    ``level`` is the grouping id: one bit per rolled-up dimension, with the last dimension as the least significant
    bit. It distinguishes subtotal nulls from nulls in the data. ``sums`` maps output names to expressions to sum.
    ``distinct_columns`` maps output names to columns whose distinct non-null values are counted, and must have at
    least one entry. Empty input produces no rows, not even a grand total.
    """

    def build_measure_struct(measure_index: int, column: str) -> Column:
        sum_fields = (
            when(lit(measure_index == 0), col(f"_{name}")).alias(name) for name in sums
        )
        return struct(
            lit(measure_index).alias("_measure"),
            col(column).cast("string").alias("_value"),
            *sum_fields,
        )

    with_measures = df.withColumns({f"_{name}": expr for name, expr in sums.items()})
    unpivoted = with_measures.select(
        *dimensions,
        inline(
            array(
                *map(
                    build_measure_struct,
                    range(len(distinct_columns)),
                    distinct_columns.values(),
                )
            )
        ),
    )
    sum_aggs = [F.sum(name).alias(name) for name in sums]
    by_value = unpivoted.groupBy(*dimensions, "_measure", "_value").agg(
        count("_value").alias("_uses"), *sum_aggs
    )

    spans_cells = count("*").over(Window.partitionBy("_measure", "_value")) > 1
    with_shared_values = by_value.withColumn(
        "_shared", when(spans_cells, col("_value"))
    )
    single_cell_count = count_if((col("_uses") > 0) & col("_shared").isNull()).alias(
        "_alone"
    )
    cells = with_shared_values.groupBy(*dimensions, "_measure", "_shared").agg(
        single_cell_count, *sum_aggs
    )

    keys = [*dimensions, "level"]
    grouping_sets = cells.rollup(*dimensions) if rollup else cells.cube(*dimensions)
    distinct_counts = (
        count_distinct(when(col("_measure") == measure_index, col("_shared")))
        + F.sum(when(col("_measure") == measure_index, col("_alone")))
        for measure_index in range(len(distinct_columns))
    )
    aggregated = grouping_sets.agg(
        grouping_id().cast("int").alias("level"),
        *sum_aggs,
        *map(Column.alias, distinct_counts, distinct_columns),
    )
    return aggregated.select(*keys, *sums, *distinct_columns)
