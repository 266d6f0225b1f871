"""Check that the skew-handling helpers match the standard operations and spread hot keys across partitions."""

import random
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from newsieve.scale.components import connected_components
from newsieve.scale.joins import (
    broadcast_if_bounded,
    join_large_table,
    skew_aware_join,
    salted_join,
)
from newsieve.scale.ordering import add_row_numbers, top_n_per_group
from newsieve.scale.scratch import (
    run_concurrently,
    drop_materialized,
    materialize,
    materialize_with_cleanup,
    scratch_folder,
    scratch_scope,
)
from newsieve.scale.sizing import fits_broadcast, estimate_scan_bytes
from tests.support import assert_rows, measured_work


@pytest.fixture
def skewed(stored, configure, as_if_large):
    """Return 3,000 rows, two thirds of which share a key, with broadcast joins and partition coalescing disabled."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(8)
    rows = [("hot" if i % 3 else f"key{i % 50}", i, rng.random()) for i in range(3000)]
    return stored(rows, "key string, no long, x double")


def _to_local_path(uri):
    return Path(uri.removeprefix("file:").replace("///", "/"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(skewed, stored, how):
    left_df = skewed.withColumn("key", when(col("no") % 10 > 0, col("key")))
    right_df = stored(
        [("hot", 1), ("hot", 2), ("key3", 3), ("absent", 4), (None, 5)],
        "key string, value int",
    )
    joined_df = salted_join(left_df, right_df, ["key"], how, salt_by="no")
    assert_rows(joined_df, left_df.join(right_df, "key", how).collect())


def test_salted_join_spreads_hot_key_across_partitions(skewed, stored):
    joined_df = salted_join(
        skewed, stored([("hot",)], "key string"), ["key"], "inner", salt_by="no"
    )
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 1000
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join_with_inaccurate_counts(skewed, stored, how):
    left_df = skewed.withColumn("key", when(col("no") % 10 > 0, col("key")))
    right_df = stored(
        [("hot", 1), ("hot", 2), ("key3", 3), ("absent", 4), (None, 5)],
        "key string, value int",
    )
    counts_df = stored(
        [("key3", 900), ("absent", 900), (None, 900), ("hot", None)],
        "key string, count long",
    )
    joined_df = salted_join(
        left_df, right_df, ["key"], how, salt_by="no", counts=counts_df
    )
    assert_rows(joined_df, left_df.join(right_df, "key", how).collect())


def test_salted_join_detects_hot_key_from_precomputed_counts_without_scanning_input(
    skewed, stored
):
    right_df = stored([("hot",)], "key string")
    counts_df = stored([("hot", 1000)] * 2, "key string, count long")
    with measured_work(skewed.sparkSession) as metrics:
        joined_df = salted_join(
            skewed, right_df, ["key"], "inner", salt_by="no", counts=counts_df
        )
    assert 0 < metrics.rows_read < 10
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 1000
    )


def test_salted_join_spreads_key_skewed_only_by_fan_out(stored, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    left_df, right_df = (
        stored([("title", i) for i in range(5000)], f"key string, {side} long")
        for side in "ab"
    )
    joined_df = salted_join(
        left_df, right_df.filter("b < 1000"), ["key"], "inner", salt_by="a"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 5_000_000 and max(partition_sizes) < 3_000_000


@pytest.mark.parametrize("keys", [["key"], []])
def test_add_row_numbers_matches_window_row_number(skewed, keys):
    expected_df = skewed.withColumn(
        "place", row_number().over(Window.partitionBy(*keys).orderBy(desc("x")))
    )
    assert_rows(
        add_row_numbers(skewed, keys, [desc("x")], "place"), expected_df.collect()
    )


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_n_per_group_with_small_and_large_limits(skewed, limit):
    ranked_df = skewed.withColumn(
        "rank", row_number().over(Window.partitionBy("key").orderBy("x"))
    )
    assert_rows(
        top_n_per_group(skewed, ["key"], [asc("x")], limit),
        ranked_df.filter(col("rank") <= limit).collect(),
    )


@pytest.mark.parametrize("in_order", [True, False])
def test_connected_components_of_long_paths_across_small_batches(
    stored, configure, in_order
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    rng = random.Random(9)
    nodes = list(range(600)) if in_order else rng.sample(range(-(10**12), 10**12), 600)
    paths = [nodes[:500], nodes[500:502], nodes[502:]]
    edges = [pair for path in paths[:2] for pair in zip(path, path[1:])] + [
        (nodes[-1], leaf) for leaf in nodes[502:-1]
    ]
    rng.shuffle(edges)
    components_df = connected_components(stored(edges, "a long, b long"))
    assert_rows(components_df, [(node, min(path)) for path in paths for node in path])


def test_fits_broadcast_accepts_only_small_materialized_tables(
    spark, stored, configure
):
    small_df = stored([(i,) for i in range(1000)], "no long")
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)]), "no long"
    )
    assert (
        fits_broadcast(small_df)
        and not fits_broadcast(unknown_size_df)
        and not fits_broadcast(spark.range(10**9))
    )
    for threshold in ("1k", "100", "-1"):
        configure("spark.sql.autoBroadcastJoinThreshold", threshold)
        assert not fits_broadcast(small_df)


@pytest.mark.parametrize(
    ("rows", "width"), [(20_000_000, 0), (2000, 100_000)], ids=["long", "wide"]
)
def test_large_highly_compressed_table_is_not_broadcast(spark, stored, rows, width):
    compressed_df = materialize(
        spark.range(rows).select(
            (col("id") % 2).alias("key"), lit("x" * width).alias("text")
        )
    )
    assert estimate_scan_bytes(compressed_df) < 2**23 and not fits_broadcast(
        compressed_df
    )
    small_df = stored([(5, 5)], "key long, no long")
    large_df = spark.range(10**9).withColumnRenamed("id", "key")
    for joined_df in (
        skew_aware_join(small_df, compressed_df, "key", "left", salt_by="no"),
        join_large_table(compressed_df, large_df, "key"),
    ):
        assert (
            "SortMergeJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
        )


def test_broadcast_if_bounded_requires_numeric_columns_and_small_row_bound(spark):
    numeric_df = spark.range(5)
    string_df = spark.range(5).selectExpr("string(id)")
    assert broadcast_if_bounded(numeric_df, 1000) is not numeric_df
    assert (
        broadcast_if_bounded(numeric_df, 10**8) is numeric_df
        and broadcast_if_bounded(string_df, 1000) is string_df
    )


def test_intermediate_tables_stay_in_checkpoint_dir_until_scope_exits(spark):
    unscoped_path = _to_local_path(materialize(spark.range(5)).inputFiles()[0])
    with scratch_scope(spark):
        [scoped_df] = run_concurrently(spark, lambda: materialize(spark.range(5)))
        scoped_path = _to_local_path(scoped_df.inputFiles()[0])
        assert scoped_path.exists()
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for path in (unscoped_path, scoped_path)
    )
    assert unscoped_path.exists() and not scoped_path.exists()


def test_intermediate_tables_are_deleted_after_result_is_materialized(spark):
    intermediate_dfs = []

    def build_result():
        intermediate_dfs.append(materialize(spark.range(5)))
        return intermediate_dfs[0].filter("id > 2")

    result_df = materialize_with_cleanup(spark, build_result)
    assert not _to_local_path(intermediate_dfs[0].inputFiles()[0]).exists()
    assert_rows(result_df, [(3,), (4,)])
    drop_materialized(result_df)
    assert not _to_local_path(result_df.inputFiles()[0]).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_a_cluster(master):
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_spark, "table")
