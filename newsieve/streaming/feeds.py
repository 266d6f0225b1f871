"""Sources for the streaming jobs: landing folders and replays of stored tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, spark_partition_id
from pyspark.sql.types import StructType

from newsieve.scale.scratch import scratch_folder
from newsieve.scale.sizing import estimate_scan_bytes
from newsieve.sources.files import Location, SharedPath

_FILES_PER_CORE = 4
_LARGE_FILE_BYTES = 128 * 2**20


def _max_files_per_trigger(spark: SparkSession) -> int:
    return _FILES_PER_CORE * spark.sparkContext.defaultParallelism


def read_parquet_stream(
    spark: SparkSession,
    folder: Location,
    schema: StructType,
    batch_files: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in a folder, oldest first and by default a few files per core per batch."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", batch_files or _max_files_per_trigger(spark)
    )
    return reader.parquet(str(folder))


def read_text_stream(spark: SparkSession, folder: Location) -> DataFrame:
    """Stream the text files that land in a folder as ``(file, line)`` rows."""
    lines_df = spark.readStream.option(
        "maxFilesPerTrigger", _max_files_per_trigger(spark)
    ).text(str(folder))
    return lines_df.select(
        col("_metadata.file_name").alias("file"), col("value").alias("line")
    )


def deduplicate_stream(
    stream_df: DataFrame, key: str, horizon: str | None
) -> DataFrame:
    """Drop redelivered rows, identified by ``key``.

    Keys are kept indefinitely in the on-disk state store, unless a ``horizon`` such as ``"7 days"`` sets a watermark
    delay on ``arrived_at``. In that case, a job fails if rows arrive later than the watermark allows.
    """
    if horizon is None:
        return stream_df.dropDuplicates([key])
    return stream_df.withWatermark("arrived_at", horizon).dropDuplicates(
        [key, "arrived_at"]
    )


class Replay:
    """Replays a stored table as an ordered stream of about ``batches`` batches or more, for backfills and testing.

    Each iteration moves one more batch into the landing folder and yields the stream. A reader that catches up between
    iterations therefore gets the batches in order, regardless of file modification times. A batch is at most a few
    files per core, so a large table produces more batches.
    """

    def __init__(self, table: DataFrame, *order: Column | str, batches: int = 3):
        spark = table.sparkSession
        num_large_files = estimate_scan_bytes(table) // _LARGE_FILE_BYTES
        batch_files = min(
            max(num_large_files // batches, spark.sparkContext.defaultParallelism),
            _max_files_per_trigger(spark),
        )
        folder = SharedPath(spark, scratch_folder(spark, "replay"))
        self._waiting = folder / "waiting"
        self._landed = folder / "landed"
        partitioned_df = table.repartitionByRange(
            max(batches * batch_files, num_large_files), *order
        )
        batched_df = partitioned_df.withColumn(
            "replay_batch", floor(spark_partition_id() / batch_files)
        )
        batched_df.write.partitionBy("replay_batch").parquet(str(self._waiting))
        if not self._batches():
            table.limit(0).write.parquet(str(self._landed / "empty"))
        self._landed.make_folder()
        self._feed = spark.readStream.schema(table.schema).parquet(f"{self._landed}/*")

    def _batches(self) -> dict[int, SharedPath]:
        return {
            int(str(path).rpartition("=")[2]): path
            for path in self._waiting.glob("replay_batch=*")
        }

    def __iter__(self) -> Iterator[DataFrame]:
        if self._landed.names():
            yield self._feed
        for batch_id, batch_path in sorted(self._batches().items()):
            batch_path.move_to(self._landed / str(batch_id))
            yield self._feed


def zip_replays(*replays: Iterable[DataFrame]) -> Iterator[list[DataFrame]]:
    """Advance several replays in lockstep and yield their streams. An exhausted replay repeats its last stream."""
    stream_dfs = [None] * len(replays)
    for next_dfs in zip_longest(*replays):
        stream_dfs = [
            stream_df if next_df is None else next_df
            for stream_df, next_df in zip(stream_dfs, next_dfs)
        ]
        yield stream_dfs
