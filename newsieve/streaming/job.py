"""Base classes for streaming jobs, providing checkpointing and exactly-once commits."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from newsieve.scale.scratch import materialize, scratch_scope, session_settings
from newsieve.sources.files import Location
from newsieve.sources.store import Change, TableStore

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# Keep operator state off-heap in RocksDB, and checkpoint only each batch's state changes.
_STATE_STORE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}
# Jobs without timeouts do not need a no-data batch when the watermark advances; the next batch evicts expired state.
SKIP_EMPTY_BATCHES_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
_start_lock = Lock()


class LateRowsError(RuntimeError):
    """Raised when rows are dropped because they arrived later than the job's watermark allows."""


def _fail_on_dropped_rows(queries: list[StreamingQuery]) -> None:
    recent_progress = (
        progress for query in queries for progress in query.recentProgress
    )
    if num_dropped := sum(
        op.numRowsDroppedByWatermark
        for progress in recent_progress
        for op in progress.stateOperators
    ):
        raise LateRowsError(
            f"{num_dropped} rows came later than the horizon and were not processed"
        )


def _await_queries(
    queries: list[StreamingQuery], until: Callable[[list[bool]], bool]
) -> None:
    """Wait until any or all queries terminate.

    Polls for dropped rows every second, because Spark retains progress only for the most recent batches.
    """
    while not until([query.awaitTermination(timeout=1) for query in queries]):
        _fail_on_dropped_rows(queries)
    _fail_on_dropped_rows(queries)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one folder, and resumes from there on restart."""

    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: Location):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def start(self, stream_df: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        """Start the job's queries on a streaming DataFrame; ``trigger`` is passed to ``DataStreamWriter.trigger``."""

    @contextmanager
    def _running(
        self, stream_df: DataFrame, overrides: Mapping[str, str], **trigger: Any
    ) -> Iterator[list[StreamingQuery]]:
        """Start the queries and stop them on exit. Settings apply only at startup, as each query keeps its own copy."""
        defaults = {
            name: self.spark.conf.get(name, value)
            for name, value in _STATE_STORE_DEFAULTS.items()
        }
        with _start_lock, session_settings(
            self.spark, defaults | self.settings | overrides
        ):
            queries = self.start(stream_df, **trigger)
        try:
            yield queries
        finally:
            for query in queries:
                query.stop()

    def catch_up(
        self, stream_df: DataFrame, state_partitions: int | None = None
    ) -> None:
        """Process all available data, in as many micro-batches as the source produces, then stop.

        The state partition count is fixed on a job's first run and defaults to the session's shuffle partitions. Each
        partition adds overhead to every batch, so a one-off run is faster with ``state_partitions`` near the core count.
        """
        overrides = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        with self._running(
            stream_df,
            overrides | {f"{_STATE_STORE_PREFIX}.unloadOnCommit": "true"},
            availableNow=True,
        ) as queries:
            _await_queries(queries, until=all)

    def backfill(self, replay: Iterable[DataFrame]) -> None:
        """Process each batch of a replayed table in order."""
        for stream_df in replay:
            self.catch_up(
                stream_df, state_partitions=self.spark.sparkContext.defaultParallelism
            )

    def keep_up(self, stream_df: DataFrame, interval: str) -> None:
        """Process a batch every ``interval`` until one of the job's queries fails or is stopped."""
        with self._running(stream_df, {}, processingTime=interval) as queries:
            _await_queries(queries, until=any)


class TableStreamJob(StreamJob):
    """A streaming job that updates several tables in each micro-batch.

    The tables and the batch ID are committed atomically. A batch that Spark retries after a failure is recognised
    by its ID, so its rows are neither lost nor duplicated.
    """

    output_mode = "append"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def revise(self, batch: DataFrame, store: TableStore) -> Mapping[str, Change]:
        """Return the table changes for one materialized micro-batch of :meth:`prepare` output."""

    def table(self, name: str) -> DataFrame:
        """Read a table as of the last committed batch."""
        return TableStore(self.spark, self.folder).read(name)

    def start(self, stream_df: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        commit_batch = partial(self._commit, TableStore(self.spark, self.folder))
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(commit_batch)
        )
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/_progress"
            )
        ]

    def _commit(self, store: TableStore, batch: DataFrame, number: int) -> None:
        with scratch_scope(self.spark):
            # Materialize even an already committed batch, because operator state is only saved when the batch runs.
            materialized_df = materialize(batch, self.spark)
            if number > store.properties.get("batch", -1):
                store.commit(self.revise(materialized_df, store), batch=number)
