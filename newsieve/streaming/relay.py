"""Two-stage streaming jobs, for work that needs batch joins or aggregations before a stateful operator.

A single streaming query cannot run them in that order. The first query therefore transforms each micro-batch with batch
operators and stages the result, which also reduces skew from hot keys. The second reads the staged output as a stream.
"""

from __future__ import annotations

from abc import abstractmethod
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from newsieve.scale.scratch import materialize, scratch_scope
from newsieve.sources.files import ManagedFolder, SharedPath
from newsieve.streaming.job import SKIP_EMPTY_BATCHES_CONF, StreamJob, TableStreamJob

# Default watermark delay: how far out of arrival order the input of a watermarked job may be.
DEFAULT_HORIZON = "1 hour"


class Relay(StreamJob):
    """Publishes each micro-batch's output exactly once. Requires a file system with atomic directory renames."""

    settings = SKIP_EMPTY_BATCHES_CONF
    schema: str

    @abstractmethod
    def prepare(self, feed: Any) -> DataFrame:
        """Apply the transformations that run in the streaming query plan."""

    @abstractmethod
    def digest(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Transform one materialized micro-batch from :meth:`prepare` into the rows to stage, matching ``schema``."""

    def digests(self, first_id: int = 0, last_id: int | None = None) -> DataFrame:
        """Read the staged output for an inclusive range of batch IDs, or for all batches if ``last_id`` is None."""
        paths = [
            f"{self.folder}/{batch_id}"
            for batch_id in (
                ["[0-9]*"] if last_id is None else range(first_id, last_id + 1)
            )
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def feed(self) -> DataFrame:
        """Read the staged output as a stream."""
        return self.spark.readStream.schema(self.schema).parquet(
            f"{self.folder}/[0-9]*"
        )

    def start(self, feed: Any, **trigger: Any) -> list[StreamingQuery]:
        writer = self.prepare(feed).writeStream.foreachBatch(self._publish)
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/_progress"
            )
        ]

    def _publish(self, batch: DataFrame, batch_id: int) -> None:
        output_path = SharedPath(self.spark, self.folder) / str(batch_id)
        with scratch_scope(self.spark), ManagedFolder(
            self.spark, self.folder, "draft"
        ) as temp_dir:
            # Evaluate the batch even if it was already published, because that is what commits operator state.
            materialized = materialize(batch, self.spark)
            if not output_path.exists():
                self.digest(materialized, batch_id).to(
                    StructType.fromDDL(self.schema)
                ).write.parquet(temp_dir.uri)
                temp_dir.path.move_to(output_path)


class RelayedJob(StreamJob):
    """Chains a relay with a downstream job that consumes its staged output and maintains the tables."""

    def __init__(self, relay: Relay, downstream: TableStreamJob):
        super().__init__(downstream.spark, downstream.folder)
        self.relay = relay
        self.follower = downstream

    def table(self, name: str) -> DataFrame:
        """Read a table as of the last completed micro-batch."""
        return self.follower.table(name)

    def start(self, feed: Any, **trigger: Any) -> list[StreamingQuery]:
        return [
            *self.relay.start(feed, **trigger),
            *self.follower.start(self.relay.feed(), **trigger),
        ]

    def catch_up(self, feed: Any, state_partitions: int | None = None) -> None:
        self.relay.catch_up(feed, state_partitions)
        self.follower.catch_up(self.relay.feed(), state_partitions)
