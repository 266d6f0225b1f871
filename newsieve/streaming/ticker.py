"""Streaming near-duplicate filter: each source's ticker emits a headline unless it is similar to a recent one.

Whether a headline is emitted depends on those emitted before it. To avoid processing a skewed source in a single task,
its headlines are split into chunks (the ``run`` column) that are folded in parallel, each from a speculative initial
state. The state holds only the last few titles, so replaying a short overlap with the previous chunk nearly always
reproduces it. Each initial state is then validated against the final state of the previous chunk. On any mismatch, the
initial states are recomputed from the last titles emitted by all preceding chunks, and chunks whose initial state
changed are folded again. One such pass propagates the state across any number of suppressed headlines. The result is
exact.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    flatten,
    floor,
    inline,
    last,
    lit,
    max_by,
    reverse,
    sequence,
    size,
    struct,
    when,
)

from newsieve.functions.arrays import collect_in_order
from newsieve.functions.distance import redundant
from newsieve.operators.changes import is_upsert
from newsieve.scale.joins import skew_aware_join
from newsieve.scale.ordering import add_row_numbers, top_n_per_group
from newsieve.scale.scratch import materialize
from newsieve.scale.sizing import repartition_for_compute
from newsieve.sources.files import Location
from newsieve.sources.store import Append, Change, TableStore, Upsert
from newsieve.streaming.feeds import deduplicate_stream
from newsieve.streaming.job import LateRowsError, TableStreamJob

_RUN_KEYS = ["source", "run"]


@dataclass(frozen=True)
class HeadlineDeduplicator:
    """Drops near-duplicates of the last ``memory`` emitted headlines. ``lead_in`` must not exceed ``run_length``."""

    memory: int = 10
    run_length: int = 160
    lead_in: int = 40

    def advance(
        self, headlines: DataFrame, tickers: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the emitted headlines with their ``item_no``, and the updated ticker state of their sources.

        ``tickers`` is the stored state: ``source``, the number of ``items`` emitted so far and the ``recent`` titles.
        """
        chunks = self._settle(self._guess(headlines, tickers))
        emitted = add_row_numbers(
            chunks.select("source", inline("shown")), ["source"], [asc("turn")], "place"
        )
        numbered = skew_aware_join(
            emitted, tickers.select("source", "items"), "source", "left", salt_by="turn"
        ).fillna(0, "items")
        item_no = (col("items") + col("place")).alias("item_no")

        updates = chunks.groupBy("source").agg(
            F.sum(size("shown")).alias("new"), max_by("after", "run").alias("after")
        )
        totals = updates.join(tickers, "source", "left").fillna(0, "items")
        state = totals.select(
            "source",
            (col("items") + col("new")).alias("items"),
            col("after").alias("recent"),
        )
        return numbered.select("source", item_no, "change_id", "title"), state

    def _fold(self, recent_titles: Column, headlines: Column) -> Column:
        """Return a struct of the emitted headlines (``shown``) and the updated recent titles (``after``)."""

        def update_state(state: Column, headline: Column) -> Column:
            title = headline["title"]
            is_duplicate = exists(
                state["after"], lambda recent_title: redundant(title, recent_title)
            )
            updated_titles = F.slice(
                array_prepend(state["after"], title), 1, self.memory
            )
            next_state = struct(
                array_append(state["shown"], headline).alias("shown"),
                updated_titles.alias("after"),
            )
            return when(is_duplicate, state).otherwise(next_state)

        initial_state = struct(
            F.slice(headlines, 1, 0).alias("shown"), recent_titles.alias("after")
        )
        return aggregate(headlines, initial_state, update_state)

    def _folded(self, chunks: DataFrame) -> DataFrame:
        fold_result = inline(array(self._fold(col("before"), col("headlines"))))
        return chunks.select("source", "run", "headlines", "before", fold_result)

    def _guess(self, headlines: DataFrame, tickers: DataFrame) -> DataFrame:
        """Return one row per chunk, with its ``headlines`` and its speculative initial state (``before``)."""
        numbered = add_row_numbers(
            headlines, ["source"], [asc("arrived_at"), asc("change_id")], "turn"
        )
        first_chunk, last_chunk = (
            floor((col("turn") - 1 + offset) / self.run_length)
            for offset in (0, self.lead_in)
        )
        partitioned = repartition_for_compute(
            numbered.withColumn("run", explode(sequence(first_chunk, last_chunk))),
            "source",
            "run",
        )
        chunks = partitioned.groupBy("source", "run").agg(
            collect_in_order("turn", struct("turn", "change_id", "title")).alias("all")
        )
        chunks = skew_aware_join(
            chunks, tickers.select("source", "recent"), "source", "left", salt_by="run"
        )

        chunk_offset = col("run") * self.run_length
        overlap = F.filter("all", lambda headline: headline["turn"] <= chunk_offset)
        initial_state = self._fold(
            coalesce("recent", array().cast("array<string>")), overlap
        )["after"]
        chunk_headlines = F.filter(
            "all", lambda headline: headline["turn"] > chunk_offset
        )
        return chunks.withColumns(
            {"headlines": chunk_headlines, "before": initial_state}
        )

    def _implied_starts(self, chunks: DataFrame) -> DataFrame:
        """Compute each chunk's initial state (``start``) from the current output of the preceding chunks."""
        window = Window.partitionBy("source").orderBy("run")
        new_titles = when(col("run") == 0, col("after")).otherwise(
            F.slice("after", 1, size("shown"))
        )
        non_empty = chunks.select("source", "run", new_titles.alias("news")).filter(
            size("news") > 0
        )
        latest_titles = flatten(
            reverse(collect_list("news").over(window.rowsBetween(1 - self.memory, 0)))
        )
        states = non_empty.select(
            "source", "run", F.slice(latest_titles, 1, self.memory).alias("state")
        )
        initial_state = last("state", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return chunks.join(states, _RUN_KEYS, "left").select(
            *_RUN_KEYS, "before", initial_state.alias("start")
        )

    def _settle(self, speculative_chunks: DataFrame) -> DataFrame:
        """Fold chunks until each starts from the previous one's final state. A source's first chunk is always exact."""
        chunks = initial_folds = materialize(self._folded(speculative_chunks))
        folds = initial_folds.drop("headlines").withColumn("attempt", lit(0))
        for attempt in count(1):
            previous_states = chunks.select(
                "source", (col("run") + 1).alias("run"), col("after").alias("actual")
            )
            if (
                chunks.join(previous_states, _RUN_KEYS)
                .filter(col("before") != col("actual"))
                .isEmpty()
            ):
                return chunks
            corrections = (
                self._implied_starts(chunks)
                .filter("before != start")
                .select(*_RUN_KEYS, col("start").alias("before"))
            )
            retry_chunks = repartition_for_compute(
                corrections.join(
                    initial_folds.select(*_RUN_KEYS, "headlines"), _RUN_KEYS
                ),
                *_RUN_KEYS,
            )
            recomputed = materialize(self._folded(retry_chunks).drop("headlines"))
            folds = folds.unionByName(recomputed.withColumn("attempt", lit(attempt)))
            chunks = top_n_per_group(folds, _RUN_KEYS, [desc("attempt")], 1)


class HeadlineTicker(TableStreamJob):
    """Deduplicates upserts by title per source and appends them to ``headlines``. Fails on out-of-order input."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Location,
        ticker: HeadlineDeduplicator | None = None,
        redelivery_horizon: str | None = None,
    ):
        super().__init__(spark, folder)
        self.ticker = ticker or HeadlineDeduplicator()
        self.redelivery_horizon = redelivery_horizon

    def prepare(self, feed: DataFrame) -> DataFrame:
        eligible = feed.filter(
            is_upsert() & col("source").isNotNull() & (col("title") != "")
        )
        headlines = eligible.select("source", "arrived_at", "change_id", "title")
        return deduplicate_stream(headlines, "change_id", self.redelivery_horizon)

    def revise(self, batch: DataFrame, store: TableStore) -> Mapping[str, Change]:
        arrival_key = struct("arrived_at", "change_id")
        bounds = materialize(
            batch.groupBy("source").agg(
                F.min(arrival_key).alias("first"), F.max(arrival_key).alias("last")
            )
        )
        schema_template = bounds.select(
            "source",
            lit(0).cast("long").alias("items"),
            array("source").alias("recent"),
            "last",
        )
        previous_state = store.read_like("tickers", schema_template)
        if (
            not bounds.drop("last")
            .join(previous_state, "source")
            .filter("first < last")
            .isEmpty()
        ):
            raise LateRowsError(
                "a headline came after later ones of its outlet had been shown"
            )
        emitted, tickers = self.ticker.advance(batch, previous_state.drop("last"))
        updated_state = tickers.join(bounds.drop("first"), "source")
        return {
            "headlines": Append(emitted),
            "tickers": Upsert(updated_state, bounds.select("source")),
        }
