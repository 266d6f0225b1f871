"""Detect bursts in search demand with a per-term state machine driven by request counts and event-time timeouts.

Requests are pre-aggregated by term and hour before the stateful operator, so even a hot term costs one row per hour
and batch. Each term's state holds a day of counts. A timeout closes a burst when no further requests extend it,
and the state is evicted once the term has been idle for that day.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    explode,
    least,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from newsieve.functions.text import Analyzer
from newsieve.functions.time import MICROS_PER_HOUR, period_index
from newsieve.sources.files import Location
from newsieve.sources.store import Change, Replace, TableStore, Upsert
from newsieve.streaming.feeds import deduplicate_stream
from newsieve.streaming.job import TableStreamJob
from newsieve.streaming.relay import DEFAULT_HORIZON, Relay, RelayedJob

_HOUR_MS = MICROS_PER_HOUR // 1000
# Sentinel term added to every request, so that a request with no terms still advances event time.
_ANY_TERM = ""
_STATE_SCHEMA = "first_hour long, settled long, hours array<long>, counts array<long>, running array<long>"
_BURST_UPDATE_SCHEMA = (
    "term string, start long, end long, requests long, peak long, status string"
)


class Burst(NamedTuple):
    """A burst from ``start`` (inclusive) to ``end`` (exclusive), in hours since the Unix epoch."""

    start: int
    end: int
    requests: int
    peak: int


@dataclass(frozen=True)
class BurstRule:
    """Burst detection thresholds. An hour's baseline is the mean count of the preceding ``baseline_hours``.

    A burst opens when an hour's count reaches both ``least_requests`` and ``factor`` times its baseline. Each
    subsequent hour extends the burst if its count is strictly above its own baseline.
    """

    baseline_hours: int = 24
    least_requests: int = 3
    factor: float = 2


@dataclass
class TermHistory:
    """A term's recent hourly ``counts``.

    Hours before ``settled`` are final. ``running`` is the burst that includes the last finalized hour, if any.
    """

    rule: BurstRule
    first_hour: float = math.inf
    settled: float = -math.inf
    counts: Counter[int] = field(default_factory=Counter)
    running: Burst | None = None

    def bursts(self, end_hour: float = math.inf) -> list[Burst]:
        """Return the bursts not closed as of the last :meth:`settle`, using the counts before ``end_hour``."""
        rule = self.rule
        detected = [self.running] if self.running else []
        for hour in sorted(
            hour for hour in self.counts if self.settled <= hour < end_hour
        ):
            count, baseline = self.counts[hour], range(hour - rule.baseline_hours, hour)
            scaled_count = count * len(baseline)
            baseline_total = sum(self.counts.get(h, 0) for h in baseline)
            if detected and detected[-1].end == hour and scaled_count > baseline_total:
                start, _, requests, peak = detected.pop()
                detected.append(
                    Burst(start, hour + 1, requests + count, max(peak, count))
                )
            elif (
                baseline.start >= self.first_hour
                and count >= rule.least_requests
                and scaled_count >= rule.factor * baseline_total
            ):
                detected.append(Burst(hour, hour + 1, count, count))
        return detected

    def settle(self, end_hour: int) -> None:
        """Finalize all hours before ``end_hour`` and evict the counts that no later baseline needs."""
        self.running = next(
            (burst for burst in self.bursts(end_hour) if burst.end == end_hour), None
        )
        self.counts = Counter(
            {
                hour: n
                for hour, n in self.counts.items()
                if hour >= end_hour - self.rule.baseline_hours
            }
        )
        self.settled = end_hour

    def next_change(self) -> int:
        """Return the hour at whose start a burst closes, or else the last count expires, if no more requests arrive."""
        return 1 + min(
            (burst.end for burst in self.bursts()),
            default=max(self.counts) + self.rule.baseline_hours,
        )


def _update_term_state(
    rule: BurstRule, key: tuple[str], frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a term's state and emit its bursts as ``open``, ``closed``, or ``void`` if retracted by late requests."""
    history = TermHistory(rule)
    if state.exists:
        first_hour, finalized_until, hours, counts, active_burst = state.get
        history = TermHistory(
            rule,
            first_hour,
            finalized_until,
            Counter(dict(zip(hours, counts))),
            active_burst and Burst(*active_burst),
        )
    previous_bursts = history.bursts()
    for pdf in frames:
        history.first_hour = min([history.first_hour, *pdf["first_hour"].tolist()])
        for hour, requests in zip(pdf["hour"].tolist(), pdf["requests"].tolist()):
            history.counts[hour] += requests

    watermark_hour = state.getCurrentWatermarkMs() // _HOUR_MS
    bursts = history.bursts()
    updates = {burst.start: (*burst, "void") for burst in previous_bursts}
    updates |= {
        burst.start: (*burst, "closed" if burst.end < watermark_hour else "open")
        for burst in bursts
    }
    if key == (_ANY_TERM,):
        updates = {0: (max(history.counts), max(history.counts) + 1, 0, 0, "clock")}

    history.settle(watermark_hour)
    if history.counts:
        active_burst = history.running and list(history.running)
        state.update(
            (
                history.first_hour,
                watermark_hour,
                list(history.counts),
                list(history.counts.values()),
                active_burst,
            )
        )
        state.setTimeoutTimestamp(history.next_change() * _HOUR_MS - 1)
    else:
        state.remove()
    if updates:
        yield pd.DataFrame(
            [(*key, *row) for row in updates.values()],
            columns=["term", *Burst._fields, "status"],
        )


class _HourlyCountsRelay(Relay):
    schema = (
        "term string, hour long, requests long, arrived_at timestamp, first_hour long"
    )

    def __init__(
        self, spark: SparkSession, folder: Location, analyzer: Analyzer, horizon: str
    ):
        super().__init__(spark, folder)
        self.analyzer = analyzer
        self.horizon = horizon

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        requests_df = deduplicate_stream(
            stream_df.select("request_id", "arrived_at", "query_text"),
            "request_id",
            self.horizon,
        )
        terms = array_union(self.analyzer.terms("query_text"), array(lit(_ANY_TERM)))
        hour = period_index(unix_micros("arrived_at"), MICROS_PER_HOUR)
        return requests_df.select(
            terms.alias("terms"), hour.alias("hour"), "arrived_at"
        )

    def digest(self, batch: DataFrame, batch_id: int) -> DataFrame:
        metadata_store = TableStore(self.spark, self.folder)
        stored_first_hour = metadata_store.properties.get("first_hour")
        (first_hour,) = batch.agg(least(F.min("hour"), lit(stored_first_hour))).first()
        if first_hour != stored_first_hour:
            metadata_store.commit({}, first_hour=first_hour)
        by_term_and_hour = batch.withColumn("term", explode("terms")).groupBy(
            "term", "hour"
        )
        counts_df = by_term_and_hour.agg(
            F.count("*").alias("requests"), F.max("arrived_at").alias("arrived_at")
        )
        return counts_df.withColumn("first_hour", lit(first_hour).cast("long"))


class _BurstDetectionJob(TableStreamJob):
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: Location, rule: BurstRule, horizon: str
    ):
        super().__init__(spark, folder)
        self.rule = rule
        self.horizon = horizon

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        by_term = stream_df.withWatermark("arrived_at", self.horizon).groupBy("term")
        update_state = partial(_update_term_state, self.rule)
        return by_term.applyInPandasWithState(
            update_state,
            _BURST_UPDATE_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )

    def revise(self, batch: DataFrame, store: TableStore) -> Mapping[str, Change]:
        status = col("status")
        updates_df = batch.withColumn(
            "burst_start", timestamp_micros(col("start") * MICROS_PER_HOUR)
        )
        hours = (col("end") - col("start")).cast("int").alias("hours")
        is_closed = (status == "closed").alias("closed")
        valid_df = updates_df.where(status.isin("open", "closed"))
        bursts_df = valid_df.select(
            "term", "burst_start", hours, "requests", "peak", is_closed
        )
        clock_df = updates_df.where(status == "clock").select(
            col("burst_start").alias("latest_hour")
        )
        latest_hour_df = clock_df.union(store.read_like("clock", clock_df)).agg(
            F.max("latest_hour").alias("latest_hour")
        )
        return {
            "bursts": Upsert(bursts_df, updates_df.select("term", "burst_start")),
            "clock": Replace(latest_hour_df),
        }


class DemandBursts(RelayedJob):
    """Maintains the ``bursts`` table: consecutive UTC arrival hours in which a term's search volume spiked.

    A burst appears as soon as a request opens it. It becomes ``closed`` and immutable once the watermark passes the
    hour following it. No burst opens until the log covers a full baseline window. The job fails if requests are out
    of arrival order by more than the horizon (the watermark delay), which should be shorter than that window.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Location,
        analyzer: Analyzer,
        rule: BurstRule = BurstRule(),
        redelivery_horizon: str | None = None,
    ):
        horizon = redelivery_horizon or DEFAULT_HORIZON
        counts_relay = _HourlyCountsRelay(spark, f"{folder}/counts", analyzer, horizon)
        super().__init__(counts_relay, _BurstDetectionJob(spark, folder, rule, horizon))

    def bursts(self) -> DataFrame:
        """Return all bursts, flagged as ``ongoing`` if they include the hour of the latest arrival."""
        store = TableStore(self.spark, self.folder)
        last_hour = unix_micros("burst_start") + (col("hours") - 1) * MICROS_PER_HOUR
        is_ongoing = last_hour == unix_micros(store.read("clock").scalar())
        return store.read("bursts").withColumn("ongoing", is_ongoing).drop("closed")
