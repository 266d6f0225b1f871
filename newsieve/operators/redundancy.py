"""Redundancy filter: scan a ranking in order, keeping a document unless its title is a near-duplicate of a kept one.

This greedy scan, called a walk, is inherently sequential, but no task processes a whole ranking. Each pass selects a
page of candidates per query with a distributed top-k and folds it into the query's kept list. Most queries need only
one page. For the rest, a distributed filter first removes every candidate that the kept list already excludes, so the
next page starts with a document that will be kept. A walk for ``limit`` results is therefore exact after at most
``limit + 1`` passes, regardless of how many duplicate titles the ranking contains.

A walks table has one row per ``query_id`` and ``threshold_pct``, with the results so far in the ``kept`` array.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_size,
    coalesce,
    col,
    exists,
    explode,
    get,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from newsieve.functions.arrays import collect_in_order
from newsieve.functions.distance import redundant
from newsieve.functions.reuse import built_once
from newsieve.functions.weighting import score_level
from newsieve.operators.bounded_hits import BoundedHits
from newsieve.operators.full_order import AnyScorer, CorpusTail, tails
from newsieve.operators.row_scoring import RowScorer
from newsieve.operators.scoring import hit_order
from newsieve.scale.joins import broadcast_if_bounded, skew_aware_join
from newsieve.scale.ordering import add_row_numbers, top_n_per_group
from newsieve.scale.scratch import materialize, materialize_counting
from newsieve.scale.sizing import repartition_for_compute

WALK_KEY = ["query_id", "threshold_pct"]

_ENTRY_FIELDS = ("doc_id", "score", "title")
_KEPT_SCHEMA = "array<struct<doc_id: bigint, score: double, title: string>>"

# An extra pass costs more than prefetching rows, so pages are larger when there are fewer walks.
_ROWS_PER_PASS = 25_000
_MAX_PAGE_SIZE = 1000
_DEPTH_GROWTH_FACTOR = 16

CandidateFn = Callable[[AnyScorer, DataFrame], DataFrame]
"""Returns candidate ``(query_id, doc_id, score)`` rows, given a scorer and the walks it is restricted to."""


def init_walks(queries: DataFrame, *thresholds_pct: int) -> DataFrame:
    """Create a walk with an empty ``kept`` list for each query and threshold."""
    walks = queries.select(
        "query_id", explode(lit(list(thresholds_pct))).alias("threshold_pct")
    )
    return walks.withColumn("kept", array().cast(_KEPT_SCHEMA))


def explode_kept_results(walks: DataFrame) -> DataFrame:
    """Return one row per walk and kept document, with ``rank``, ``doc_id``, ``score`` and ``title``."""
    entries = walks.select(*WALK_KEY, posexplode("kept").alias("at", "entry"))
    return entries.select(*WALK_KEY, (col("at") + 1).alias("rank"), "entry.*")


def _is_redundant_title(title: Column, kept: Column) -> Column:
    return exists(
        kept, lambda entry: redundant(title, entry["title"], col("threshold_pct"))
    )


@built_once
def _is_already_seen() -> Column:
    """Check whether the row is already kept, or is excluded by an exact title match with a kept document."""
    title = col("title")
    same_title = (
        (title != "") & (col("threshold_pct") > 0) & array_contains("kept.title", title)
    )
    return same_title | array_contains("kept.doc_id", col("doc_id"))


def _deduplicate_by_title(candidates: DataFrame) -> DataFrame:
    """Drop repeats of a non-empty title per query: the first row, or whatever excludes it, would exclude them anyway."""
    keyed = candidates.withColumn("untitled", when(col("title") == "", col("doc_id")))
    return top_n_per_group(keyed, ["query_id", "title", "untitled"], hit_order(), 1)


@built_once
def _collect_page() -> Column:
    return collect_in_order("rank", struct(*_ENTRY_FIELDS)).alias("page")


@built_once
def _apply_page(limit: int) -> Column:
    """Return the ``kept`` list after folding in the entries of ``page``."""

    def append_if_eligible(kept: Column, entry: Column) -> Column:
        should_skip = (size(kept) >= limit) | array_contains(
            kept["doc_id"], entry["doc_id"]
        )
        return when(
            should_skip | _is_redundant_title(entry["title"], kept), kept
        ).otherwise(array_append(kept, entry))

    return coalesce(aggregate("page", "kept", append_if_eligible), "kept")


@dataclass(frozen=True)
class Stage:
    """The walks that finished within one corpus tail, and a scorer that covers their queries."""

    tail: CorpusTail
    scorer: AnyScorer
    walks: DataFrame


@dataclass(frozen=True)
class RedundancyFilter:
    """Keeps up to ``limit`` documents per walk, comparing the ``(doc_id, title)`` rows of ``titles``."""

    titles: DataFrame
    limit: int

    def walk(
        self, walks: DataFrame, scorer: AnyScorer, candidate_fn: CandidateFn
    ) -> DataFrame:
        """Advance every walk until it has kept ``limit`` documents or exhausted its candidates."""
        return self._advance(walks, scorer, candidate_fn, resumed=False)[0]

    def walk_bounded(self, hits: BoundedHits, threshold_pct: int) -> DataFrame:
        """Like :meth:`walk` over all hits, but read only a prefix of each ranking, extending it on every pass."""
        walks = hits.queries.withColumns(
            {"threshold_pct": lit(threshold_pct), "kept": array().cast(_KEPT_SCHEMA)}
        )
        finished = []
        page_size = 3 * self.limit
        is_running = col("running")
        for pass_index in count():
            walks = hits.at_depth(
                walks, 2.0 * self.limit * _DEPTH_GROWTH_FACTOR ** min(pass_index, 16)
            )
            candidates = hits.above_floor(walks)
            if pass_index == 0:
                pages = self._first_pages(candidates, page_size, walks=0)
            else:
                kept = walks.select(*WALK_KEY, "kept")
                pages = self._later_pages(
                    materialize(candidates), page_size, kept, measure_distances=True
                )
            updated = self._read_pages(
                walks, pages, page_size, "asked", "ladders", "floor"
            )
            is_truncated = (size("kept") < self.limit) & col("floor").isNotNull()
            walks, (num_running,) = materialize_counting(
                updated.withColumn("running", is_running | is_truncated), is_running
            )
            finished.append(walks.filter(~is_running).select(*WALK_KEY, "kept"))
            if not num_running:
                return reduce(DataFrame.unionByName, finished)
            walks = walks.filter(is_running)
            page_size = self._page_size(num_running)

    def _page_size(self, walks: int) -> int:
        return max(3 * self.limit, min(_ROWS_PER_PASS // max(walks, 1), _MAX_PAGE_SIZE))

    def walk_full_order(
        self, walks: DataFrame, scorer: AnyScorer, documents: DataFrame
    ) -> list[Stage]:
        """Walk each query's full ranking, padding with non-matching documents when there are too few hits."""
        stages, is_full = [], size("kept") >= self.limit
        for tail in tails(documents):
            finished, num_underfilled = self._advance(
                walks, scorer, tail.order, resumed=bool(stages)
            )
            stages.append(
                Stage(
                    tail, scorer, finished if tail.whole else finished.filter(is_full)
                )
            )
            if tail.whole or not num_underfilled:
                break
            walks = materialize(finished.filter(~is_full))
            scorer = scorer.covering(walks)
        return stages

    def _advance(
        self,
        walks: DataFrame,
        scorer: AnyScorer,
        candidate_fn: CandidateFn,
        resumed: bool,
    ) -> tuple[DataFrame, int]:
        """Return the finished walks and the number below ``limit``. ``resumed`` walks have read their first page."""
        finished = []
        num_underfilled = 0
        is_running = col("running")
        num_running = (
            len(scorer.query_ids) if isinstance(scorer, RowScorer) else walks.count()
        )
        for pass_index in count(1 if resumed else 0):
            page_size = self._page_size(num_running)
            candidates = candidate_fn(scorer, walks)
            if pass_index == 0:
                pages = self._first_pages(candidates, page_size, num_running)
            else:
                pages = self._later_pages(
                    candidates, page_size, walks, measure_distances=pass_index > 1
                )
            is_underfilled = ~is_running & (size("kept") < self.limit)
            updated = self._read_pages(walks, pages, page_size)
            walks, (num_running, newly_underfilled) = materialize_counting(
                updated, is_running, is_underfilled
            )
            finished.append(walks.filter(~is_running))
            walks = walks.filter(is_running)
            num_underfilled = num_underfilled + newly_underfilled
            if not num_running:
                return (
                    reduce(DataFrame.unionByName, finished).drop("running"),
                    num_underfilled,
                )
            scorer = scorer.covering(walks)

    def trace(self, stages: list[Stage]) -> DataFrame:
        """Return every document a walk visited, kept or not, with its position (``place``) in the full ranking."""
        last_kept = get("kept", self.limit - 1)
        sort_key = struct(score_level().alias("level"), "doc_id")
        cutoff = when(
            last_kept.isNotNull(),
            struct(score_level(last_kept["score"]).alias("level"), last_kept["doc_id"]),
        )
        visited = []
        for stage in stages:
            cutoffs = stage.walks.select(*WALK_KEY, cutoff.alias("stop"))
            candidates = skew_aware_join(
                stage.tail.order(stage.scorer, stage.walks),
                cutoffs,
                "query_id",
                salt_by="doc_id",
            )
            visited.append(
                candidates.filter(col("stop").isNull() | (sort_key >= col("stop")))
            )
        all_visited = materialize(
            reduce(DataFrame.unionByName, visited).select(*WALK_KEY, "doc_id", "score")
        )
        return add_row_numbers(all_visited, WALK_KEY, hit_order(), "place")

    def _first_pages(
        self, candidates: DataFrame, page_size: int, walks: int
    ) -> DataFrame:
        """Return the top candidates per query. If titles are absent, join them after the top-k, for those rows only."""
        entry_cols = [
            column for column in _ENTRY_FIELDS if column in candidates.columns
        ]
        top_candidates = top_n_per_group(
            candidates.select("query_id", *entry_cols),
            ["query_id"],
            hit_order(),
            page_size,
        )
        if "title" not in entry_cols:
            top_candidates = self.titles.join(
                broadcast_if_bounded(top_candidates, walks * page_size), "doc_id"
            )
        return top_candidates.groupBy("query_id").agg(_collect_page())

    def _later_pages(
        self,
        candidates: DataFrame,
        page_size: int,
        walks: DataFrame,
        measure_distances: bool,
    ) -> DataFrame:
        """Return the top candidates per walk that its kept list does not exclude.

        When a first page is not enough, the cause is almost always one repeated title. The second pass therefore only
        checks titles for equality. Distances are computed, once per distinct title, only if that is insufficient.
        """
        with_titles = (
            candidates
            if "title" in candidates.columns
            else candidates.join(self.titles, "doc_id")
        )
        is_excluded = _is_already_seen()
        if measure_distances:
            with_titles = _deduplicate_by_title(with_titles)
            is_excluded = is_excluded | _is_redundant_title(col("title"), col("kept"))
        remaining = skew_aware_join(
            with_titles, walks, "query_id", salt_by="doc_id"
        ).filter(~is_excluded)
        page = top_n_per_group(
            remaining.select(*WALK_KEY, *_ENTRY_FIELDS),
            WALK_KEY,
            hit_order(),
            page_size,
        )
        return page.groupBy(*WALK_KEY).agg(_collect_page())

    def _read_pages(
        self, walks: DataFrame, pages: DataFrame, page_size: int, *passthrough_cols: str
    ) -> DataFrame:
        join_keys = [key for key in WALK_KEY if key in pages.columns]
        # Repartition because folding a page is far more expensive than its data size suggests.
        with_pages = repartition_for_compute(walks, *join_keys).join(
            pages.hint("merge"), join_keys, "left"
        )
        updated = with_pages.withColumns(
            {"kept": _apply_page(self.limit), "read": array_size("page")}
        )
        is_running = (size("kept") < self.limit) & col("read").eqNullSafe(page_size)
        return updated.select(
            *WALK_KEY, "kept", *passthrough_cols, is_running.alias("running")
        )
