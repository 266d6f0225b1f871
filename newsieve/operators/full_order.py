"""Rank all documents for each query without a full cross join.

In a query's full ranking, documents that contain none of its terms score 0 and sort by descending ``doc_id`` between
the positive and negative hits. Few of them are usually needed, so they are drawn from a small tail of the corpus
(its highest ``doc_id`` values). Only queries that exhaust the tail are retried with a larger one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from newsieve.functions.weighting import score_level
from newsieve.operators.row_scoring import RowScorer
from newsieve.operators.scoring import Scorer, hit_order
from newsieve.scale.ordering import top_n_per_group
from newsieve.scale.scratch import materialize

_INITIAL_TAIL_SIZE = 64
_TAIL_GROWTH_FACTOR = 32
_MAX_SHARDS = 4096

AnyScorer = Scorer | RowScorer


@dataclass(frozen=True)
class CorpusTail:
    """The approximately ``size`` documents with ``doc_id >= floor``, or the whole corpus if ``floor`` is None."""

    documents: DataFrame
    size: int
    floor: int | None
    listed: list[int] | None = None

    @property
    def whole(self) -> bool:
        return self.floor is None

    def offer_to(self, queries: DataFrame) -> DataFrame:
        """Return the Cartesian product of the queries and the tail's documents as ``(query_id, doc_id)`` rows."""
        if self.listed is not None:
            tail_docs = expr(f"array({', '.join(map(str, self.listed))})").cast(
                "array<long>"
            )
            return queries.select("query_id", explode(tail_docs).alias("doc_id"))
        num_shards = min(self.size // _INITIAL_TAIL_SIZE, _MAX_SHARDS)
        tail_docs = (
            self.documents
            if self.whole
            else self.documents.filter(col("doc_id") >= self.floor)
        )
        sharded_docs = tail_docs.select(
            "doc_id", pmod(xxhash64("doc_id"), lit(num_shards)).alias("shard")
        )
        replicated_queries = queries.select(
            "query_id", explode(sequence(lit(0), lit(num_shards - 1))).alias("shard")
        )
        return replicated_queries.join(sharded_docs.hint("merge"), "shard").drop(
            "shard"
        )

    def _filled(self, scorer: AnyScorer, queries: DataFrame) -> DataFrame:
        """Return all hits, padded with the tail's other documents at score 0. Hits below the tail bypass the padding."""
        in_tail = lit(True) if self.whole else col("doc_id") >= self.floor
        if isinstance(scorer, RowScorer):
            return (scorer.only(queries) if self.listed is None else scorer).hits(
                filled=in_tail
            )
        padded_hits = scorer.among(in_tail).hits(padding=self.offer_to(queries))
        return (
            padded_hits
            if self.whole
            else padded_hits.unionByName(scorer.among(~in_tail).hits())
        )

    def order(self, scorer: AnyScorer, queries: DataFrame) -> DataFrame:
        """Return the contiguous prefix of each query's full ranking that this tail covers."""
        padded_hits = self._filled(scorer, queries)
        if self.whole:
            return padded_hits
        return padded_hits.filter(
            (score_level() > 0) | ((score_level() == 0) & (col("doc_id") >= self.floor))
        )


def tails(documents: DataFrame) -> Iterator[CorpusTail]:
    """Yield progressively larger tails, ending with the whole corpus.

    Sampling only determines a larger tail's lower bound; the tail includes every document at or above that bound.
    """
    size = _INITIAL_TAIL_SIZE
    remaining = documents.select("doc_id")
    while True:
        is_first = size == _INITIAL_TAIL_SIZE
        floor_candidates = (
            remaining
            if is_first
            else remaining.sample(_INITIAL_TAIL_SIZE / size, seed=0)
        )
        doc_ids = [
            row.doc_id
            for row in floor_candidates.orderBy(desc("doc_id")).take(_INITIAL_TAIL_SIZE)
        ]
        floor = doc_ids[-1] if len(doc_ids) == _INITIAL_TAIL_SIZE else None
        yield CorpusTail(documents, size, floor, doc_ids if is_first else None)
        if floor is None:
            return
        size = size * _TAIL_GROWTH_FACTOR
        remaining = remaining.filter(col("doc_id") < floor)


def top_documents(
    scorer: AnyScorer, queries: DataFrame, documents: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``limit`` documents of each query's full ranking. ``hit`` is true if they contain a query term."""
    result_batches = []
    for tail in tails(documents):
        top_docs = materialize(
            top_n_per_group(
                tail.order(scorer, queries), ["query_id"], hit_order(), limit
            )
        )
        completed_queries = top_docs.filter(col("rank") == limit).select("query_id")
        pending_queries = queries.select("query_id").join(
            completed_queries, "query_id", "left_anti"
        )
        if tail.whole or pending_queries.isEmpty():
            result_batches.append(top_docs)
            break
        result_batches.append(top_docs.join(completed_queries, "query_id", "left_semi"))
        queries = materialize(pending_queries)
        scorer = scorer.covering(queries)
    ranked = reduce(DataFrame.unionByName, result_batches)
    return ranked.select(
        "query_id", "rank", "doc_id", "score", (col("matched_terms") > 0).alias("hit")
    )
