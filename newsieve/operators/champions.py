"""Top-k retrieval for large query batches, using champion lists to avoid scoring every hit.

A term's champion list holds the documents in which it scores highest. A query's candidates are the union of its terms'
champion lists, and are scored exactly. No other document can exceed the sum of the lists' cutoff scores, so this upper
bound determines which results are guaranteed to be in the top k. Queries with too few guaranteed results get a second
pass over only the documents that could still beat the first-pass results (Turtle and Flood's MaxScore, 1995).

This is worthwhile when many queries share frequent terms. For a query file, :meth:`Scorer.top_hits` is faster.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, get, greatest, lit, when

from newsieve.operators.scoring import hit_order
from newsieve.operators.search import Search
from newsieve.scale.joins import join_large_table, skew_aware_join
from newsieve.scale.ordering import top_n_per_group
from newsieve.scale.scratch import run_concurrently, materialize

# Prevents floating-point errors from pruning a posting that scores exactly at its bound.
_SCORE_EPSILON = 1e-6


def _impacts(search: Search) -> DataFrame:
    """Materialize ``(term, doc_id, impact)``: the score of each query term in each document that contains it."""
    statistics = materialize(
        search.scorer.terms.drop("query_id", "uses", "weight").distinct()
    )
    postings = skew_aware_join(
        search.corpus.postings, statistics, "term", salt_by="doc_id"
    )
    return materialize(
        postings.select("term", "doc_id", search.scorer.model.alias("impact"))
    )


def _rescore_candidates(candidates: DataFrame, search: Search, limit: int) -> DataFrame:
    """Score ``(query_id, doc_id)`` pairs exactly, reading tf from the document rows, and keep each query's top hits."""
    documents = search.corpus.documents.selectExpr(
        "doc_id", "doc_length", "counts.term AS held", "counts.tf AS tfs"
    )
    candidate_docs = join_large_table(
        candidates.select("query_id", "doc_id").distinct(), documents, "doc_id"
    )
    tf = get("tfs", (array_position("held", col("term")) - 1).cast("int"))
    with_tf = skew_aware_join(
        candidate_docs, search.scorer.terms, "query_id", salt_by="doc_id"
    ).withColumn("tf", tf)
    term_score = when(col("tf") > 0, col("weight") * search.scorer.model)
    scores = with_tf.groupBy("query_id", "doc_id").agg(F.sum(term_score).alias("score"))
    return top_n_per_group(scores, ["query_id"], hit_order(), limit).select(
        "query_id", "rank", "doc_id", "score"
    )


def _term_upper_bounds(champion_lists: DataFrame, list_size: int) -> DataFrame:
    """Return each term's impact upper bound for all documents (``highest``) and outside its champion list (``cut``)."""
    cutoff_impact = when(col("rank") == list_size, col("impact"))
    return champion_lists.groupBy("term").agg(
        greatest(F.max("impact"), lit(0.0)).alias("highest"),
        greatest(F.max(cutoff_impact), lit(0.0)).alias("cut"),
    )


def _unresolved_query_terms(
    bounded_terms: DataFrame, first_pass_hits: DataFrame, limit: int, max_misses: int
) -> DataFrame:
    """Return the terms of queries with too few guaranteed results, and the impact ``needed`` for the second pass.

    However the score threshold is split among the terms, a better document must reach the share of at least one term.
    The most frequent terms are allocated their full upper bound, so their long posting lists add almost no candidates.
    """
    thresholds = first_pass_hits.groupBy("query_id").agg(
        F.max(when(col("rank") == limit - max_misses, col("score"))).alias(
            "last_to_prove"
        ),
        F.max(when(col("rank") == limit, col("score") - _SCORE_EPSILON)).alias(
            "to_beat"
        ),
    )
    weight = col("weight")
    query_window = Window.partitionBy("query_id")
    max_contribution = weight * col("highest")
    bounds = {
        "outsider": F.sum(weight * col("cut")).over(query_window),
        "borne": F.sum(max_contribution).over(
            query_window.orderBy(desc("documents"), "term")
        )
        - max_contribution,
    }
    with_thresholds = bounded_terms.withColumns(bounds).join(
        thresholds.dropna(), "query_id"
    )
    remaining_score = greatest(col("to_beat") - col("borne"), lit(0.0))
    min_impact = (
        when(col("to_beat") > 0, remaining_score / weight)
        .otherwise(-math.inf)
        .alias("needed")
    )
    return with_thresholds.filter(col("last_to_prove") < col("outsider")).select(
        "query_id", "term", min_impact
    )


def approx_top_k_hits(
    search: Search, limit: int, max_misses: int = 1, champions: int = 64
) -> DataFrame:
    """Return ``limit`` exactly scored hits per query, or all if fewer. At most ``max_misses`` are not true top hits."""
    list_size = max(champions, limit)
    impacts = _impacts(search)
    terms = search.scorer.terms
    champion_lists = materialize(
        top_n_per_group(impacts, ["term"], [desc("impact"), desc("doc_id")], list_size)
    )
    bounds, first_pass_hits = run_concurrently(
        terms.sparkSession,
        lambda: materialize(_term_upper_bounds(champion_lists, list_size)),
        lambda: materialize(
            _rescore_candidates(
                skew_aware_join(terms, champion_lists, "term", salt_by="query_id"),
                search,
                limit,
            )
        ),
    )
    unresolved = materialize(
        _unresolved_query_terms(
            skew_aware_join(terms, bounds, "term", salt_by="query_id"),
            first_pass_hits,
            limit,
            max_misses,
        )
    )
    candidates = skew_aware_join(impacts, unresolved, "term", salt_by="doc_id").filter(
        col("impact") >= col("needed")
    )
    return first_pass_hits.join(unresolved, "query_id", "left_anti").unionByName(
        _rescore_candidates(candidates, search, limit)
    )
