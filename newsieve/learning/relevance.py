"""A relevance model trained on assessor grades and cross-validated on held-out queries."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    col,
    greatest,
    lit,
    log1p,
    pmod,
    posexplode,
    signum,
    size,
    sqrt,
)

from newsieve.functions.text import Analyzer
from newsieve.functions.weighting import bm25
from newsieve.learning.vectors import (
    compute_unit_centroids,
    build_document_vectors,
    dot,
    explode_entries,
    weighted_sum,
)
from newsieve.operators.evaluation import PAIR
from newsieve.operators.search import Search
from newsieve.scale.joins import skew_aware_join
from newsieve.scale.scratch import run_concurrently, materialize

_FEEDBACK_DOCUMENTS = 10
_RIDGE_PENALTY = 0.1


def _feedback_similarity(search: Search, pairs: DataFrame) -> DataFrame:
    """Compute the cosine similarity between each pair's document and the centroid of its query's top hits.

    This pseudo-relevance feedback signal also distinguishes between documents that match no query term.
    """
    vectors, top_hits = run_concurrently(
        pairs.sparkSession,
        lambda: build_document_vectors(search.corpus, damped=True),
        lambda: materialize(search.scorer.top_hits(_FEEDBACK_DOCUMENTS).select(*PAIR)),
    )
    centroids = compute_unit_centroids(vectors.join(top_hits, "doc_id"), "query_id")
    shared_terms = skew_aware_join(
        explode_entries(vectors.join(pairs, "doc_id")),
        centroids,
        ["query_id", "term"],
        salt_by="doc_id",
    )
    return shared_terms.groupBy(*PAIR).agg(
        F.sum(col("weight") * col("pull")).alias("likeness")
    )


def add_pair_features(
    search: Search, pairs: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Add the ``dph`` score and a ``features`` array to materialized (query, document) pairs.

    The corpus must include all terms and a ``title`` column. No feature uses the grades, so labels cannot leak.
    """
    similarity = _feedback_similarity(search, pairs)
    hits = search.scorer.hits(measures={"bm25": F.sum(col("weight") * bm25())})
    enriched = pairs.join(
        search.corpus.documents.select("doc_id", "title", "doc_length"), "doc_id"
    )
    enriched = skew_aware_join(
        enriched,
        search.queries.select("query_id", "terms"),
        "query_id",
        salt_by="doc_id",
    )
    scored = enriched.join(hits, PAIR, "left").join(similarity, PAIR, "left").fillna(0)

    num_query_terms = greatest(size(array_distinct("terms")), lit(1))
    features = array(
        lit(1.0),
        "score",
        "bm25",
        signum("matched_terms"),
        col("matched_terms") / num_query_terms,
        size(array_intersect(analyzer.terms("title"), "terms")) / num_query_terms,
        log1p("doc_length"),
        sqrt("likeness"),
    )
    return scored.select(
        *pairs.columns, col("score").alias("dph"), features.alias("features")
    )


def _solve_ridge(gram: np.ndarray) -> list[float]:
    """Solve a ridge regression from the Gram matrix of its features, with the target in the last row and column."""
    num_features = len(gram) - 1
    return np.linalg.solve(
        gram[:-1, :-1] + _RIDGE_PENALTY * np.eye(num_features), gram[:-1, -1]
    ).tolist()


def cross_val_predict_grades(examples: DataFrame, folds: int = 3) -> DataFrame:
    """Add each example's ``fold`` and an out-of-fold ``prediction`` of its ``grade`` from a linear model.

    Folds are grouped by query. A linear model needs only the Gram matrix of the features, so a single
    aggregation trains the models for all folds.
    """
    examples = materialize(
        examples.withColumn("fold", pmod("query_id", lit(folds)).cast("int"))
    )
    augmented = examples.select(
        "fold", array_append("features", col("grade").cast("double")).alias("values")
    )
    first_row = augmented.first()
    width = len(first_row["values"]) if first_row else 1

    grouped = augmented.select("*", posexplode("values").alias("at", "value")).groupBy(
        "fold", "at"
    )
    fold_grams = np.zeros((folds, width, width))
    for fold, i, sums in grouped.agg(weighted_sum("value", "values", width)).collect():
        fold_grams[fold, i] = sums
    models = [
        _solve_ridge(np.delete(fold_grams, fold, axis=0).sum(axis=0))
        for fold in range(folds)
    ]
    weights = lit(models).cast("array<array<double>>")[col("fold")]
    return examples.withColumn("prediction", dot("features", weights))
