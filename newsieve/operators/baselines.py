"""BM25 baseline ranking, plus pooling and rank fusion with DPH."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from newsieve.functions.weighting import bm25
from newsieve.operators.scoring import Scorer, hit_order
from newsieve.scale.ordering import top_n_per_group

RANKING_DEPTH = 100

# The damping constant of reciprocal rank fusion (Cormack, Clarke and Buettcher, 2009).
_RRF_K = 60


def bm25_score(k1: float = 1.2, b: float = 0.75) -> Column:
    """Return the aggregate that sums BM25 over a hit's matched terms. Repeated query terms count once per use."""
    return F.sum(col("uses") * bm25(k1, b))


def rank_by_models(
    scorer: Scorer, models: Mapping[str, Column], limit: int
) -> DataFrame:
    """Return ``(model, query_id, rank, doc_id, score)`` for each scoring aggregate, in one pass over the postings."""
    hits = scorer.hits(measures=models).select("query_id", "doc_id", *models)
    scored = hits.unpivot(["query_id", "doc_id"], list(models), "model", "score")
    return top_n_per_group(scored, ["model", "query_id"], hit_order(), limit)


def bm25_hits(scorer: Scorer, limit: int = RANKING_DEPTH) -> DataFrame:
    """Return the top ``limit`` hits for each query, ranked by BM25."""
    return rank_by_models(scorer, {"bm25": bm25_score()}, limit).select(
        "query_id", "rank", "doc_id", "score"
    )


def pooled_hits(scorer: Scorer, depth: int) -> DataFrame:
    """Pool the top ``depth`` hits of both models. ``dph_rank`` or ``bm25_rank`` is null if that list lacks the hit."""
    models = {"dph": F.sum(col("weight") * scorer.model), "bm25": bm25_score()}
    ranks = [
        F.min(when(col("model") == model, col("rank"))).alias(f"{model}_rank")
        for model in models
    ]
    return (
        rank_by_models(scorer, models, depth).groupBy("query_id", "doc_id").agg(*ranks)
    )


def fused_hits(
    scorer: Scorer, limit: int = 10, depth: int = RANKING_DEPTH
) -> DataFrame:
    """Combine the DPH and BM25 rankings using reciprocal rank fusion."""
    rrf_scores = [
        coalesce(1 / (_RRF_K + col(rank_col)), lit(0.0))
        for rank_col in ("dph_rank", "bm25_rank")
    ]
    scored = pooled_hits(scorer, depth).withColumn(
        "score", rrf_scores[0] + rrf_scores[1]
    )
    ranked = top_n_per_group(scored, ["query_id"], hit_order(), limit)
    return ranked.select("query_id", "rank", "doc_id", "score", "dph_rank", "bm25_rank")
