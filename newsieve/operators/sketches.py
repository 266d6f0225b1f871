"""Approximate aggregations using mergeable sketches, which avoid shuffling the whole vocabulary or every hit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode_outer,
    spark_partition_id,
)

from newsieve.functions.text import Analyzer
from newsieve.operators.analysis import explode_tokens
from newsieve.operators.corpus import Corpus, extract_scored_texts
from newsieve.operators.queries import count_query_term_uses
from newsieve.scale.joins import skew_aware_join
from newsieve.scale.scratch import materialize

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
_MERGE_GROUPS = 256


def estimate_vocabulary_sizes(articles: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return exact ``documents`` and ``occurrences`` and approximate ``distinct_terms``, per source and overall."""
    texts = extract_scored_texts(articles.fillna("", "source"), "source")
    terms = texts.select(
        "source", posexplode_outer(analyzer.terms("text")).alias("at", "term")
    )
    per_source = terms.groupBy("source").agg(
        count_if(coalesce("at", lit(0)) == 0).alias("documents"),
        count("term").alias("occurrences"),
        hll_sketch_agg("term", _HLL_BITS).alias("sketch"),
    )
    per_source = materialize(per_source.withColumn("scope", lit("source")))
    overall = per_source.agg(
        F.sum("documents").alias("documents"),
        F.sum("occurrences").alias("occurrences"),
        hll_union_agg("sketch").alias("sketch"),
    )
    combined = per_source.unionByName(
        overall.fillna(0).withColumns({"scope": lit("all"), "source": lit("")})
    )
    estimate = hll_sketch_estimate("sketch").alias("distinct_terms")
    return combined.select("scope", "source", "documents", "occurrences", estimate)


def find_frequent_tokens(
    articles: DataFrame, analyzer: Analyzer, inverse_support: int = 1000
) -> DataFrame:
    """Return tokens with a relative frequency of at least 1 / ``inverse_support``, flagging those the analyzer drops.

    A frequent-items sketch never underestimates. This one is sized to overestimate by less than half the threshold,
    so tokens below half the threshold are never reported. Sketches are merged in two stages to keep the final task
    small.
    """
    max_items_tracked = 10 * inverse_support
    grouped = (
        explode_tokens(articles)
        .withColumn("group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
    )
    partial_sketches = grouped.agg(
        expr(f"approx_top_k_accumulate(token, {max_items_tracked})").alias("sketch"),
        count("*").alias("all"),
    )
    # Group by a constant so a corpus with no tokens yields no rows; a global aggregate fails to merge zero sketches.
    merged = partial_sketches.groupBy(lit("corpus")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("all").alias("all"),
    )
    top_tokens = merged.select(
        "all", inline(expr(f"approx_top_k_estimate(sketch, {2 * inverse_support})"))
    )
    frequent = top_tokens.filter(col("count") >= col("all") / inverse_support)
    return frequent.select(
        col("item").alias("token"),
        col("count").alias("estimate"),
        analyzer.drops(col("item")).alias("dropped"),
    )


def estimate_hit_counts(queries: DataFrame, corpus: Corpus) -> DataFrame:
    """Add an ``estimate`` of each query's hit count by merging per-term HyperLogLog sketches of document IDs.

    The cost scales with postings plus queries, whereas an exact count would scale with their product.
    """
    terms = queries.select("query_id", explode(array_distinct("terms")).alias("term"))
    matched_postings = skew_aware_join(
        corpus.postings,
        count_query_term_uses(queries),
        "term",
        "left_semi",
        salt_by="doc_id",
    )
    sketches = materialize(
        matched_postings.groupBy("term").agg(
            hll_sketch_agg("doc_id", _HLL_BITS).alias("sketch")
        )
    )
    sketches_by_query = skew_aware_join(
        terms, sketches, "term", salt_by="query_id"
    ).groupBy("query_id")
    estimates = sketches_by_query.agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate")
    )
    return queries.join(estimates, "query_id", "left").fillna(0, "estimate")


def score_quantiles(
    hits: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Return the approximate hit score per query and ``percentile``, with a relative rank error of 1 / ``accuracy``."""
    scores = percentile_approx(
        "score", [percentile / 100 for percentile in percentiles], accuracy
    )
    summaries = hits.groupBy("query_id").agg(
        count("*").alias("hits"), scores.alias("scores")
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "scores")).alias(
        "percentile", "score"
    )
    return summaries.select("query_id", "hits", by_percentile).select(
        "query_id", "percentile", "hits", "score"
    )
