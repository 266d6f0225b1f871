"""Pseudo-relevance feedback: query expansion and related articles."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_list,
    lit,
    struct,
)

from newsieve.functions.distance import REDUNDANCY_THRESHOLD_PCT
from newsieve.functions.weighting import bo1
from newsieve.operators.corpus import Corpus, explode_postings
from newsieve.operators.queries import explode_query_terms
from newsieve.operators.redundancy import RedundancyFilter, explode_kept_results
from newsieve.operators.scoring import Scorer
from newsieve.operators.search import RESULTS_PER_QUERY, Search
from newsieve.operators.term_reports import keywords, term_order
from newsieve.scale.joins import join_large_table, skew_aware_join
from newsieve.scale.ordering import top_n_per_group
from newsieve.scale.scratch import materialize


def expansion_terms(
    search: Search, feedback_documents: int = 3, limit: int = 10
) -> DataFrame:
    """Return the terms with the highest Bo1 ``weight`` in each query's top hits. The corpus must index all terms."""
    top_docs = join_large_table(
        search.scorer.top_hits(feedback_documents), search.corpus.documents, "doc_id"
    )
    term_frequencies = (
        explode_postings(top_docs)
        .groupBy("query_id", "term")
        .agg(F.sum("tf").alias("tf"))
    )
    with_stats = skew_aware_join(
        term_frequencies,
        materialize(search.corpus.statistics),
        "term",
        salt_by="query_id",
    )
    weighted = with_stats.select("query_id", "term", bo1(col("tf")).alias("weight"))
    ranked = top_n_per_group(weighted, ["query_id"], term_order("weight"), limit).join(
        search.queries, "query_id"
    )
    in_query = array_contains("terms", col("term"))
    return ranked.select(
        "query_id", "rank", "term", "weight", in_query.alias("in_query")
    )


def expanded_hits(search: Search, limit: int = RESULTS_PER_QUERY) -> DataFrame:
    """Return the top documents for each expanded query. ``hit`` is true if they contain an original query term.

    Original and expansion terms are normalized separately, so that the maximum weight in each set is 1.
    """
    original = explode_query_terms(search.queries).selectExpr(
        "query_id", "term", "uses AS weight", "true AS own"
    )
    expansion = expansion_terms(search).selectExpr(
        "query_id", "term", "weight", "false AS own"
    )
    max_weight = F.max("weight").over(Window.partitionBy("query_id", "own"))
    scaled = (
        original.unionByName(expansion)
        .repartition("query_id")
        .withColumn("weight", col("weight") / max_weight)
    )
    merged = scaled.groupBy("query_id", "term").agg(
        F.sum("weight").alias("weight"), bool_or("own").alias("own")
    )
    normalized = merged.withColumn(
        "weight", col("weight") / F.sum("weight").over(Window.partitionBy("query_id"))
    )

    hits = Scorer.of(search.corpus, materialize(normalized)).top_hits(
        limit, measures={"hit": bool_or("own")}
    )
    return hits.select("query_id", "rank", "doc_id", "score", "hit")


def find_related_documents(
    corpus: Corpus, documents: DataFrame, limit: int = 5
) -> DataFrame:
    """Find related documents for each ``doc_id`` by searching for its keywords. The corpus must index all terms.

    Excludes copies of the source document and hits whose titles are near-duplicates of its title or an earlier result's.
    """
    with_titles = corpus.with_titles(documents.select("doc_id").distinct())
    source_docs = materialize(
        join_large_table(with_titles, corpus.documents.drop("title"), "doc_id")
    )
    doc_keywords = keywords(replace(corpus, postings=explode_postings(source_docs)))
    keyword_queries = (
        doc_keywords.groupBy("doc_id")
        .agg(collect_list("term").alias("terms"))
        .join(source_docs, "doc_id")
    )
    # Seed each result list with the source document so that near-duplicates of its title are filtered out too.
    seed_results = array(struct("doc_id", lit(0.0).alias("score"), "title"))
    initial_states = materialize(
        keyword_queries.select(
            col("doc_id").alias("query_id"),
            "terms",
            col("id").alias("own_id"),
            lit(REDUNDANCY_THRESHOLD_PCT).alias("threshold_pct"),
            seed_results.alias("kept"),
        )
    )

    def get_hits_excluding_source(scorer: Scorer, _states: DataFrame) -> DataFrame:
        return scorer.hits(carry=["id", "own_id"]).filter(
            coalesce(col("id") != col("own_id"), lit(True))
        )

    scorer = Scorer.of(corpus, explode_query_terms(initial_states, "own_id"))
    results = explode_kept_results(
        RedundancyFilter(corpus.titles, limit + 1).walk(
            initial_states, scorer, get_hits_excluding_source
        )
    )
    return results.filter(col("rank") > 1).select(
        col("query_id").alias("doc_id"),
        (col("rank") - 1).alias("rank"),
        col("doc_id").alias("related_doc_id"),
        "score",
    )
