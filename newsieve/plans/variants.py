"""Alternative retrieval methods and result presentations for the query file."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from newsieve.operators import baselines, feedback, positional, presentation, scopes
from newsieve.plans.setup import (
    load_file_queries,
    build_file_search,
    build_full_vocabulary_search,
)
from newsieve.sources.tables import Archive

_YEAR_2023 = (datetime(2023, 1, 1, tzinfo=UTC), datetime(2024, 1, 1, tzinfo=UTC))


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all documents containing each query as a phrase, with the match count and whether the title matches."""
    archive = Archive(spark, data_dir)
    return positional.find_phrase_matches(
        archive.articles, load_file_queries(archive), archive.analyzer
    )


def proximity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents containing all of each query's terms, ranked by term proximity."""
    archive = Archive(spark, data_dir)
    return positional.rank_by_proximity(
        archive.articles, load_file_queries(archive), archive.analyzer
    )


def search_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top ten articles by best paragraph score, to surface matches deep in long articles."""
    archive = Archive(spark, data_dir)
    return scopes.rank_by_best_passage(
        archive.articles, load_file_queries(archive), archive.analyzer
    )


def search_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hits per source, scoring each source as a separate corpus."""
    archive = Archive(spark, data_dir)
    return scopes.hits_per_source(
        archive.articles, load_file_queries(archive), archive.analyzer
    )


def search_date_range(
    spark: SparkSession, data_dir: str, period: tuple[datetime, datetime] = _YEAR_2023
) -> DataFrame:
    """Return up to ten non-redundant hits per query within ``period``, scored with corpus-wide statistics."""
    archive = Archive(spark, data_dir)
    return scopes.results_in_period(
        archive.articles, load_file_queries(archive), archive.analyzer, *period
    )


def paragraph_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hits when scoring zero, one, five or all paragraphs, for choosing how much text to index."""
    archive = Archive(spark, data_dir)
    return scopes.hits_by_depth(
        archive.articles, load_file_queries(archive), archive.analyzer, [0, 1, 5, None]
    )


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all of each query's hits by source, article type and author, for faceted search."""
    return presentation.facet_counts(
        build_file_search(Archive(spark, data_dir), carry=presentation.FACETS).scorer
    )


def result_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a snippet paragraph for each result and highlight the query terms."""
    archive = Archive(spark, data_dir)
    search = build_file_search(archive)
    return presentation.build_snippets(
        search.distinct_results(), search.queries, archive.articles, archive.analyzer
    )


def diversify_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten of each query's top 100 hits, trading off score against title similarity with no hard threshold."""
    search = build_file_search(Archive(spark, data_dir))
    return presentation.diversify(
        search.corpus.with_titles(search.scorer.top_hits(baselines.RANKING_DEPTH))
    )


def expand_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten expansion terms per query by pseudo-relevance feedback from its top three hits."""
    return feedback.expansion_terms(
        build_full_vocabulary_search(Archive(spark, data_dir), carry=())
    )


def search_expanded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top ten documents after query expansion; some may contain none of the original terms."""
    return feedback.expanded_hits(
        build_full_vocabulary_search(Archive(spark, data_dir), carry=())
    )


def related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five other articles on the same subject for every document that is a search result."""
    search = build_full_vocabulary_search(Archive(spark, data_dir))
    return feedback.find_related_documents(search.corpus, search.distinct_results())


def rank_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top 100 hits by BM25, the baseline for evaluating DPH."""
    return baselines.bm25_hits(
        build_file_search(Archive(spark, data_dir), carry=()).scorer
    )


def fuse_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top ten documents by rank fusion of DPH and BM25."""
    return baselines.fused_hits(
        build_file_search(Archive(spark, data_dir), carry=()).scorer
    )


def ranking_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each query's top ten hits before and after applying the change feed, to assess the impact on users."""
    archive = Archive(spark, data_dir)
    return scopes.compute_ranking_drift(
        archive.articles,
        archive.article_changes,
        load_file_queries(archive),
        archive.analyzer,
    )
