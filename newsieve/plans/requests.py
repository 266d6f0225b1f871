"""Reports on the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsieve.operators import follow_ups, query_log, result_cache, sketches, spelling
from newsieve.operators.champions import approx_top_k_hits
from newsieve.operators.corpus import Corpus
from newsieve.operators.queries import collect_terms_if_small
from newsieve.operators.search import RESULTS_PER_QUERY, Search
from newsieve.scale.scratch import materialize, scratch_folder
from newsieve.sources.tables import Archive, write_table


def _texts(archive: Archive) -> DataFrame:
    return query_log.analyze_logged_texts(archive.search_log, archive.analyzer)


def _search(archive: Archive, query_texts: DataFrame, *carry: str) -> Search:
    return Search.of_articles(
        archive.articles,
        query_log.build_logged_queries(query_texts),
        archive.analyzer,
        carry=carry,
    )


def _build_result_cache(archive: Archive) -> DataFrame:
    return query_log.build_result_cache(
        _search(archive, _texts(archive), "id", "title")
    )


def rank_logged_queries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a result cache: up to ten non-redundant hits for every distinct query in the log."""
    return write_table(
        _build_result_cache(Archive(spark, data_dir)),
        output or scratch_folder(spark, "result-cache"),
    )


def approx_top_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten hits per distinct logged query from pruned posting lists; at most one is outside the exact top ten."""
    archive = Archive(spark, data_dir)
    search = _search(archive, _texts(archive))
    hits = approx_top_k_hits(search, RESULTS_PER_QUERY).join(search.queries, "query_id")
    return hits.select("query_key", "rank", "doc_id", "score")


def approx_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hit count of each distinct logged query, for an "about n results" label."""
    archive = Archive(spark, data_dir)
    search = _search(archive, _texts(archive))
    return sketches.estimate_hit_counts(search.queries, search.corpus).select(
        "query_key", "requests", "estimate"
    )


def unanswered_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List logged queries that no document fully matches, with the reason and the number of users affected."""
    archive = Archive(spark, data_dir)
    query_texts = _texts(archive)
    return query_log.find_unanswered_queries(
        _search(archive, query_texts), archive.search_log, query_texts
    )


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a "did you mean" correction for each searched term that is not in the corpus."""
    archive = Archive(spark, data_dir)
    corpus = Corpus.of_articles(archive.articles, archive.analyzer, carry=())
    return spelling.suggest_spellings(
        query_log.count_searched_terms(_texts(archive)), corpus.statistics
    )


def author_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each author's impressions across the logged searches, and their articles that would never be shown."""
    archive = Archive(spark, data_dir)
    return query_log.exposure_by_author(archive.articles, _build_result_cache(archive))


def query_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an autocomplete table with five popular, answerable queries per prefix."""
    archive = Archive(spark, data_dir)
    phrases = query_log.aggregate_typed_phrases(archive.search_log, archive.analyzer)
    corpus = Corpus.of_articles(
        archive.articles, archive.analyzer, collect_terms_if_small(phrases), carry=()
    )
    return query_log.build_completions(phrases, corpus)


def related_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest five follow-up queries per query, based on what users searched for next."""
    archive = Archive(spark, data_dir)
    query_texts = _texts(archive)
    transitions = follow_ups.count_query_transitions(archive.search_log, query_texts)
    search = _search(archive, query_texts)
    answerable_keys = search.queries.join(
        search.scorer.terms, "query_id", "left_semi"
    ).select("query_key")
    return follow_ups.suggest_follow_ups(transitions, materialize(answerable_keys))


def stale_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each cached result as original, revised or withdrawn as of the time of the request that showed it."""
    archive = Archive(spark, data_dir)
    query_texts = _texts(archive)
    requests = result_cache.deduplicate_and_key_requests(
        archive.search_log, query_texts, "requested_at"
    )
    return result_cache.get_result_states_as_of(
        _search(archive, query_texts, "id", "title"), requests, archive.article_changes
    )


def size_result_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged requests that an LRU query cache would serve at each doubling of its capacity."""
    archive = Archive(spark, data_dir)
    requests = result_cache.deduplicate_and_key_requests(
        archive.search_log, _texts(archive), "arrived_at"
    )
    return result_cache.cache_hits_by_capacity(requests)
