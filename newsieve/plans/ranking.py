"""Reports on each stage of ranking the query file, from query terms and term scores to the filtered top ten."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from newsieve.operators import analysis, presentation, sketches
from newsieve.operators.profiles import OBSERVED, STANDARD, Profile
from newsieve.operators.queries import count_query_term_uses, with_term_counts
from newsieve.operators.scoring import score_postings
from newsieve.operators.search import Search
from newsieve.plans.setup import load_file_queries, build_file_search
from newsieve.scale.scratch import run_concurrently
from newsieve.sources.tables import Archive


def parse_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each query line into its ordered terms and their counts within the query."""
    return with_term_counts(load_file_queries(Archive(spark, data_dir)))


def query_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each query term's corpus frequency under both scoring profiles."""
    archive = Archive(spark, data_dir)
    return analysis.query_term_totals(
        archive.articles, load_file_queries(archive), archive.analyzer
    )


def substring_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List titles that match a query term by substring, with exact-match counts to show what loose matching adds."""
    archive = Archive(spark, data_dir)
    return analysis.find_title_matches(
        archive.articles,
        count_query_term_uses(load_file_queries(archive)),
        archive.analyzer,
    )


def term_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the DPH score and its input counts for each query term in each document that contains it."""
    search = build_file_search(Archive(spark, data_dir), carry=())
    scored_postings = score_postings(
        search.corpus, count_query_term_uses(search.queries)
    )
    return scored_postings.select(
        "term", "doc_id", "tf", "doc_length", "corpus_frequency", "score"
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each query, rank all documents containing at least one of its terms by mean DPH score."""
    return build_file_search(Archive(spark, data_dir), carry=()).ranked_hits()


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each query's scores, for choosing score thresholds."""
    return sketches.score_quantiles(
        build_file_search(Archive(spark, data_dir), carry=()).scorer.hits()
    )


def top_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top ten before redundancy filtering, padded with zero-score documents if needed."""
    return build_file_search(Archive(spark, data_dir), carry=()).top_documents()


def title_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise title distances within each unfiltered top ten and flag the redundant pairs."""
    search = build_file_search(Archive(spark, data_dir))
    return presentation.pairwise_title_distances(
        search.corpus.with_titles(search.top_documents())
    )


def distinct_top_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's final results: the top ten documents after removing near-duplicate titles."""
    return build_file_search(Archive(spark, data_dir)).distinct_results()


def explain_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each result's score into one row per query term, with contributions that sum to the score."""
    search = build_file_search(Archive(spark, data_dir))
    return presentation.term_score_contributions(search, search.distinct_results())


def redundancy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document removed by the redundancy filter with the result it is a near-duplicate of."""
    return build_file_search(Archive(spark, data_dir)).dropped_results()


def redundancy_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results and the ranking depth reached at four title distance thresholds, for threshold tuning."""
    return build_file_search(Archive(spark, data_dir)).results_by_threshold(
        [10, 30, 50, 70]
    )


def number_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results with the sequence numbers that legacy ranking files use in place of document ids."""
    search = build_file_search(Archive(spark, data_dir))
    return presentation.with_result_numbers(
        search.distinct_results(), search.queries, search.corpus.documents
    )


def nested_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one nested record per query with its terms and ordered results, for downstream applications."""
    archive = Archive(spark, data_dir)
    search = build_file_search(archive)
    return presentation.nest_results(
        search.queries, search.distinct_results(), archive.articles
    )


def compare_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each query's results under the standard and observed profiles to show the impact of switching."""
    archive = Archive(spark, data_dir)
    queries = load_file_queries(archive)

    def rank_with_profile(profile: Profile) -> tuple[DataFrame, str, str]:
        results = Search.of_articles(
            archive.articles, queries, archive.analyzer, profile
        ).distinct_results()
        return results, f"{profile.name}_rank", f"{profile.name}_score"

    rankings = run_concurrently(
        spark,
        partial(rank_with_profile, STANDARD),
        partial(rank_with_profile, OBSERVED),
    )
    return presentation.compare_rankings("doc_id", rankings)
