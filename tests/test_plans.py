"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from newsieve import Archive, StoredIndex, analyze_queries
from newsieve.operators.corpus import (
    count_terms,
    explode_postings,
    extract_scored_texts,
)
from newsieve.operators.full_order import tails
from newsieve.operators.positional import _with_query_term_positions
from newsieve.operators.presentation import build_snippets
from newsieve.operators.scoring import hit_order
from newsieve.plans.ranking import distinct_top_results
from newsieve.plans.setup import build_file_search
from newsieve.scale.ordering import top_n_per_group
from newsieve.sources.article_json import is_accepted, parse_articles
from tests.support import assert_rows, measured_work


@pytest.fixture
def archive(spark, models):
    return Archive(spark, models("awkward").folder)


@pytest.fixture
def plan(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_text_analysis_prunes_nested_fields_and_avoids_shuffles_and_python_udfs(
    archive, plan, as_if_large
):
    analysis_plan = plan(
        count_terms(extract_scored_texts(archive.articles, "doc_id"), archive.analyzer)
    )
    assert (
        "struct<doc_id:bigint,title:string,contents:array<struct<content:string,subtype:string>>>"
        in analysis_plan
    )
    assert not re.search("Exchange|Python", analysis_plan)
    assert analysis_plan.count("lower(") == 1


def test_filtering_parsed_lines_does_not_reparse_json(archive, plan):
    assert (
        plan(parse_articles(archive.article_lines).filter(is_accepted())).count(
            "from_json"
        )
        == 1
    )


def test_top_hits_applies_partial_limit_before_shuffling_by_query(archive, plan):
    ranking_plan = plan(build_file_search(archive, carry=()).scorer.top_hits(10))
    assert re.search(
        r"Exchange hashpartitioning\(query_id.*\n.*WindowGroupLimit.*Partial",
        ranking_plan,
    )
    assert re.findall(r"Exchange hashpartitioning\((\w+)", ranking_plan) == [
        "query_id",
        "doc_id",
    ]
    assert not re.search("CartesianProduct|NestedLoop", ranking_plan)


def test_top_hits_with_total_reuses_postings_exchange(archive, plan):
    hits_df = build_file_search(archive, carry=()).scorer.top_hits_with_total(10)
    hits_df.collect()
    assert re.search(r"ReusedExchange.*hashpartitioning\(doc_id", plan(hits_df))


def test_query_file_results_are_scored_padded_and_limited_before_shuffle(archive, plan):
    search = build_file_search(archive)
    _, scorer = search._filter(10)
    ranking_df = next(tails(search.corpus.documents)).order(scorer, search.queries)
    ranking_plan = plan(
        top_n_per_group(
            ranking_df.select("query_id", "doc_id", "score", "title"),
            ["query_id"],
            hit_order(),
            10,
        )
    )
    assert re.search(
        r"Exchange hashpartitioning\(query_id.*\n.*WindowGroupLimit.*Partial",
        ranking_plan,
    )
    assert (
        ranking_plan.count("hashpartitioning") == 1 and "from_json" not in ranking_plan
    )


def test_only_tail_documents_are_shuffled_for_padding_with_many_queries(archive, plan):
    search = build_file_search(archive, carry=())
    padded_plan, unpadded_plan = plan(
        next(tails(search.corpus.documents)).order(search.scorer, search.queries)
    ).split("\n   +- ")
    assert (
        "hashpartitioning(query_id" in padded_plan
        and "GreaterThanOrEqual(doc_id" in padded_plan
    )
    assert (
        "hashpartitioning(query_id" not in unpadded_plan
        and "LessThan(doc_id" in unpadded_plan
    )


def test_main_search_job_count_is_bounded(spark, models):
    with measured_work(spark) as metrics:
        distinct_top_results(spark, models("sf0.01").folder).collect()
    assert 0 < metrics.jobs <= 20


def test_proximity_search_stores_only_the_query_terms(archive, models):
    queries_df = analyze_queries(archive.query_lines, archive.analyzer)
    stored_terms_df = explode_postings(
        _with_query_term_positions(archive.articles, queries_df, archive.analyzer)
    ).select("term")
    query_terms = {
        term for terms in models("awkward").queries.values() for term in terms
    }
    assert_rows(
        stored_terms_df.distinct(),
        [(term,) for term in query_terms if models("awkward").corpus.holding(term)],
    )


def test_index_scan_pushes_down_query_term_filter(archive, plan, tmp_path):
    index = StoredIndex.build(archive.articles, archive.analyzer, tmp_path)
    assert "PushedFilters: [In(term, [ferri,harbour])]" in plan(
        index.corpus(["ferri", "harbour"]).postings
    )


def test_snippets_do_not_shuffle_the_article_bodies(archive, plan, stored):
    results_df = stored([(2, 1, 3)], "query_id long, rank int, doc_id long")
    queries_df = analyze_queries(archive.query_lines, archive.analyzer)
    join_plan = plan(
        build_snippets(results_df, queries_df, archive.articles, archive.analyzer)
    ).partition("BroadcastHashJoin")[2]
    assert (
        "articles.parquet" in join_plan
        and "BuildLeft" in join_plan
        and "hashpartitioning" not in join_plan
    )
