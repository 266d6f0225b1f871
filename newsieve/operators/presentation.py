"""Search result presentation: nested records, snippets, facets and diversification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    asc,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    get,
    least,
    levenshtein,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from newsieve.functions.arrays import collect_in_order, let
from newsieve.functions.articles import paragraphs
from newsieve.functions.distance import (
    REDUNDANCY_THRESHOLD_PCT,
    max_length,
    title_distance,
)
from newsieve.functions.text import SEPARATOR, TOKEN, Analyzer
from newsieve.functions.weighting import SCORE_DECIMALS, score_level
from newsieve.operators.queries import explode_query_terms
from newsieve.operators.scoring import Scorer
from newsieve.operators.search import Search
from newsieve.operators.titles import with_first_copy_values
from newsieve.scale.joins import join_large_table
from newsieve.scale.ordering import add_row_numbers
from newsieve.scale.scratch import run_concurrently, materialize
from newsieve.scale.sizing import repartition_for_compute

FACETS = ("source", "type", "author")
_DETAIL_COLUMNS = ("id", "article_url", "author", "published_date")


def nest_results(
    queries: DataFrame, results: DataFrame, articles: DataFrame
) -> DataFrame:
    """Return one row per query with its ``results`` nested in rank order.

    Each result's metadata comes from the first copy of the article, which also supplies its display title.
    """
    first_doc_ids = with_first_copy_values(articles.select("doc_id", "id")).select(
        "doc_id", "first_doc_id"
    )
    details = articles.select(col("doc_id").alias("first_doc_id"), *_DETAIL_COLUMNS)
    result_struct = struct(
        "doc_id", F.round("score", 6).alias("score"), "title", *_DETAIL_COLUMNS
    )
    enriched = join_large_table(
        join_large_table(results, first_doc_ids, "doc_id"), details, "first_doc_id"
    )
    result_lists = enriched.groupBy("query_id").agg(
        collect_in_order("rank", result_struct).alias("results")
    )
    empty_results = array().cast(result_lists.schema["results"].dataType)
    return queries.join(result_lists, "query_id", "left").withColumn(
        "results", coalesce("results", empty_results)
    )


def term_score_contributions(search: Search, results: DataFrame) -> DataFrame:
    """Break down each result's score by distinct query term. Terms missing from the document have tf and share 0."""
    share = col("weight") * search.scorer.model
    matches = search.scorer.matches().select(
        "query_id", "doc_id", "term", "tf", share.alias("share")
    )
    result_terms = materialize(
        results.select("query_id", "rank", "doc_id").join(
            explode_query_terms(search.queries), "query_id"
        )
    )
    join_keys = ["query_id", "doc_id", "term"]
    contributions = result_terms.join(
        matches.join(result_terms, join_keys, "left_semi"), join_keys, "left"
    ).fillna(0)
    return contributions.select(
        "query_id", "rank", "doc_id", "term", "uses", "tf", "share"
    )


def with_result_numbers(
    results: DataFrame, queries: DataFrame, documents: DataFrame
) -> DataFrame:
    """Add ``corpus_position`` and ``result_no``, the row number among all query-document pairs in query-major order."""
    doc_positions, query_positions = run_concurrently(
        results.sparkSession,
        lambda: add_row_numbers(
            documents.select("doc_id"), [], [asc("doc_id")], "corpus_position"
        ),
        lambda: add_row_numbers(
            queries.select("query_id"), [], [asc("query_id")], "turn"
        ),
    )
    result_no = (col("turn") - 1) * documents.agg(count("*")).scalar() + col(
        "corpus_position"
    )
    joined = join_large_table(
        results.join(query_positions, "query_id"), doc_positions, "doc_id"
    )
    return joined.select(
        "query_id", "rank", "doc_id", "corpus_position", result_no.alias("result_no")
    )


def compare_rankings(
    key: str, rankings: Sequence[tuple[DataFrame, str, str]]
) -> DataFrame:
    """Full outer join two rankings of the same queries, each given as ``(ranking, rank_alias, score_alias)``."""
    left, right = (
        ranking.select(
            "query_id",
            key,
            col("rank").alias(rank_alias),
            col("score").alias(score_alias),
        )
        for ranking, rank_alias, score_alias in rankings
    )
    columns = [rank_alias for _, rank_alias, _ in rankings] + [
        score_alias for _, _, score_alias in rankings
    ]
    return left.join(right, ["query_id", key], "full").select("query_id", key, *columns)


def pairwise_title_distances(results: DataFrame) -> DataFrame:
    """Compute the title distance for each pair of a query's results. Expects short ``(query_id, rank, title)`` lists."""
    result_lists = results.groupBy("query_id").agg(
        collect_in_order("rank", struct("rank", "title")).alias("list")
    )
    exploded = repartition_for_compute(result_lists, "query_id").select(
        "query_id", "list", posexplode("list").alias("at", "a")
    )
    pairs = exploded.select(
        "query_id",
        "a",
        explode(F.slice("list", col("at") + 2, size("list"))).alias("b"),
    )
    title_a = col("a.title")
    title_b = col("b.title")
    with_edits = pairs.withColumns(
        {"edits": levenshtein(title_a, title_b), "longer": max_length(title_a, title_b)}
    )
    distance = try_divide("edits", "longer")
    return with_edits.select(
        "query_id",
        col("a.rank").alias("rank_a"),
        col("b.rank").alias("rank_b"),
        "edits",
        distance.alias("distance"),
        coalesce(distance < REDUNDANCY_THRESHOLD_PCT / 100, lit(False)).alias(
            "redundant"
        ),
    )


def build_snippets(
    results: DataFrame, queries: DataFrame, articles: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Select each result's paragraph with the most query terms (earliest on ties) and wrap the matches in ``[[ ]]``."""
    bodies = articles.select("doc_id", paragraphs().alias("paragraphs"))
    joined = join_large_table(
        results.join(queries.select("query_id", "terms"), "query_id"), bodies, "doc_id"
    )

    match_counts = transform(
        "paragraphs", lambda text: size(array_intersect(analyzer.terms(text), "terms"))
    )
    with_best_paragraph = (
        repartition_for_compute(joined, "query_id", "rank")
        .withColumn("matched", match_counts)
        .withColumn(
            "paragraph_no", array_position("matched", array_max("matched")).cast("int")
        )
    )

    def highlight(segment: Column) -> Column:
        is_query_term = when(
            segment.rlike(f"^{TOKEN}"), array_contains("terms", analyzer.term(segment))
        )
        return when(is_query_term, concat(lit("[["), segment, lit("]]"))).otherwise(
            segment
        )

    segments = regexp_extract_all(
        get("paragraphs", col("paragraph_no") - 1), lit(f"{TOKEN}|{SEPARATOR}"), 0
    )
    return with_best_paragraph.select(
        "query_id",
        "rank",
        "doc_id",
        "paragraph_no",
        coalesce(array_max("matched"), lit(0)).alias("matched_terms"),
        array_join(transform(segments, highlight), "").alias("snippet"),
    )


def facet_counts(scorer: Scorer, facets: Sequence[str] = FACETS) -> DataFrame:
    """Count ``hits`` and find the top hit per query, facet and facet value. Nulls are treated as empty strings."""
    facet_map = create_map(
        *(part for facet in facets for part in (lit(facet), coalesce(facet, lit(""))))
    )
    sort_key = struct(score_level(), "doc_id").alias("position")
    facet_hits = scorer.hits(carry=facets).select(
        "query_id", sort_key, explode(facet_map).alias("facet", "facet_value")
    )
    return facet_hits.groupBy("query_id", "facet", "facet_value").agg(
        count("*").alias("hits"), F.max("position")["doc_id"].alias("best_doc_id")
    )


def diversify(hits: DataFrame, limit: int = 10) -> DataFrame:
    """Rerank short ``(query_id, rank, doc_id, score, title)`` lists by maximal marginal relevance (MMR).

    A hit's ``gain`` is the mean of its score, min-max normalized within the list, and its minimum title distance to
    the hits already selected. That distance is updated incrementally, so each selection costs one comparison per
    remaining hit.
    """
    hit = struct(
        "rank", "doc_id", "title", F.round("score", SCORE_DECIMALS).alias("score")
    )
    hit_lists = (
        repartition_for_compute(hits, "query_id")
        .groupBy("query_id")
        .agg(collect_in_order("rank", hit).alias("hits"))
    )
    hit_lists = hit_lists.withColumns(
        {"low": array_min("hits.score"), "high": array_max("hits.score")}
    )

    def init_candidate(hit: Column) -> Column:
        relevance = coalesce(
            try_divide(hit["score"] - col("low"), col("high") - col("low")), lit(1.0)
        )
        return hit.withField("score", relevance).withField("novelty", lit(1.0))

    def score_candidate(hit: Column) -> Column:
        gain = (hit["score"] + hit["novelty"]) / 2
        sort_keys = (
            F.round(gain, SCORE_DECIMALS).alias("level"),
            (-hit["rank"]).alias("earlier"),
        )
        return struct(
            *sort_keys,
            hit["doc_id"].alias("doc_id"),
            gain.alias("gain"),
            hit["title"].alias("title"),
        )

    def select_candidate(state: Column, best: Column) -> Column:
        remaining = transform(
            F.filter(state["rest"], lambda hit: hit["doc_id"] != best["doc_id"]),
            lambda hit: hit.withField(
                "novelty",
                least(hit["novelty"], title_distance(hit["title"], best["title"])),
            ),
        )
        selected = array_append(
            state["picked"],
            struct(best["doc_id"].alias("doc_id"), best["gain"].alias("gain")),
        )
        return struct(remaining.alias("rest"), selected.alias("picked"))

    empty_selection = array().cast("array<struct<doc_id: bigint, gain: double>>")
    selected = aggregate(
        F.slice("hits", 1, limit),
        struct(
            transform("hits", init_candidate).alias("rest"),
            empty_selection.alias("picked"),
        ),
        lambda state, _: let(
            array_max(transform(state["rest"], score_candidate)),
            lambda best: select_candidate(state, best),
        ),
        lambda state: state["picked"],
    )
    exploded = hit_lists.select("query_id", posexplode(selected).alias("at", "pick"))
    return exploded.select(
        "query_id", (col("at") + 1).alias("rank"), "pick.doc_id", "pick.gain"
    )
