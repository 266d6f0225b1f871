"""Phrase and proximity search based on term positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_min,
    array_prepend,
    array_repeat,
    asc,
    bool_or,
    col,
    collect_list,
    count,
    expr,
    flatten,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from newsieve.functions.articles import SCORED_PARAGRAPHS, paragraphs
from newsieve.functions.text import Analyzer
from newsieve.operators.corpus import (
    Corpus,
    count_terms_with_positions,
    extract_scored_texts,
)
from newsieve.operators.queries import (
    build_in_predicate,
    collect_terms_if_small,
    explode_query_terms,
)
from newsieve.operators.scoring import Scorer, hit_order
from newsieve.scale.joins import skew_aware_join
from newsieve.scale.ordering import top_n_per_group
from newsieve.scale.scratch import materialize
from newsieve.scale.sizing import spread


def find_phrase_matches(
    articles: DataFrame, queries: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Find documents in which a query's terms appear consecutively in the title or in a single scored paragraph.

    Each occurrence of a query term implies a start position for the phrase. The phrase matches wherever all of its
    terms imply the same start position.
    """
    fields = array_prepend(paragraphs(SCORED_PARAGRAPHS), col("title"))
    texts = spread(articles.select("doc_id", fields.alias("fields")))
    texts = texts.select("doc_id", posexplode("fields").alias("field", "text"))
    doc_terms = texts.select(
        "doc_id", "field", posexplode(analyzer.terms("text")).alias("position", "term")
    )
    phrase_terms = queries.select(
        "query_id",
        size("terms").alias("size"),
        posexplode("terms").alias("offset", "term"),
    )

    start = (col("position") - col("offset")).alias("start")
    candidates = skew_aware_join(
        doc_terms, phrase_terms, "term", salt_by="doc_id"
    ).groupBy("query_id", "size", "doc_id", "field", start)
    matches = candidates.count().filter(col("count") == col("size"))
    return matches.groupBy("query_id", "doc_id").agg(
        count("*").alias("occurrences"), bool_or(col("field") == 0).alias("in_title")
    )


def _shortest_span(position_lists: Column) -> Column:
    """Return the length of the shortest span that includes a position from each array in ``position_lists``.

    Makes a single pass over the merged positions, tracking the last position of each term.
    """
    occurrences = transform(
        position_lists,
        lambda positions, term_idx: transform(
            positions, lambda pos: struct(pos.alias("at"), term_idx.alias("term"))
        ),
    )

    def update_state(state: Column, occurrence: Column) -> Column:
        last_positions = transform(
            state["last"],
            lambda pos, term_idx: when(
                term_idx == occurrence["term"], occurrence["at"]
            ).otherwise(pos),
        )
        span = when(
            array_min(last_positions) > 0,
            occurrence["at"] - array_min(last_positions) + 1,
        )
        return struct(
            last_positions.alias("last"), least(state["span"], span).alias("span")
        )

    initial_state = struct(
        array_repeat(lit(0), size(position_lists)).alias("last"),
        lit(None).cast("int").alias("span"),
    )
    min_span = aggregate(sort_array(flatten(occurrences)), initial_state, update_state)[
        "span"
    ]
    return when(size(position_lists) == 1, 1).otherwise(min_span)


def _with_query_term_positions(
    articles: DataFrame, queries: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Materialize documents with term positions, keeping only the query terms if there are few enough to collect."""
    documents = count_terms_with_positions(
        extract_scored_texts(articles, "doc_id"), analyzer
    )
    vocabulary = collect_terms_if_small(queries)
    if vocabulary is not None:
        documents = documents.withColumn(
            "counts",
            expr(
                f"filter(counts, entry -> {build_in_predicate('entry.term', vocabulary)})"
            ),
        )
    return materialize(documents)


def rank_by_proximity(
    articles: DataFrame, queries: DataFrame, analyzer: Analyzer, limit: int = 10
) -> DataFrame:
    """Rank documents that contain all of a query's terms by the shortest ``span`` covering them, then by score."""
    corpus = Corpus.of_documents(
        _with_query_term_positions(articles, queries, analyzer)
    )
    queries_with_counts = queries.withColumn(
        "distinct_terms", size(array_distinct("terms"))
    )
    scorer = Scorer.of(
        corpus, explode_query_terms(queries_with_counts, "distinct_terms")
    )
    hits = scorer.hits(
        carry=["distinct_terms"], measures={"places": collect_list("positions")}
    )
    full_matches = hits.filter(col("matched_terms") == col("distinct_terms"))
    spans = materialize(
        full_matches.select(
            "query_id", "doc_id", "score", _shortest_span(col("places")).alias("span")
        )
    )
    ranked = top_n_per_group(spans, ["query_id"], [asc("span"), *hit_order()], limit)
    match_counts = spans.groupBy("query_id").agg(count("*").alias("matches"))
    return ranked.join(match_counts, "query_id").select(
        "query_id", "rank", "doc_id", "score", "span", "matches"
    )
