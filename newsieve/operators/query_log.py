"""Search log analytics: query frequency, unanswered queries, author exposure and autocomplete suggestions."""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    left,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    when,
    xxhash64,
)

from newsieve.functions.arrays import collect_in_order
from newsieve.functions.marks import (
    aggregate_signature,
    count_shared_bits,
    term_signature,
)
from newsieve.functions.text import Analyzer, tokens
from newsieve.operators.corpus import Corpus
from newsieve.operators.queries import explode_query_terms
from newsieve.operators.scoring import Scorer
from newsieve.operators.search import Search
from newsieve.scale.joins import broadcast_if_small, skew_aware_join
from newsieve.scale.ordering import top_n_per_group
from newsieve.scale.scratch import materialize
from newsieve.scale.sizing import fits_broadcast, repartition_for_compute

# Approximate cap on query-document pairs in the first batch, and the factor by which each batch grows corpus coverage.
_FIRST_MEETINGS, _GROWTH = 20_000_000, 8


def query_key(analyzer: Analyzer, text: Column | str = "query_text") -> Column:
    """Return the text's sorted, space-joined terms: equal for texts that rank the same, empty if there are no terms."""
    return array_join(sort_array(analyzer.terms(text)), " ")


def analyze_logged_texts(search_log: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return materialized ``(query_text, requests, query_key)`` rows for texts with terms, analyzing each text once."""
    request_counts = search_log.groupBy("query_text").agg(
        count_distinct("request_id").alias("requests")
    )
    return materialize(
        request_counts.withColumn("query_key", query_key(analyzer))
    ).filter(col("query_key") != "")


def keys_to_queries(keys: DataFrame) -> DataFrame:
    """Build a materialized query table from rows with distinct, non-empty ``query_key`` values."""
    columns = {
        "query_id": monotonically_increasing_id(),
        "terms": split("query_key", " "),
    }
    return materialize(keys.withColumns(columns))


def build_logged_queries(texts: DataFrame) -> DataFrame:
    """Build one query per key from :func:`analyze_logged_texts`, with its total ``requests``."""
    return keys_to_queries(
        texts.groupBy("query_key").agg(F.sum("requests").alias("requests"))
    )


def build_result_cache(search: Search) -> DataFrame:
    """Return the non-redundant hits for the queries from :func:`build_logged_queries`, keyed by ``query_key``."""
    results = search.distinct_hits().join(search.queries, "query_id")
    return results.select("query_key", "rank", "doc_id", "score", "requests")


def find_unanswered_queries(
    search: Search, search_log: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the logged queries for which no document contains every term, with the ``reason``."""
    known_terms = search.scorer.terms.groupBy("query_id").agg(
        collect_list("term").alias("known")
    )
    empty_array = array().cast("array<string>")
    queries = search.queries.join(known_terms, "query_id", "left").withColumn(
        "known", coalesce("known", empty_array)
    )
    queries = materialize(
        queries.withColumn("unknown_terms", array_except("terms", "known"))
    )

    # Read postings only for multi-term queries whose terms all occur in the corpus.
    all_known = size("unknown_terms") == 0
    candidates = queries.filter(all_known & (size("known") > 1))
    max_matched = (
        search.scorer.only(candidates)
        .hits()
        .groupBy("query_id")
        .agg(F.max("matched_terms").alias("most"))
    )
    unanswered = queries.join(max_matched, "query_id", "left").filter(
        ~all_known | (col("most") < size("known"))
    )

    reason = (
        when(all_known, "never_together")
        .when(size("known") > 0, "unknown_term")
        .otherwise("no_hits")
    )
    requests = skew_aware_join(
        search_log,
        texts.select("query_text", "query_key"),
        "query_text",
        salt_by="request_id",
    )
    user_counts = requests.groupBy("query_key").agg(
        count_distinct("user_id").alias("users")
    )
    return unanswered.join(user_counts, "query_key").select(
        "query_key", reason.alias("reason"), "unknown_terms", "requests", "users"
    )


def _match_all_terms(
    documents: DataFrame, queries: DataFrame, doc_key: str
) -> DataFrame:
    """Return the query-document pairs where the document terms (``held``) include every query term (``asked``)."""
    doc_terms = documents.withColumn("rarest_term", explode("held"))
    signature_matches = count_shared_bits("asked", "held") == count_shared_bits(
        "asked", "asked"
    )
    if fits_broadcast(queries):
        pairs = doc_terms.join(broadcast(queries), "rarest_term").filter(
            signature_matches
        )
    else:
        pairs = skew_aware_join(
            doc_terms.drop("held"), queries, "rarest_term", salt_by=doc_key
        ).filter(signature_matches)
        pairs = pairs.select("query_id", "asked", doc_key).join(
            broadcast_if_small(documents.select(doc_key, "held")), doc_key
        )
    return pairs.filter(
        array_contains("held", col("asked")[1])
        & (size(array_except("asked", "held")) == 0)
    )


def _filter_low_cooccurrence(
    queries: DataFrame, scorer: Scorer, min_hits: int
) -> DataFrame:
    """Keep the multi-term queries that fewer than ``min_hits`` documents fully match. ``asked`` must be rarest first.

    Each query is joined only to documents containing its rarest term. Documents are processed in growing batches and a
    query is dropped once it reaches ``min_hits``, so the cost of a query with many matches is independent of corpus size.
    """
    doc_key, (num_pairs,) = scorer.document, queries.agg(F.sum("most")).first()
    if not num_pairs:
        return queries
    terms = materialize(queries.select(explode("asked").alias("term")).distinct())
    postings = repartition_for_compute(
        skew_aware_join(
            scorer.postings.select("term", doc_key),
            terms,
            "term",
            "left_semi",
            salt_by=doc_key,
        ),
        doc_key,
    )
    doc_terms = postings.groupBy(doc_key).agg(
        collect_list("term").alias("held"), *aggregate_signature("term", "held")
    )
    documents = materialize(doc_terms.filter(size("held") > 1))

    remaining = materialize(
        queries.select("*", *term_signature("asked", "asked"), lit(0).alias("found"))
    )
    growth_steps = max(math.ceil(math.log(num_pairs / _FIRST_MEETINGS, _GROWTH)), 0)
    bucket = pmod(xxhash64(doc_key), lit(_GROWTH**growth_steps))
    for start, end in pairwise(
        [0, *(_GROWTH**step for step in range(growth_steps + 1))]
    ):
        counts = (
            _match_all_terms(
                documents.filter(bucket.between(start, end - 1)), remaining, doc_key
            )
            .groupBy("query_id")
            .count()
        )
        updated = remaining.join(counts, "query_id", "left").withColumn(
            "found", expr("found + coalesce(count, 0)")
        )
        remaining = materialize(updated.drop("count").filter(col("found") < min_hits))
    return remaining


def find_low_hit_queries(
    queries: DataFrame, scorer: Scorer, min_hits: int
) -> DataFrame:
    """Return ``(query_id, rarest_term)`` for queries where fewer than ``min_hits`` documents contain every term.

    Postings are read only for multi-term queries whose terms each have a document frequency of at least ``min_hits``.
    """
    query_terms = (
        explode_query_terms(queries)
        .join(scorer.terms, ["query_id", "term"], "left")
        .fillna(0, "documents")
    )
    sorted_terms = query_terms.groupBy("query_id").agg(
        collect_in_order("documents", "term").alias("asked"),
        F.min("documents").alias("most"),
    )
    query_stats = materialize(sorted_terms.withColumn("rarest_term", col("asked")[0]))
    candidates = query_stats.filter((size("asked") > 1) & (col("most") >= min_hits))
    low_hit_dfs = query_stats.filter(col("most") < min_hits), _filter_low_cooccurrence(
        candidates, scorer, min_hits
    )
    return DataFrame.union(
        *(df.select("query_id", "rarest_term") for df in low_hit_dfs)
    )


def exposure_by_author(articles: DataFrame, results: DataFrame) -> DataFrame:
    """Count each author's shown documents and impressions in the results of :func:`build_result_cache`."""
    impressions = results.groupBy("doc_id").agg(
        F.sum("requests").alias("impressions"),
        F.sum(when(col("rank") == 1, col("requests"))).alias("firsts"),
    )
    documents = articles.fillna("", "author").join(
        broadcast_if_small(materialize(impressions)), "doc_id", "left"
    )
    totals = documents.groupBy("author").agg(
        count("*").alias("documents"),
        count("impressions").alias("shown_documents"),
        F.sum("impressions").alias("impressions"),
        F.sum("firsts").alias("first_places"),
    )
    return totals.fillna(0)


def count_searched_terms(texts: DataFrame) -> DataFrame:
    """Count the ``requests`` containing each term in the output of :func:`analyze_logged_texts`."""
    terms = texts.select(
        explode(array_distinct(split("query_key", " "))).alias("term"), "requests"
    )
    return terms.groupBy("term").agg(F.sum("requests").alias("requests"))


def aggregate_typed_phrases(search_log: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Materialize each tokenized ``phrase`` entered by identified users, with its ``users`` count and ``terms``."""
    user_requests = search_log.filter(col("user_id").isNotNull()).withColumn(
        "phrase", array_join(tokens("query_text"), " ")
    )
    phrases = user_requests.groupBy("phrase").agg(
        count_distinct("user_id").alias("users")
    )
    return materialize(phrases.withColumn("terms", analyzer.terms("phrase")))


def build_completions(phrases: DataFrame, corpus: Corpus, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` phrases per prefix by user count, considering only phrases with at least one hit."""
    terms = phrases.select("phrase", "users", explode("terms").alias("term"))
    matched_terms = skew_aware_join(
        terms, materialize(corpus.statistics), "term", "left_semi", salt_by="phrase"
    )
    matched_phrases = matched_terms.select("phrase", "users").distinct()
    prefix_lengths = matched_phrases.withColumn(
        "chars", explode(sequence(lit(1), length("phrase")))
    )
    suggestions = prefix_lengths.select(
        left("phrase", "chars").alias("prefix"), "phrase", "users"
    )
    ranked = top_n_per_group(
        suggestions, ["prefix"], [desc("users"), asc("phrase")], limit
    )
    return ranked.select("prefix", "rank", "phrase", "users")
