"""Substring matching: a query term matches every corpus term that contains it."""

from __future__ import annotations

from collections.abc import Collection
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    substring,
    transform,
    when,
)

from newsieve.functions.arrays import term_counts
from newsieve.functions.text import build_trie_regex
from newsieve.scale.joins import skew_aware_join
from newsieve.scale.scratch import materialize

_PREFIX_CHARS = 3


def substring_counts(words: Column, terms: Collection[str]) -> Column:
    """Count the space-separated ``words`` that contain each of ``terms``, as ``array<struct<term, tf>>``.

    A regex reports only one term per position, so a term and its prefixes are matched by separate patterns.
    """
    unique_terms = set(terms)

    def count_prefixes(term: str) -> int:
        return sum(term[:end] in unique_terms for end in range(1, len(term)))

    term_groups = [
        list(group)
        for _, group in groupby(
            sorted(unique_terms, key=count_prefixes), key=count_prefixes
        )
    ] or [[]]
    # Match only the last occurrence in a word, so each word counts once per term.
    matches = (
        regexp_extract_all(words, lit(rf"(?=({build_trie_regex(group)}))(?!\S+?\1)"), 1)
        for group in term_groups
    )
    return term_counts(concat(*matches))


def _find_containing_terms(vocabulary: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the ``(corpus_term, term)`` pairs where ``corpus_term`` contains ``term``.

    A corpus term that contains a query term also contains its three-character prefix. Using character n-grams as the
    join key replaces a nested loop join with an equi-join, and ``contains`` then filters the few candidate pairs.
    """
    corpus_term = col("corpus_term")
    positions = sequence(lit(1), length(corpus_term))
    ngrams = transform(
        positions,
        lambda pos: array(
            *(substring(corpus_term, pos, size) for size in range(1, _PREFIX_CHARS + 1))
        ),
    )
    corpus_ngrams = vocabulary.select(
        corpus_term, explode(array_distinct(flatten(ngrams))).alias("head")
    )
    prefixes = terms.select("term", substring("term", 1, _PREFIX_CHARS).alias("head"))
    candidates = skew_aware_join(corpus_ngrams, prefixes, "head", salt_by="corpus_term")
    return candidates.filter(corpus_term.contains(col("term"))).select(
        "corpus_term", "term"
    )


def substring_postings(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Build substring-match postings for ``terms``, which must be materialized and distinct.

    ``tf`` counts the document's terms that contain the query term, ``exact_tf`` counts those that equal it, and
    ``matched_terms`` lists the former. Substrings are compared once per vocabulary entry, not once per occurrence.
    """
    postings = postings.withColumnRenamed("term", "corpus_term")
    term_pairs = materialize(
        _find_containing_terms(postings.select("corpus_term").distinct(), terms)
    )
    matched = skew_aware_join(postings, term_pairs, "corpus_term", salt_by="doc_id")
    return matched.groupBy("term", "doc_id", "doc_length").agg(
        F.sum("tf").alias("tf"),
        F.sum(when(col("corpus_term") == col("term"), col("tf")).otherwise(0)).alias(
            "exact_tf"
        ),
        sort_array(collect_list("corpus_term")).alias("matched_terms"),
    )
