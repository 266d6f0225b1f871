"""Spelling suggestions: find the nearest corpus term using an equi-join on signatures, with no false negatives.

Two terms within an edit distance of two share both kinds of signature:

* deletion: removing at most two characters from each term gives the same string;
* segment: one of the first term's three segments appears unchanged in the second, shifted by at most two positions.

Deletion signatures are very selective, but their number is quadratic in the term length. Segment signatures are few,
but selective only when they are long. Short terms are therefore joined on deletions and long terms on segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    concat_ws,
    desc,
    explode,
    floor,
    levenshtein,
    lit,
    overlay,
    sequence,
    substring,
)

from newsieve.scale.joins import skew_aware_join
from newsieve.scale.ordering import top_n_per_group
from newsieve.scale.scratch import materialize
from newsieve.scale.sizing import spread

MAX_EDITS = 2

_NUM_SEGMENTS = MAX_EDITS + 1
_MAX_SHORT_TERM_LENGTH = 14


def _explode_range(
    df: DataFrame, col_name: str, first: Column | int, last: Column | int
) -> DataFrame:
    return df.withColumn(col_name, explode(sequence(lit(first), lit(last))))


def _with_deletion_signatures(terms: DataFrame) -> DataFrame:
    """Add a ``signature`` for every way to delete up to two characters, deleting from left to right."""
    df = terms.withColumns({"signature": col("term"), "_from": lit(1)})
    for _ in range(MAX_EDITS):
        # Deleting one position past the end is a no-op, which covers the cases with fewer deletions.
        df = _explode_range(df, "_at", col("_from"), F.length("signature") + 1)
        df = df.withColumns(
            {"signature": overlay("signature", lit(""), "_at", 1), "_from": col("_at")}
        )
    return df.select(*terms.columns, "signature")


def _with_segment_signatures(terms: DataFrame, slack: int) -> DataFrame:
    """Add a ``signature`` per segment, allowing the term length and segment offset to vary by up to ``slack``."""
    df = _explode_range(
        terms, "_length", F.length("term") - slack, F.length("term") + slack
    )
    df = _explode_range(
        _explode_range(df, "_segment", 0, _NUM_SEGMENTS - 1), "_shift", -slack, slack
    )
    segment_length = floor(col("_length") / _NUM_SEGMENTS).cast("int")
    start = col("_segment") * segment_length + col("_shift") + 1
    signature = concat_ws(
        ":", "_length", "_segment", substring("term", start, segment_length)
    )
    return df.filter(start >= 1).select(*terms.columns, signature.alias("signature"))


def _with_signatures(terms: DataFrame, slack: int) -> DataFrame:
    length = F.length("term")
    deletion_signatures = _with_deletion_signatures(
        terms.filter(length <= _MAX_SHORT_TERM_LENGTH + slack)
    )
    return deletion_signatures.unionByName(
        _with_segment_signatures(
            terms.filter(length > _MAX_SHORT_TERM_LENGTH - slack), slack
        )
    )


def suggest_spellings(query_terms: DataFrame, statistics: DataFrame) -> DataFrame:
    """For each out-of-vocabulary ``term`` in ``query_terms``, suggest the nearest corpus term within two edits.

    Ties are broken by highest corpus frequency, then lexicographically. ``suggestion``, ``edits`` and
    ``corpus_frequency`` are null if no term is close enough.
    """
    vocabulary = materialize(statistics).select("term", "corpus_frequency")
    unknown_terms = materialize(query_terms.join(vocabulary, "term", "left_anti"))
    query_signatures = materialize(
        _with_signatures(unknown_terms.select("term"), slack=0).distinct()
    )
    corpus_signatures = _with_signatures(
        spread(vocabulary), slack=MAX_EDITS
    ).withColumnRenamed("term", "suggestion")

    candidates = skew_aware_join(
        corpus_signatures, query_signatures, "signature", salt_by="suggestion"
    ).drop("signature")
    matches = candidates.withColumn(
        "edits", levenshtein("term", "suggestion", MAX_EDITS)
    ).filter(col("edits") >= 0)
    best_matches = top_n_per_group(
        matches,
        ["term"],
        [asc("edits"), desc("corpus_frequency"), asc("suggestion")],
        1,
    )
    return unknown_terms.join(best_matches, "term", "left").select(
        *query_terms.columns, "suggestion", "edits", "corpus_frequency"
    )
