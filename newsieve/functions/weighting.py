"""Term weighting models.

The models read the posting columns ``tf`` and ``doc_length`` and the term statistics ``corpus_frequency``,
``documents``, ``corpus_documents`` and ``average_length``.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, floor, lit, log, log2, rint, when

from newsieve.functions.reuse import built_once

SCORE_DECIMALS = 9

# DPH takes log(1 - tf / length), so single-term documents use this relative frequency instead of 1 to avoid log(0).
_MAX_RELATIVE_TF = 0.99999


def dph_from_fields(
    get_field: Callable[[str], Column], whole_ratio: bool = False
) -> Column:
    """Compute the DPH score, reading each input with ``get_field(name)``.

    DPH is a parameter-free divergence-from-randomness model (Amati et al., 2007). With ``whole_ratio``, the ratio of
    document count to corpus frequency is floored to an integer. A term with more occurrences than there are documents
    then scores negative infinity.
    """
    tf = get_field("tf")
    length = get_field("doc_length")
    relative_tf = when(tf < length, tf / length).otherwise(_MAX_RELATIVE_TF)
    complement = 1.0 - relative_tf
    inverse_freq = get_field("corpus_documents") / get_field("corpus_frequency")
    lift = (
        tf
        * get_field("average_length")
        / length
        * (floor(inverse_freq) if whole_ratio else inverse_freq)
    )
    information = tf * coalesce(log2(lift), lit(-math.inf)) + 0.5 * log2(
        math.tau * tf * complement
    )
    return complement * complement / (tf + 1) * information


@built_once
def dph(whole_ratio: bool = False) -> Column:
    """Compute the DPH score from top-level columns."""
    return dph_from_fields(col, whole_ratio)


@built_once
def bm25(k1: float = 1.2, b: float = 0.75) -> Column:
    """Compute the Okapi BM25 score, using the non-negative IDF variant."""
    tf, doc_freq = col("tf"), col("documents")
    idf = log(1 + (col("corpus_documents") - doc_freq + 0.5) / (doc_freq + 0.5))
    return (
        idf
        * tf
        * (k1 + 1)
        / (tf + k1 * (1 - b + b * col("doc_length") / col("average_length")))
    )


def bo1(feedback_tf: Column) -> Column:
    """Compute the Bose-Einstein (Bo1) weight of a term with frequency ``feedback_tf`` in a query's top documents."""
    mean = col("corpus_frequency") / col("corpus_documents")
    return feedback_tf * log2((1 + mean) / mean) + log2(1 + mean)


def smooth_idf() -> Column:
    """Compute a smoothed inverse document frequency that is positive even for terms found in every document."""
    return log((col("corpus_documents") + 1) / col("documents"))


@built_once
def score_level(score: Column | str = "score") -> Column:
    """Quantize a score to units of 1e-9 for ranking, so that floating-point summation order cannot break ties.

    ``rint`` stays in floating point, whereas ``F.round`` would allocate a decimal for every hit.
    """
    return rint(
        (col(score) if isinstance(score, str) else score) * 10.0**SCORE_DECIMALS
    )
