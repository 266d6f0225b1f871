"""Levenshtein distance between raw titles, counted in code points and normalized by the longer title's length."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    floor,
    greatest,
    length,
    levenshtein,
    try_divide,
    when,
)

REDUNDANCY_THRESHOLD_PCT = 50


def max_length(a: Column, b: Column) -> Column:
    """Return the length of the longer of two strings."""
    return greatest(length(a), length(b))


def title_distance(a: Column, b: Column) -> Column:
    """Return the normalized edit distance, from 0 to 1, or null if both titles are empty."""
    return try_divide(levenshtein(a, b), max_length(a, b))


def redundant(
    a: Column, b: Column, threshold_pct: Column | int = REDUNDANCY_THRESHOLD_PCT
) -> Column:
    """Return whether the distance is strictly below ``threshold_pct`` percent. An empty title is never redundant.

    Length and equality checks short-circuit where possible; Levenshtein exits early once it exceeds the edit limit.
    """
    max_edits = floor((max_length(a, b).cast("long") * threshold_pct - 1) / 100).cast(
        "int"
    )
    passes_length_filter = F.abs(length(a) - length(b)) <= max_edits
    return when(
        passes_length_filter,
        (a == b) | (call_function("levenshtein", a, b, max_edits) >= 0),
    ).otherwise(False)
