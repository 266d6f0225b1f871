"""Aggregations over array columns. Each document is one row, so its term counts need no shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    collect_list,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    zip_with,
)

from newsieve.functions.reuse import built_once


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Used directly in a lambda, it is re-evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def _run_length_encode(
    sorted_terms: Column, extra_fields: Callable[[Column, Column], list[Column]]
) -> Column:
    """Encode each run of equal terms in a sorted array as its ``term``, ``tf`` and ``extra_fields(start, length)``."""
    size = F.size(sorted_terms)

    def encode_run(start: Column, end: Column) -> Column:
        length = end - start
        return struct(
            sorted_terms[start].alias("term"),
            length.cast("long").alias("tf"),
            *extra_fields(start, length),
        )

    return let(
        F.filter(
            sequence(lit(0), size),
            lambda i: (i == 0) | (i == size) | (sorted_terms[i] != sorted_terms[i - 1]),
        ),
        lambda bounds: transform(
            F.slice(bounds, 2, size), lambda end, i: encode_run(bounds[i], end)
        ),
    )


@built_once
def term_counts(terms: Column | str) -> Column:
    """Return each distinct term with its frequency as ``array<struct<term, tf>>``, sorted by term."""
    return let(
        sort_array(terms),
        lambda sorted_terms: _run_length_encode(
            sorted_terms, lambda _start, _length: []
        ),
    )


@built_once
def term_positions(terms: Column | str) -> Column:
    """Like :func:`term_counts`, plus ``positions``: the term's 1-based positions in ``terms``, in ascending order."""

    def encode_with_positions(sorted_terms: Column, positions: Column) -> Column:
        return _run_length_encode(
            sorted_terms,
            lambda start, length: [
                F.slice(positions, start + 1, length).alias("positions")
            ],
        )

    indexed_terms = transform(
        terms, lambda term, i: struct(term.alias("term"), (i + 1).alias("position"))
    )
    return let(
        sort_array(indexed_terms),
        lambda pairs: zip_with(
            array(pairs["term"]), array(pairs["position"]), encode_with_positions
        )[0],
    )


def sums_by_key(entries: Column) -> Column:
    """Group an array of (key, value) structs by ``key``, returning the ``count`` and ``sum`` of non-null values."""

    def aggregate_by_key(keys: Column, values: Column) -> Column:
        def aggregate_run(run: Column) -> Column:
            total = aggregate(run["own"], lit(0.0), lambda acc, value: acc + value)
            return struct(
                run["term"].alias("key"),
                F.size(run["own"]).alias("count"),
                total.alias("sum"),
            )

        runs = _run_length_encode(
            keys,
            lambda start, length: [
                array_compact(F.slice(values, start + 1, length)).alias("own")
            ],
        )
        return transform(runs, aggregate_run)

    return let(
        sort_array(entries),
        lambda pairs: zip_with(
            array(pairs["key"]), array(pairs["value"]), aggregate_by_key
        )[0],
    )


def collect_in_order(order: Column | str, value: Column | str) -> Column:
    """Aggregate ``value`` into an array sorted by ``order``. Use only on groups of bounded size."""
    order, value = (
        col(column) if isinstance(column, str) else column for column in (order, value)
    )
    return sort_array(collect_list(struct(order.alias("order"), value.alias("value"))))[
        "value"
    ]
