"""Bit signatures of term sets for prefiltering join pairs. Each term hashes to one bit in a few 64-bit words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_or,
    call_function,
    col,
    floor,
    lit,
    pmod,
    shiftright,
    transform,
)

_SIGNATURE_WORDS = 4


def signature_column_names(prefix: str, num_words: int = _SIGNATURE_WORDS) -> list[str]:
    """Return the column names that :func:`term_signature` produces for ``prefix``."""
    return [f"{prefix}_{i}" for i in range(num_words)]


def term_signature(
    terms: Column | str, prefix: str, num_words: int = _SIGNATURE_WORDS
) -> list[Column]:
    """Return the signature columns of a term array. Shared terms set the same bits, but so can hash collisions."""
    bit_positions = transform(
        terms, lambda term: pmod(F.hash(term), lit(64 * num_words))
    )

    def build_word(word_index: int) -> Column:
        def set_bit(acc: Column, bit: Column) -> Column:
            return acc.bitwiseOR(
                call_function(
                    "shiftleft", (floor(bit / 64) == word_index).cast("long"), bit % 64
                )
            )

        return aggregate(bit_positions, lit(0).cast("long"), set_bit)

    return [
        build_word(i).alias(column)
        for i, column in enumerate(signature_column_names(prefix, num_words))
    ]


def aggregate_signature(term: Column | str, prefix: str) -> list[Column]:
    """Return aggregate expressions that compute the :func:`term_signature` of a group's terms."""
    bit = pmod(F.hash(term), lit(64 * _SIGNATURE_WORDS))
    masks = (
        call_function("shiftleft", (shiftright(bit, 6) == i).cast("long"), bit % 64)
        for i in range(_SIGNATURE_WORDS)
    )
    return [
        bit_or(mask).alias(column)
        for mask, column in zip(masks, signature_column_names(prefix))
    ]


def count_shared_bits(left_prefix: str, right_prefix: str) -> Column:
    """Count the bits that are set in both signatures."""
    return sum(
        bit_count(col(a).bitwiseAND(col(b)))
        for a, b in zip(
            signature_column_names(left_prefix), signature_column_names(right_prefix)
        )
    )
