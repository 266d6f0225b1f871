"""Wildcard matching and byte trigram extraction. ``?`` matches one character and ``*`` matches zero or more."""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat,
    conv,
    flatten,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    split,
    substring,
    transform,
    translate,
    when,
)

TRIGRAM_POSTINGS_SCHEMA = "trigram int, first_field long, slots array<short>"

# Each postings row covers at most 2**_SLOT_BITS consecutive fields and roughly _BLOCK_BYTES of their text.
_SLOT_BITS = 14
_BLOCK_BYTES = 2**21


def lower_ascii(text: Column | str) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def wildcard_to_regex(pattern: Column | str) -> Column:
    """Convert a wildcard pattern to a regex that matches it anywhere in a text.

    The earliest match of each segment between ``*`` wildcards is always sufficient. Each segment is therefore an
    atomic group, which limits backtracking so that the text is scanned once regardless of the number of wildcards.
    """
    escaped = replace(
        regexp_replace(pattern, r"[\p{Punct}&&[^*?]]", r"\\$0"), lit("?"), lit(".")
    )
    return concat(
        lit(r"(?s)\A(?>.*?"), replace(escaped, lit("*"), lit(")(?>.*?")), lit(")")
    )


def required_trigrams(pattern: Column | str) -> Column:
    """Return the distinct UTF-8 byte trigrams, encoded as integers, that any matching text must contain."""

    def extract_trigrams(literal: Column) -> Column:
        starts = sequence(lit(1), length(literal) - 2)
        return transform(
            starts,
            lambda start: conv(F.hex(substring(literal, start, 3)), 16, 10).cast("int"),
        )

    literals = split(pattern, "[*?]").cast("array<binary>")
    return array_distinct(
        flatten(
            transform(F.filter(literals, lambda x: length(x) >= 3), extract_trigrams)
        )
    )


def _build_block_postings(field_ids: np.ndarray, texts: pa.Array) -> pa.RecordBatch:
    data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8).astype(np.int64)
    slots = np.repeat(field_ids - field_ids.min(), pc.binary_length(texts))
    keys = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) << _SLOT_BITS | slots[2:]
    keys = np.sort(keys[slots[:-2] == slots[2:]])
    keys = keys[np.diff(keys, prepend=-1) > 0]
    starts = np.flatnonzero(np.diff(keys >> _SLOT_BITS, prepend=-1))
    slot_lists = pa.ListArray.from_arrays(
        np.append(starts, len(keys)), (keys % 2**_SLOT_BITS).astype(np.int16)
    )
    trigrams = (keys[starts] >> _SLOT_BITS).astype(np.int32)
    return pa.record_batch(
        {
            "trigram": trigrams,
            "first_field": np.full(len(starts), field_ids.min()),
            "slots": slot_lists,
        }
    )


def trigram_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build trigram postings from ``(field, text)`` rows, one block at a time.

    ``text`` must be binary. Each slot is a field ID stored as an offset from ``first_field``.
    """
    for batch in filter(len, batches):
        field_ids = batch["field"].to_numpy()
        cumulative_bytes = np.cumsum(pc.binary_length(batch["text"]))
        boundaries = 1 + np.flatnonzero(
            np.diff(field_ids >> _SLOT_BITS) | np.diff(cumulative_bytes // _BLOCK_BYTES)
        )
        for start, end in zip([0, *boundaries], [*boundaries, len(field_ids)]):
            yield _build_block_postings(field_ids[start:end], batch["text"][start:end])
