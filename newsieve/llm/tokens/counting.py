"""Token counting, token budgets and truncation, all derived from one array of prefix token counts per text.

Persist the result of :func:`with_prefix_counts` once, and any budget can then be queried with built-in expressions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    get,
    least,
    left,
    lit,
    size,
    transform,
    when,
)

from newsieve.llm.columns import sanitize_utf8, apply_kernel
from newsieve.llm.tokens.byte_bpe import ByteBpe, read_tokenizer
from newsieve.llm.tokens.prefixes import PrefixCounter
from newsieve.sources.files import Location


def _load_prefix_counter(tokenizer: Location) -> PrefixCounter:
    return PrefixCounter(ByteBpe(read_tokenizer(tokenizer)))


def with_prefix_counts(docs: DataFrame, tokenizer: Location) -> DataFrame:
    """Add ``prefix_counts``, whose n-th element is the token count of the first n characters of ``text``.

    Each count equals that of encoding the prefix on its own with the byte-level BPE tokenizer, without adding special
    tokens. Null and empty texts give an empty array, and long texts are not truncated. Rows are counted independently,
    including duplicates. An existing ``prefix_counts`` column is replaced. Empty input gives empty output.
    """

    def count_prefixes(counter: PrefixCounter, texts: pa.Array) -> dict[str, pa.Array]:
        return {"prefix_counts": counter.count(texts).to_lists()}

    return apply_kernel(
        docs,
        count_prefixes,
        _load_prefix_counter(tokenizer),
        sanitize_utf8(),
        returns="prefix_counts array<int>",
    )


def tokens_in_prefix(prefix_counts: Column | str, num_chars: Column | int) -> Column:
    """Return the token count of the first ``num_chars`` characters, or of the whole text if it is shorter."""
    return coalesce(
        get(prefix_counts, least(lit(num_chars), size(prefix_counts)) - 1), lit(0)
    )


def longest_prefix(prefix_counts: Column | str, max_tokens: Column | int) -> Column:
    """Return the longest prefix length within ``max_tokens``. Counts are not monotonic, so shorter ones may not fit."""
    valid_lengths = transform(
        prefix_counts, lambda count, i: when(count <= max_tokens, i + 1)
    )
    return coalesce(array_max(valid_lengths), lit(0))


def count_tokens(docs: DataFrame, tokenizer: Location, limit: int) -> DataFrame:
    """Add ``n_tokens``, ``over_limit``, and the longest prefix within ``limit`` as ``fit_chars`` and ``fit_tokens``.

    For a single limit, this avoids transferring the prefix counts from Python to the JVM. Edge cases are handled as in
    :func:`with_prefix_counts`, and all counts are 0 for a null or empty text.
    """

    def count_batch(counter: PrefixCounter, texts: pa.Array) -> dict[str, tuple]:
        results = []
        for counts in counter.count(texts):
            fit_chars = np.flatnonzero(counts <= limit).max(initial=-1) + 1
            results.append(
                (
                    counts[-1] if len(counts) else 0,
                    fit_chars,
                    counts[fit_chars - 1] if fit_chars else 0,
                )
            )
        return dict(
            zip(("n_tokens", "fit_chars", "fit_tokens"), np.array(results, np.int64).T)
        )

    output_schema = "n_tokens long, fit_chars long, fit_tokens long"
    counts_df = apply_kernel(
        docs,
        count_batch,
        _load_prefix_counter(tokenizer),
        sanitize_utf8(),
        returns=output_schema,
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def truncate_texts(docs: DataFrame, tokenizer: Location, limit: int) -> DataFrame:
    """Apply :func:`count_tokens` and truncate ``text`` to its longest prefix within ``limit``. Null stays null."""
    return count_tokens(docs, tokenizer, limit).withColumn(
        "text", left("text", col("fit_chars").cast("int"))
    )
