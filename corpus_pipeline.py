"""Pipeline from raw documents to packed training sequences: filter, deduplicate, remove repeats, anonymise, pack.

Every stage is a function of ``(spark, docs, sf_dir)``. All but the last preserve the input columns.
Each stage processes texts without truncation, returns no rows for empty input, and allows any names for extra columns.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from newsieve.llm.packing.sequences import split_into_pieces, pack_pieces
from newsieve.llm.pii.detection import find_mention_spans
from newsieve.llm.pii.replacement import replace_personal_data
from newsieve.llm.quality import filter_by_quality
from newsieve.llm.reports import read_table
from newsieve.llm.settings import (
    END_ID,
    SEQUENCE_TOKENS,
    WORD_TOKENIZER,
    get_surrogate_secret,
    resolve_tokenizer_path,
)
from newsieve.llm.simhash import drop_near_duplicates
from newsieve.llm.suffixes.repeats import remove_repeats
from newsieve.scale.scratch import materialize_with_cleanup
from newsieve.session import build_session
from newsieve.sources.tables import write_table


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from ``text`` if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each SimHash cluster. Duplicate rows form one cluster, as do null and empty texts."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 bytes or more that occur in an earlier document. Null, empty and duplicate rows are kept.

    A PII span that overlaps a removed passage is removed in full, since the next stage might not detect the remaining
    fragment. A document left with fewer than ten words after removal is dropped.
    """
    return _refresh_char_count(
        remove_repeats(
            docs, length=50, units=find_mention_spans(col("text")), least_words=10
        )
    )


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with surrogates. All rows are kept, and null text stays null."""
    return _refresh_char_count(
        replace_personal_data(docs, get_surrogate_secret(spark), report=None)
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces of token ``ids`` and pack them into sequences. Null or empty text is one end token."""
    return pack_pieces(
        split_into_pieces(
            docs, resolve_tokenizer_path(WORD_TOKENIZER), SEQUENCE_TOKENS, END_ID
        ),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Clean and pack the documents in a folder, and write the packed pieces as a Parquet table."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder holding documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new or empty folder to write to"
    )
    args = parser.parse_args(argv)
    write_table(
        run(SparkSession.getActiveSession() or build_session(), args.data), args.output
    )


if __name__ == "__main__":
    main()
