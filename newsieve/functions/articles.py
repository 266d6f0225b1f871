"""Extract text and labels from an article's ``title`` and ``contents`` columns.

Block fields are always accessed as ``contents.<field>``, never through a lambda over whole blocks. Only that
form allows nested column pruning in the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat_ws,
    flatten,
    get,
    lit,
    regexp_extract_all,
    transform,
    when,
    zip_with,
)

from newsieve.functions.reuse import built_once

SCORED_PARAGRAPHS = 5
PARAGRAPH = "paragraph"


@built_once
def paragraphs(
    limit: int | None = None,
    subtypes: str = "contents.subtype",
    texts: str = "contents.content",
) -> Column:
    """Return the non-null paragraph texts in order, optionally only the first ``limit``; never null."""
    masked_texts = zip_with(
        subtypes, texts, lambda subtype, text: when(subtype == PARAGRAPH, text)
    )
    paragraph_texts = coalesce(
        array_compact(masked_texts), array().cast("array<string>")
    )
    return paragraph_texts if limit is None else F.slice(paragraph_texts, 1, limit)


@built_once
def scored_text(limit: int | None = SCORED_PARAGRAPHS) -> Column:
    """Return the text used for scoring: the title and the first paragraphs, joined by spaces; never null."""
    return concat_ws(" ", coalesce("title", lit("")), paragraphs(limit))


def full_text() -> Column:
    """Return the title and the content of every block, joined by spaces; never null."""
    return concat_ws(" ", "title", "contents.content")


def section() -> Column:
    """Return the first non-null, non-empty kicker, or null if there is none."""
    return get(F.filter("contents.kicker", lambda kicker: kicker != ""), 0)


def linked_urls() -> Column:
    """Return the distinct ``href`` targets in the content blocks, with URL fragments removed."""
    urls_per_block = transform(
        array_compact("contents.content"),
        lambda content: regexp_extract_all(content, lit('href="([^"#]*+)[^"]*+"'), 1),
    )
    return array_distinct(flatten(urls_per_block))
