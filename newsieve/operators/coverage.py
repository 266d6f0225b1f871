"""Archive coverage metrics, including counts of unsearchable documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from newsieve.functions.text import Analyzer, count_words
from newsieve.functions.time import utc_month
from newsieve.operators.corpus import extract_scored_texts
from newsieve.scale.cubes import aggregate_subtotals

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
_VALID_EPOCH_MS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)
_DIMENSIONS = ["source", "type", "month"]


def compute_coverage(
    articles: DataFrame, analyzer: Analyzer, rollup: bool = False
) -> DataFrame:
    """Count documents, ids, authors, terms and unsearchable texts by source, type and UTC month, with subtotals.

    ``level`` is a bitmask of the aggregated dimensions: 4 for source, 2 for type and 1 for month. Words are counted
    without stemming.
    """
    published_date = col("published_date")
    texts = extract_scored_texts(
        articles, "id", "author", "title", "source", "type", "published_date"
    )
    enriched = texts.withColumns(
        {
            "month": when(
                published_date.between(*_VALID_EPOCH_MS_RANGE),
                utc_month(published_date),
            ),
            "length": count_words(analyzer.kept_words("text")),
        }
    )
    sums = {
        "documents": lit(1),
        "terms": col("length"),
        "unsearchable": (col("length") == 0).cast("int"),
        "unsearchable_titles": (analyzer.kept_words("title") == "").cast("int"),
    }
    distinct_counts = {"distinct_ids": "id", "distinct_authors": "author"}
    return aggregate_subtotals(
        enriched, _DIMENSIONS, sums, distinct_counts, rollup
    ).select(
        "level",
        *_DIMENSIONS,
        "documents",
        *distinct_counts,
        "terms",
        "unsearchable",
        "unsearchable_titles",
    )
