"""Schema discovery: profile the fields in raw JSON lines and compare them with an expected schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline_outer,
    instr,
    substr,
    substring_index,
)
from pyspark.sql.types import StructType

from newsieve import schemas
from newsieve.functions.arrays import term_counts
from newsieve.functions.json_paths import ROOT, schema_paths, extract_typed_paths
from newsieve.scale.scratch import materialize, session_settings
from newsieve.scale.sizing import spread

_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def profile_json_fields(
    lines: DataFrame, schema: StructType = schemas.ARTICLE_JSON
) -> DataFrame:
    """Profile ``(line_no, line)`` rows, returning one row per ``path`` and ``json_type``.

    ``known`` is true if the path is in ``schema``. ``occurrences`` counts its values, ``lines`` counts the lines that
    contain it, and ``first_line_no`` is the first such line. A line that is not exactly one JSON value, or is nested
    1,000 levels deep, is reported as ``invalid`` at the root. For duplicate keys in an object, the last value is used.
    Counts are pre-aggregated within each row, so only partial totals are shuffled.
    """
    typed_path = col("term")
    with session_settings(lines.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF):
        path_counts = spread(lines).select(
            "line_no", inline_outer(term_counts(extract_typed_paths("line")))
        )
        totals = path_counts.groupBy(typed_path).agg(
            F.sum("tf").alias("occurrences"),
            count("*").alias("lines"),
            F.min("line_no").alias("first_line_no"),
        )
        totals = materialize(totals)
    path = substr(typed_path, instr(typed_path, ROOT))
    return totals.select(
        path.alias("path"),
        substring_index(typed_path, ROOT, 1).alias("json_type"),
        *totals.columns[1:],
        path.isin(*schema_paths(schema)).alias("known"),
    )
