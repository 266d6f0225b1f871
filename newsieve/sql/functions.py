"""SQL UDFs that Spark inlines into the calling query, so they are optimised and compiled with it.

Where possible, a function's body is generated from the library's own column expression. This keeps user SQL
consistent with the search implementation.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit, when

from newsieve.functions.articles import PARAGRAPH, SCORED_PARAGRAPHS
from newsieve.functions.distance import redundant, title_distance
from newsieve.functions.text import Analyzer, tokens
from newsieve.functions.weighting import bm25, dph


class SqlFunction(NamedTuple):
    """A SQL UDF definition. ``body`` is a Column over the parameters, or SQL text for lambdas and table functions."""

    name: str
    parameters: str
    returns: str
    purpose: str
    body: Column | str


_BLOCK_PARAMS = "subtypes ARRAY<STRING>, contents ARRAY<STRING>"
_POSTING_PARAMS = (
    "tf BIGINT, doc_length BIGINT, average_length DOUBLE, corpus_documents BIGINT"
)
_PARAGRAPHS_SQL = f"""
    filter(
        coalesce(zip_with(subtypes, contents, (subtype, text) -> if(subtype = '{PARAGRAPH}', text, NULL)), array()),
        text -> text IS NOT NULL
    )"""
# Sorting makes equal terms adjacent, so they are counted within each row and a lateral join needs no shuffle.
_TERM_COUNTS_SQL = """
    SELECT inline(transform(array(sort_array(filter(terms, term -> term IS NOT NULL))), sorted -> transform(
        array(filter(sequence(0, size(sorted)), i -> i = 0 OR i = size(sorted) OR sorted[i] <> sorted[i - 1])),
        bounds -> transform(
            slice(bounds, 2, size(sorted)), (stop, run) -> struct(sorted[stop - 1], bigint(stop - bounds[run]))
        )
    )[0])[0])"""


def sql_functions(analyzer: Analyzer) -> list[SqlFunction]:
    """Return the SQL function definitions, using the analyzer's stop words."""
    a = col("a")
    b = col("b")
    is_term_absent = col("tf") == 0
    return [
        SqlFunction(
            "text_tokens",
            "text STRING",
            "ARRAY<STRING>",
            "The lower-cased runs of ASCII letters and digits; none for null.",
            tokens("text"),
        ),
        SqlFunction(
            "text_terms",
            "text STRING",
            "ARRAY<STRING>",
            "The stems of the tokens that are not dropped, in order; none for null.",
            analyzer.terms("text"),
        ),
        SqlFunction(
            "paragraphs",
            _BLOCK_PARAMS,
            "ARRAY<STRING>",
            "The paragraphs of an article, given contents.subtype and contents.content.",
            _PARAGRAPHS_SQL,
        ),
        SqlFunction(
            "scored_text",
            f"title STRING, {_BLOCK_PARAMS}",
            "STRING",
            "The text that a search scores: the title and the first paragraphs.",
            f"concat_ws(' ', coalesce(title, ''), slice({_PARAGRAPHS_SQL}, 1, {SCORED_PARAGRAPHS}))",
        ),
        SqlFunction(
            "term_counts",
            "terms ARRAY<STRING>",
            "TABLE (term STRING, tf BIGINT)",
            "A row per distinct term with its number of occurrences.",
            _TERM_COUNTS_SQL,
        ),
        SqlFunction(
            "dph",
            f"{_POSTING_PARAMS}, corpus_frequency BIGINT",
            "DOUBLE",
            "The DPH weight of a term in a document; 0 if the document lacks it.",
            when(is_term_absent, 0.0).otherwise(dph()),
        ),
        SqlFunction(
            "bm25",
            f"{_POSTING_PARAMS}, documents BIGINT",
            "DOUBLE",
            "The BM25 weight of a term that so many documents hold; 0 if this one lacks it.",
            when(is_term_absent, 0.0).otherwise(bm25()),
        ),
        SqlFunction(
            "title_distance",
            "a STRING, b STRING",
            "DOUBLE",
            "Edits per character of the longer title; null if either is null or both are empty.",
            title_distance(a, b),
        ),
        SqlFunction(
            "is_redundant",
            "a STRING, b STRING, threshold_pct INT",
            "BOOLEAN",
            "Whether the title distance is strictly below a percentage; quicker than measuring it.",
            redundant(a, b, col("threshold_pct")),
        ),
    ]


def _render_body_sql(spark: SparkSession, function: SqlFunction) -> str:
    if isinstance(function.body, str):
        return function.body
    parameters = (parameter.split() for parameter in function.parameters.split(", "))
    params_df = spark.range(0).select(
        *(lit(None).cast(data_type).alias(name) for name, data_type in parameters)
    )
    return (
        params_df.select(function.body.alias("body"))
        ._jdf.queryExecution()
        .analyzed()
        .projectList()
        .head()
        .child()
        .sql()
    )


def register_functions(
    spark: SparkSession, analyzer: Analyzer, prefix: str = ""
) -> None:
    """Create or replace :func:`sql_functions` in a session. Use ``DESCRIBE FUNCTION`` to inspect them.

    A name ``prefix`` allows several stop word lists to be used in the same session.
    """
    for function in sql_functions(analyzer):
        signature = f"`{prefix.replace('`', '``')}{function.name}`({function.parameters}) RETURNS {function.returns}"
        body = _render_body_sql(spark, function)
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} COMMENT '{function.purpose}' RETURN {body}"
        )
