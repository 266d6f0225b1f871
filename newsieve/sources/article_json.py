"""Parse article files in JSON Lines format (one JSON object per line)."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    lit,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from newsieve import schemas

OK, BLANK, MALFORMED = "ok", "blank", "malformed"

# The JSON parser ignores anything after the first object, such as a second article after a missing newline. To detect
# this, each line is wrapped in an array that must contain only the article and a random sentinel no input can predict.
_ENVELOPE_KEY = uuid4().hex
_OPENING = f'{{"{_ENVELOPE_KEY}":['
_CLOSING = f',{{"id":"{_ENVELOPE_KEY}"}}]}}'
_ENVELOPE_SCHEMA = (
    StructType()
    .add(_ENVELOPE_KEY, ArrayType(schemas.ARTICLE_JSON))
    .add("corrupt", "string")
)
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


class BadLineError(ValueError):
    """Raised when an invalid line is found in strict mode."""

    def __init__(self, line_no: int, problem: str):
        super().__init__(f"line {line_no}: {problem}")
        self.line_no = line_no
        self.problem = problem


def is_accepted() -> Column:
    """Return a predicate that matches lines successfully parsed as articles."""
    return col("status") == OK


def parse_articles(lines_df: DataFrame) -> DataFrame:
    """Parse the ``line`` column of a batch or streaming DataFrame, adding ``status`` and the article columns.

    A line is ``blank`` if it contains only whitespace. It is ``malformed`` if it is not exactly one JSON object, or if
    its date, its ``contents`` or one of its blocks has the wrong type. In both cases the article columns are null.
    Unknown keys are ignored, missing keys are null, and numbers in string fields are kept as strings.
    """
    envelope = from_json(
        concat(lit(_OPENING), "line", lit(_CLOSING)),
        _ENVELOPE_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )
    # Predicates are not pushed down through a generator, so a later filter on status does not parse the line again.
    parsed_df = lines_df.withColumn("_json", explode_outer(array(envelope)))
    article, sentinel = (get(col("_json")[_ENVELOPE_KEY], index) for index in (0, 1))
    is_valid = (
        article.isNotNull()
        & (sentinel["id"] == _ENVELOPE_KEY)
        & col("_json.corrupt").isNull()
    )
    status = (
        when(is_valid, OK).when(col("line").rlike(r"\S"), MALFORMED).otherwise(BLANK)
    )
    article_cols = [
        when(is_valid, article[name].cast(schemas.ARTICLES[name].dataType)).alias(name)
        for name in schemas.ARTICLE_COLUMNS
    ]
    return parsed_df.select(*lines_df.columns, status.alias("status"), *article_cols)


def raise_on_first_bad_line(errors_df: DataFrame) -> None:
    """Raise :class:`BadLineError` for the earliest ``(line_no, problem)`` row, if any."""
    first_error = errors_df.orderBy("line_no", "problem").first()
    if first_error:
        raise BadLineError(first_error.line_no, first_error.problem)


def summarize_lines(parsed_df: DataFrame) -> DataFrame:
    """Return each parsed line's ``status`` with its article's id, title, date and number of ``blocks``."""
    return parsed_df.select(
        "line_no",
        "status",
        "id",
        "title",
        "published_date",
        array_size("contents").alias("blocks"),
    )
