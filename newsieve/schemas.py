"""Explicit schemas for all inputs. The library never uses schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_LONG = LongType()
_TIME = TimestampType()

# Content block keys as they appear in the article JSON. Tables use the same names in lowercase.
BLOCK_KEYS = "content subtype type mime fullcaption imageURL imageHeight imageWidth blurb role name bio kicker".split()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _article_fields(block_keys: list[str]) -> dict[str, DataType]:
    return {
        "id": _TEXT,
        "article_url": _TEXT,
        "title": _TEXT,
        "author": _TEXT,
        "published_date": _LONG,
        "contents": ArrayType(_struct(**dict.fromkeys(block_keys, _TEXT))),
        "type": _TEXT,
        "source": _TEXT,
    }


_ARTICLE_FIELDS = _article_fields([key.lower() for key in BLOCK_KEYS])

ARTICLE_JSON = _struct(**_article_fields(BLOCK_KEYS))
ARTICLE_COLUMNS = list(_ARTICLE_FIELDS)

ARTICLES = _struct(doc_id=_LONG, **_ARTICLE_FIELDS)
ARTICLE_LINES = _struct(line_no=_LONG, line=_TEXT)
PARSED_LINES = _struct(
    line_no=_LONG, file=_TEXT, line=_TEXT, status=_TEXT, **_ARTICLE_FIELDS
)
ARTICLE_CHANGES = _struct(
    change_id=_LONG, op=_TEXT, changed_at=_TIME, arrived_at=_TIME, **_ARTICLE_FIELDS
)
QUERY_LINES = _struct(query_id=_LONG, query_text=_TEXT)
STOPWORDS = _struct(word=_TEXT)
SEARCH_LOG = _struct(
    request_id=_LONG,
    user_id=_LONG,
    requested_at=_TIME,
    arrived_at=_TIME,
    query_text=_TEXT,
)
JUDGMENTS = _struct(
    judgment_id=_LONG, query_id=_LONG, doc_id=_LONG, assessor=_TEXT, grade=IntegerType()
)
