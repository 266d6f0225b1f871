"""Plain Parquet tables: the archive that reports read, and one-off exports."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from newsieve import schemas
from newsieve.functions.text import Analyzer
from newsieve.sources.files import Location, SharedPath
from newsieve.sources.lines import read_analyzer, read_query_lines


@dataclass(frozen=True)
class Archive:
    """A folder holding ``<table>.parquet`` files or folders. Only the tables that a report uses have to exist."""

    spark: SparkSession
    folder: Location

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    @property
    def articles(self) -> DataFrame:
        return self._read("articles", schemas.ARTICLES)

    @property
    def article_lines(self) -> DataFrame:
        return self._read("article_lines", schemas.ARTICLE_LINES)

    @property
    def article_changes(self) -> DataFrame:
        return self._read("article_changes", schemas.ARTICLE_CHANGES)

    @property
    def query_lines(self) -> DataFrame:
        return read_query_lines(self.spark, self.path("query_lines"))

    @property
    def search_log(self) -> DataFrame:
        return self._read("search_log", schemas.SEARCH_LOG)

    @property
    def judgments(self) -> DataFrame:
        return self._read("judgments", schemas.JUDGMENTS)

    @cached_property
    def analyzer(self) -> Analyzer:
        return read_analyzer(self.spark, self.path("stopwords"))


def write_table(df: DataFrame, folder: Location, *partition_by: str) -> DataFrame:
    """Write ``df`` to a new or empty folder and return the written table. Existing data is never overwritten."""
    spark = df.sparkSession
    if SharedPath(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    df.write.parquet(str(folder), mode="append", partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(str(folder))
