"""Tests comparing reports with their DuckDB SQL equivalents on sample, edge-case and empty corpora."""

import duckdb
import pytest

from newsieve.llm import reports
from newsieve.llm.sql import duckdb_sql
from tests.llm.corpora import DOCUMENTS_SCHEMA, edge_case_rows
from tests.support import assert_rows, write_parquet

LONG_URL = "a://org/fr/" + "\n/" * 50_000
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/",
    "://",
    "a://.net/",
    "a://É.NET/b://c",
    "a://x.net:80/",
    LONG_URL,
]


@pytest.fixture(params=["given", "odd", "empty"])
def folder(request, data_dir, tmp_path):
    if request.param == "given":
        return data_dir
    documents = (
        [(*row, lang) for row in edge_case_rows() for lang in ("en", None)]
        if request.param == "odd"
        else []
    )
    pages = (
        [(None, url) for url in EDGE_CASE_URLS * 2] if request.param == "odd" else []
    )
    write_parquet(
        tmp_path / "documents.parquet", documents, f"{DOCUMENTS_SCHEMA}, lang string"
    )
    write_parquet(tmp_path / "pages.parquet", pages, "page_id long, url string")
    write_parquet(
        tmp_path / "benchmark.parquet", edge_case_rows(), "item_id long, text string"
    )
    return tmp_path


@pytest.mark.parametrize(
    "name", ["url_verdicts", "quality_verdicts", "suffix_dedup", "benchmark_matches"]
)
def test_report_matches_duckdb_sql(spark, folder, name):
    conn = duckdb.connect()
    for table in ("documents", "pages", "benchmark"):
        conn.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    assert_rows(
        getattr(reports, name)(spark, folder), conn.execute(duckdb_sql(name)).fetchall()
    )
