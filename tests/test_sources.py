"""Tests for line readers, article JSON parsing, table exports and TableStore commits."""

import gzip

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from newsieve import schemas
from newsieve.sources.article_json import parse_articles
from newsieve.sources.lines import read_lines, read_query_lines
from newsieve.sources.store import Append, Replace, TableStore, Upsert
from newsieve.sources.tables import write_table
from tests.support import assert_rows

ENTRY_SCHEMA = "key string, value long"


def test_read_query_lines_preserves_blank_lines_and_order(spark, tmp_path):
    (tmp_path / "queries.list").write_bytes("first\n\n  \nкевет\r\nfirst".encode())
    assert_rows(
        read_query_lines(spark, tmp_path / "queries.list"),
        enumerate(["first", "", "  ", "кевет", "first"], 1),
    )


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "700")
    configure("spark.sql.files.openCostInBytes", "1")
    lines = [f"line {i}" * (i % 7) for i in range(400)]
    input_dir = tmp_path / "with space"
    input_dir.mkdir()
    (input_dir / "a.txt").write_text("\n".join(lines[:20]) + "\n")
    (input_dir / "b.txt").write_text("\n".join(lines[20:350]) + "\n")
    (input_dir / "c.txt").write_text("")
    (input_dir / "d.txt.gz").write_bytes(
        gzip.compress(("\n".join(lines[350:]) + "\n").encode())
    )
    assert_rows(read_lines(spark, input_dir), enumerate(lines, 1))


def test_parse_articles_normalizes_types_and_field_name_case(stored):
    line = """{"extra": 1, "id": 7, "contents": [null, {"content": 1325376562000, "crop": {}}, {"imageHeight": 480}]}"""
    parsed_df = parse_articles(stored([(1, line)], schemas.ARTICLE_LINES))
    assert (
        parsed_df.select(schemas.ARTICLE_COLUMNS).schema.simpleString()
        == schemas.ARTICLES[1:].simpleString()
    )
    assert_rows(
        parsed_df.select(
            "status", "id", "title", "contents.content", "contents.imageheight"
        ),
        [("ok", "7", None, [None, "1325376562000", None], [None, None, "480"])],
    )


def test_write_table_does_not_overwrite_existing_data(stored, tmp_path):
    df = stored([("a", 1)], ENTRY_SCHEMA)
    output_dir = tmp_path / "export"
    output_dir.mkdir()
    assert_rows(write_table(df, output_dir), [("a", 1)])
    with pytest.raises(FileExistsError):
        write_table(df, output_dir)


def test_multi_table_commit_preserves_reader_snapshots(spark, stored, tmp_path):
    old_df = stored([("a", 1), ("b", 1)], ENTRY_SCHEMA)
    new_df = stored([("b", 2), ("b", 3)], ENTRY_SCHEMA)
    store = TableStore(spark, tmp_path / "store")
    store.commit(
        {
            "replaced": Replace(old_df),
            "appended": Append(old_df),
            "upserted": Append(old_df),
        },
        step=1,
        kept="yes",
    )
    snapshot_df = store.read("upserted")
    changes = {
        "replaced": Replace(new_df),
        "appended": Append(new_df),
        "upserted": Upsert(new_df, new_df.select("key")),
    }
    store.commit(changes, step=2)

    reopened = TableStore(spark, tmp_path / "store")
    assert reopened.properties == {"step": 2, "kept": "yes"}
    assert_rows(snapshot_df, [("a", 1), ("b", 1)])
    assert_rows(reopened.read("replaced"), [("b", 2), ("b", 3)])
    assert_rows(reopened.read("appended"), [("a", 1), ("b", 1), ("b", 2), ("b", 3)])
    assert_rows(reopened.read("upserted"), [("a", 1), ("b", 2), ("b", 3)])


def test_failed_commit_leaves_store_unchanged(spark, stored, tmp_path):
    df = stored([("a", 1)], ENTRY_SCHEMA)
    store = TableStore(spark, tmp_path / "store")
    store.commit({"left": Replace(df)})
    with pytest.raises(PySparkException):
        store.commit(
            {
                "left": Append(df),
                "right": Replace(df.withColumn("value", col("value") / 0)),
            }
        )
    reopened = TableStore(spark, tmp_path / "store")
    assert "right" not in reopened
    assert_rows(reopened.read("left"), [("a", 1)])


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    second_writer = TableStore(spark, tmp_path)
    first_writer.commit({}, writer=1)
    with pytest.raises(FileExistsError):
        second_writer.commit({}, writer=2)


def test_appends_are_compacted(spark, stored, tmp_path, monkeypatch):
    monkeypatch.setattr("newsieve.sources.store._PARTS_PER_MERGE", 4)
    store = TableStore(spark, tmp_path / "store")
    for step in range(5):
        store.commit({"table": Append(stored([("k", step)], ENTRY_SCHEMA))})
    assert_rows(store.read("table"), [("k", step) for step in range(5)])
    assert (
        len({file.rpartition("/")[0] for file in store.read("table").inputFiles()}) == 2
    )


def test_upserts_are_compacted_without_rewriting_oldest_rows(
    spark, stored, tmp_path, monkeypatch
):
    monkeypatch.setattr("newsieve.sources.store._PARTS_PER_MERGE", 3)
    store = TableStore(spark, tmp_path / "store")
    expected = {}
    for step in range(20):
        upserted_key = f"k{step % 7}"
        deleted_key = f"k{step % 5}"
        expected.pop(deleted_key, None)
        expected[upserted_key] = step
        keys_df = stored([(upserted_key,), (deleted_key,)], "key string")
        store.commit(
            {"table": Upsert(stored([(upserted_key, step)], ENTRY_SCHEMA), keys_df)}
        )
    assert_rows(store.read("table"), expected.items())
    versions = {
        int(file.split("/")[-2].partition("-")[0])
        for file in store.read("table").inputFiles()
    }
    assert versions == {9, 18, 19, 20}
