"""Test that a micro-batch emits each feed's latest arrival time as its watermark without rescanning the batch."""

from pyspark.sql.functions import unix_micros

from newsieve import Archive, StoredIndex
from newsieve.scale.scratch import materialize
from newsieve.streaming.late_answers import LateAnswers
from tests.awkward_archive import write_archive
from tests.support import article, assert_rows, measured_work


def test_watermarks_preserve_null_timestamps_without_rescanning_batch(spark, tmp_path):
    archive = Archive(
        spark, write_archive(tmp_path, {"articles": [article(1, "harbour")]})
    )
    index = StoredIndex.build(archive.articles, archive.analyzer, tmp_path / "index")
    # Synthetic events: duplicated requests with no query terms, plus one row of nulls per feed.
    requests_df = spark.range(1000).selectExpr(
        "'request' AS kind",
        "id",
        "timestamp_micros(id) AS arrived_at",
        "'' AS query_key",
    )
    null_rows_df = spark.sql(
        "VALUES ('request', NULL, NULL, NULL), ('upsert', NULL, NULL, NULL)"
    )
    batch_df = materialize(requests_df.union(requests_df).union(null_rows_df))
    digest_df = LateAnswers(spark, tmp_path / "stream", index).relay.digest(batch_df, 0)
    expected_watermarks = [("watch", "#watch", 999), ("upsert", "#upsert", None)]
    with measured_work(spark) as metrics:
        assert_rows(
            digest_df.select("kind", "anchor", unix_micros("arrived_at")),
            expected_watermarks,
        )
    assert metrics.rows_read < 1000
