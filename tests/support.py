"""Test helpers for DataFrame assertions, Spark job metrics and small input datasets."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime
from types import SimpleNamespace
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(_normalize_value(item) for item in value)
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _mask_floats(value):
    if isinstance(value, tuple):
        return tuple(_mask_floats(item) for item in value)
    return "float" if isinstance(value, float) else value


def _approx_equal(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_approx_equal, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-13)
    return a == b


def assert_rows(actual, expected):
    """Assert that the DataFrame has exactly the expected rows, ignoring order and comparing floats with a tolerance."""
    actual_rows, expected_rows = (
        sorted(map(_normalize_value, rows), key=lambda row: repr(_mask_floats(row)))
        for rows in (actual.collect(), expected)
    )
    mismatches = [
        (a, b) for a, b in zip(actual_rows, expected_rows) if not _approx_equal(a, b)
    ]
    assert (len(actual_rows), mismatches[:3]) == (len(expected_rows), [])


@contextmanager
def measured_work(spark):
    """Collect the block's Spark metrics: ``jobs``, ``rows_read`` from files and ``rows_shuffled``, all set on exit."""
    sc = spark.sparkContext
    tag = uuid4().hex
    metrics = SimpleNamespace()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = [
        sc.statusTracker().getJobInfo(job_id)
        for job_id in jvm_sc.statusTracker().getJobIdsForTag(tag)
    ]
    metrics.jobs = len(jobs)
    # In long sessions Spark quickly evicts skipped stages from the status store. They read nothing, so ignore them.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if sc.statusTracker().getStageInfo(stage_id)
    }
    metrics.rows_read = sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )
    metrics.rows_shuffled = sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def arrow_table(rows, schema):
    """Build an Arrow table from dicts or tuples. Missing dict keys become nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_parquet(path, rows, schema):
    pq.write_table(arrow_table(rows, schema), path)


def paragraph(content, subtype="paragraph"):
    return {"type": "sanitized_html", "subtype": subtype, "content": content}


def article(doc_id, title, *texts, **fields):
    """Build an article record with one paragraph per item in ``texts``."""
    return {
        "doc_id": doc_id,
        "id": f"a{doc_id}",
        "title": title,
        "contents": list(map(paragraph, texts)),
        **fields,
    }
