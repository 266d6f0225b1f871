"""Shared fixtures for the Spark session and the test archives."""

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from functools import cache
from itertools import count
from types import SimpleNamespace

import pytest

from newsieve.cli import REPORTS
from newsieve.scale.scratch import session_settings
from newsieve.session import build_session
from tests import awkward_archive
from tests.brute_force.model import ReferenceModel
from tests.support import write_parquet


def pytest_addoption(parser):
    parser.addoption(
        "--archive",
        action="append",
        help="check the reports on this archive: 'awkward', 'no-articles', 'empty' or a folder in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "model" in metafunc.fixturenames:
        archives = metafunc.config.getoption("archive", None) or getattr(
            metafunc.module, "ARCHIVES", ["awkward"]
        )
        metafunc.parametrize("model", archives, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Results must not depend on the session time zone, so use one with a fractional-hour offset (UTC+05:45).
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def models(tmp_path_factory):
    """Return a cached loader that builds the brute-force reference model for a named archive."""

    @cache
    def load_model(name):
        synthetic = {
            "awkward": awkward_archive.SCHEMAS,
            "no-articles": ["query_lines", "search_log"],
            "empty": [],
        }
        if name not in synthetic:
            return ReferenceModel(f"{os.environ['TEST_DATA_DIR']}/{name}")
        tables = {
            table: rows
            for table, rows in awkward_archive.tables().items()
            if table in synthetic[name]
        }
        return ReferenceModel(
            awkward_archive.write_archive(tmp_path_factory.mktemp(name), tables)
        )

    return load_model


@pytest.fixture
def model(request, models):
    return models(request.param)


@pytest.fixture(scope="module")
def outcomes(request, spark, models):
    """Return a lookup of report results for tests parametrized by ``name`` and ``model``.

    Query planning dominates the runtime of small reports, so all reports a module needs are run concurrently.
    If the module sets ``AS_IF_LARGE``, they use the large-data code paths.
    """

    def run_report(name, data_dir):
        report_df = REPORTS[name](spark, data_dir)
        rows = report_df.collect()
        return SimpleNamespace(columns=report_df.columns, collect=lambda: rows)

    tests = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in tests if "outcomes" in item.fixturenames]
    report_args = [(case["name"], models(case["model"]).folder) for case in cases]
    overrides = (
        _large_data_paths(spark)
        if getattr(request.module, "AS_IF_LARGE", False)
        else nullcontext()
    )
    with overrides, ThreadPoolExecutor(7) as pool:
        futures = {args: pool.submit(run_report, *args) for args in report_args}
    return lambda name, model: futures[name, model.folder].result()


@pytest.fixture
def stored(spark, tmp_path):
    """Return a factory that writes rows to Parquet and reads them back as a DataFrame."""
    file_ids = count()

    def create_df(rows, schema):
        path = str(tmp_path / f"input-{next(file_ids)}.parquet")
        write_parquet(path, rows, schema)
        return spark.read.parquet(path)

    return create_df


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@contextmanager
def _large_data_paths(spark):
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr("newsieve.operators.queries._MAX_LISTED_TERMS", 0)
        patch.setattr("newsieve.operators.redundancy._ROWS_PER_PASS", 0)
        patch.setattr("newsieve.scale.as_of._ROWS_PER_RANGE", 20)
        patch.setattr("newsieve.scale.joins._ROWS_PER_SALT", 20)
        patch.setattr("newsieve.scale.sizing._BYTES_PER_CORE", 0)
        yield


@pytest.fixture
def as_if_large(spark):
    """Lower every size threshold so that small inputs use the large-data code paths."""
    with _large_data_paths(spark):
        yield
