"""Compare reports with their DuckDB SQL equivalents, where one exists."""

from importlib.resources import files

import duckdb
import pytest

from newsieve.cli import REPORTS
from newsieve.plans import sql
from tests.awkward_archive import SCHEMAS
from tests.support import assert_rows

ARCHIVES = ["sf0.01"]
SQL_REPORTS = sorted(
    {path.name.removesuffix(".sql") for path in files(sql).iterdir()} & set(REPORTS)
)


@pytest.mark.parametrize("name", SQL_REPORTS)
def test_report_matches_duckdb_sql(outcomes, model, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{model.folder}/{table}.parquet").create_view(
                table
            )
        report_df = outcomes(name, model)
        expected = connection.sql(sql.duckdb_sql(name))
        assert report_df.columns == expected.columns
        assert_rows(report_df, expected.fetchall())
