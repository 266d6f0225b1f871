"""Tests for coverage subtotals and JSON field profiling. Input lines are synthetic, and many are deliberately malformed."""

import json
import re

from newsieve import Archive, schemas
from newsieve.cli import main
from newsieve.functions.json_paths import extract_typed_paths
from newsieve.operators.coverage import compute_coverage
from newsieve.operators.discovery import profile_json_fields
from tests.brute_force import corpus as expected
from tests.support import article, assert_rows

EDGE_CASE_LINES = [
    '{"a.b": {"[c]": [[], [null, true, -0, 1e999, 1.50]], "\\\\": "", "": {"": 1}}, "$": 1, "\\u00e9\\n": 2}',
    '{"title": "{\\"not\\": \\"opened\\"}", "contents": ["[1]", {"imageurl": 1, "imageURL": 12345678901234567890123}]}',
    json.dumps({f"key {i}": [i] for i in range(3000)}),
    "[" * 200 + '{"deep": false}' + "]" * 200,
    '{"ID": "x"}',
    " 7 ",
    "true",
    '""',
    "null",
    "1, 2",
    "1]",
    "[1",
    "{} {}",
    "NaN",
    "01",
    "[1,]",
    "tru",
    '{"a": 1} x',
    '"tab\there"',
]


def test_rollup_matches_cube_prefix_levels_and_cube_scans_once(spark, models, capsys):
    model = models("awkward")
    archive = Archive(spark, model.folder)
    rollup_df = compute_coverage(archive.articles, archive.analyzer, rollup=True)
    assert_rows(
        rollup_df,
        [row for row in expected.corpus_coverage(model) if row[0] in (0, 1, 3, 7)],
    )
    compute_coverage(archive.articles, archive.analyzer).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and plan.rindex("Expand") < plan.rindex(
        "Aggregate"
    )


def test_coverage_month_at_date_range_boundaries(spark, models, stored):
    expected_months = {
        -62135596800001: None,
        -62135596800000: "0001-01",
        253402300799999: "9999-12",
        253402300800000: None,
    }
    articles_df = stored(
        [
            article(1, "x", published_date=date, source=str(date))
            for date in expected_months
        ],
        schemas.ARTICLES,
    )
    detail_df = compute_coverage(
        articles_df, Archive(spark, models("awkward").folder).analyzer
    ).filter("level = 0")
    assert_rows(
        detail_df.select("source", "month"),
        [(str(date), month) for date, month in expected_months.items()],
    )


def test_discover_fields_cli_handles_edge_case_keys_types_and_lines(spark, tmp_path):
    (tmp_path / "lines.jsonl").write_text("\n".join(EDGE_CASE_LINES * 2))
    assert (
        main(
            [
                "discover-fields",
                "--article-files",
                f"{tmp_path}/lines.jsonl",
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        expected.field_census(enumerate(EDGE_CASE_LINES * 2, 1)),
    )


def test_duplicate_json_keys_keep_last_value(stored):
    lines = [(1, '{"id": 1, "id": "x"}')]
    assert_rows(
        profile_json_fields(stored(lines, schemas.ARTICLE_LINES)),
        expected.field_census(lines),
    )


def test_path_extraction_parses_once_without_python_udfs_or_shuffles(stored, capsys):
    stored([], schemas.ARTICLE_LINES).select(
        extract_typed_paths("line").alias("paths")
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("parseJson") == 1 and not re.search("Python|Arrow|Exchange", plan)
