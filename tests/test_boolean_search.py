"""Test Boolean search against a reference evaluator that parses the same expressions with Python's ``ast``."""

import ast
import random

import pytest

from newsieve import Archive, StoredIndex
from newsieve.cli import main
from newsieve.functions.boolean import to_postfix
from newsieve.operators.boolean import search_articles
from tests.awkward_archive import WORDS
from tests.brute_force.model import rank_by_score
from tests.support import assert_rows, measured_work

EXPRESSIONS_SCHEMA = "no long, expression string"
SEARCH_TERMS = [word for word in WORDS if len(word) > 4] + [
    "news",
    "echo",
    "weather",
    "zzqxv",
    "HARBOUR",
]


def random_expression(rng, depth=3):
    if depth == 0 or rng.random() < 0.15:
        return rng.choice(SEARCH_TERMS)
    template = rng.choice(
        ["{} AND {}", "{} OR {}", "NOT {}", "({} OR {})", "NOT({} AND {})"]
    )
    return template.format(
        random_expression(rng, depth - 1), random_expression(rng, depth - 1)
    )


def answer(model, expression, ranking_query=None, limit=10):
    tree = ast.parse(expression.lower(), mode="eval").body

    def evaluate(node):
        if isinstance(node, ast.Name):
            return set(model.corpus.holding(*model.terms(node.id)))
        if isinstance(node, ast.UnaryOp):
            return set(model.by_doc) - evaluate(node.operand)
        return (set.intersection if isinstance(node.op, ast.And) else set.union)(
            *map(evaluate, node.values)
        )

    words = " ".join(node.id for node in ast.walk(tree) if isinstance(node, ast.Name))
    scores = model.corpus.hits(
        model.terms(words if ranking_query is None else ranking_query)
    )
    matching_ids = evaluate(tree)
    top_hits = rank_by_score(
        {doc_id: scores.get(doc_id, 0.0) for doc_id in matching_ids}
    )[:limit]
    return len(matching_ids), [doc_id for doc_id, _ in top_hits], None


@pytest.fixture(scope="module")
def awkward(models):
    return models("awkward")


@pytest.fixture(scope="module")
def index(spark, awkward, tmp_path_factory):
    archive = Archive(spark, awkward.folder)
    return StoredIndex.build(
        archive.articles, archive.analyzer, tmp_path_factory.mktemp("index")
    )


def test_operator_precedence_and_deeply_nested_parentheses():
    assert (
        to_postfix("a OR NOT b AND NOT NOT(c OR or)")
        == "a b NOT c or OR NOT NOT AND OR".split()
    )
    assert to_postfix("(" * 5000 + "a" + ")" * 5000) == ["a"]


@pytest.mark.parametrize(
    "expression, problem",
    [
        ("", "a word at the end"),
        ("a AND NOT", "a word at the end"),
        ("a b", "AND or OR but found 'b' at character 3"),
        ("a NOT b", "AND or OR"),
        ("OR a", "a word but found 'OR'"),
        ("a AND ()", "a word but found"),
        ("(a OR b", "closing bracket"),
        ("a) OR (b", "nothing opens"),
    ],
)
def test_invalid_expression_raises_descriptive_error(expression, problem):
    with pytest.raises(ValueError, match=problem):
        to_postfix(expression)


def test_job_count_does_not_scale_with_expression_count(spark, awkward, index, stored):
    rng, job_counts = random.Random(5), []
    wide_expression = " OR ".join(
        [*(f"a{i}" for i in range(130)), "harbour AND NOT ferries"]
    )
    for count in (3, 200):
        rows = list(
            enumerate(
                [
                    wide_expression,
                    "NOT news",
                    *(random_expression(rng) for _ in range(count)),
                ]
            )
        )
        with measured_work(spark) as metrics:
            assert_rows(
                index.search_boolean(stored(rows, EXPRESSIONS_SCHEMA)),
                [(*row, *answer(awkward, row[1])) for row in rows],
            )
        job_counts.append(metrics.jobs)
    assert job_counts[1] <= job_counts[0] + 5


def test_postings_are_scanned_once(index, stored, monkeypatch):
    postings_scans = []
    original_parquet = type(stored([], EXPRESSIONS_SCHEMA).write).parquet

    def parquet_spy(writer, *args, **kwargs):
        postings_scans.append(
            any("/postings/" in file for file in writer._df.inputFiles())
        )
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr("pyspark.sql.DataFrameWriter.parquet", parquet_spy)
    results_df = index.search_boolean(
        stored([(1, "NOT news"), (2, "echo OR harbour")], EXPRESSIONS_SCHEMA)
    )
    assert sum(postings_scans) == 1 and not any(
        "/postings/" in file for file in results_df.inputFiles()
    )


def test_custom_ranking_and_limit_on_large_data_paths(
    spark, awkward, stored, as_if_large
):
    rng = random.Random(6)
    archive = Archive(spark, awkward.folder)
    rows = [
        (i, random_expression(rng), rng.choice(["", "news news budget", "echo"]))
        for i in range(30)
    ]
    results_df = search_articles(
        archive.articles,
        stored(rows, f"{EXPRESSIONS_SCHEMA}, terms string"),
        archive.analyzer,
        "terms",
        300,
    )
    assert_rows(
        results_df, [(*row, *answer(awkward, *row[1:], limit=300)) for row in rows]
    )


def test_cli_reports_parse_errors_and_runs_valid_queries(
    spark, awkward, index, tmp_path, capsys
):
    equivalents = {
        "the AND harbour OR NOT of": "harbour",
        "NOT storms-flooded": "NOT (storms AND flooded)",
    }
    (tmp_path / "queries.txt").write_text(
        "\n".join([*equivalents, "NOT the", "harbour AND"])
    )
    cli_args = [
        "--index",
        str(index.store.folder),
        "--queries",
        f"{tmp_path}/queries.txt",
        "--output",
        f"{tmp_path}/out",
    ]
    assert (
        main(["search-boolean", *cli_args]) == 0
        and "1 lines could not be read" in capsys.readouterr().err
    )
    expected = [
        (line_no, line, *answer(awkward, equivalent))
        for line_no, (line, equivalent) in enumerate(equivalents.items(), 1)
    ]
    expected += [
        (3, "NOT the", 0, [], None),
        (4, "harbour AND", None, None, "expected a word at the end"),
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), expected)
