"""Test the SQL functions in user queries against the pure-Python reference implementations."""

import re

from newsieve import Analyzer, Archive
from newsieve.cli import main
from newsieve.sql import register_functions, run_script
from tests.brute_force.model import paragraphs, scored_text
from tests.brute_force.text import distance, redundant, tokens
from tests.support import assert_rows

WEIGHTS_SQL = """
-- table: analysed
SELECT doc_id, text_terms(scored_text(title, contents.subtype, contents.content)) AS terms FROM {news}

-- table: weights
WITH postings AS (SELECT doc_id, size(terms) AS length, term, tf FROM {analysed}, LATERAL term_counts(terms)),
totals AS (SELECT term, sum(tf) AS frequency, count(*) AS holders FROM postings GROUP BY term),
corpus AS (SELECT avg(size(terms)) AS average, count(*) AS documents FROM {analysed})
SELECT term, doc_id, dph(tf, length, average, documents, frequency) AS dph,
       bm25(tf, length, average, documents, holders) AS bm25
FROM postings JOIN totals USING (term), corpus
WHERE term RLIKE '^.{4}$'
"""


def test_text_and_title_functions_match_reference(spark, models):
    awkward = models("awkward")
    archive = Archive(spark, awkward.folder)
    register_functions(spark, archive.analyzer)
    result_df = spark.sql(
        """
        SELECT text_tokens(title), text_terms(title), paragraphs(contents.subtype, contents.content),
               scored_text(title, contents.subtype, contents.content),
               title_distance(title, 'Daily weather'), is_redundant(title, 'Daily weather', 50), doc_id
        FROM {articles}
        """,
        articles=archive.articles,
    )

    def build_expected_row(article):
        title = article["title"]
        title_distance = None if title is None else distance(title, "Daily weather")
        text_values = (
            tokens(title),
            awkward.terms(title),
            paragraphs(article),
            scored_text(article),
        )
        return (
            *text_values,
            title_distance,
            redundant(title or "", "Daily weather"),
            article["doc_id"],
        )

    assert_rows(result_df, map(build_expected_row, awkward.articles))


def test_plan_has_no_python_udf_join_or_shuffle(spark, models, capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    query = """
        SELECT term, dph(tf, 100, 90, 1000, 50), title_distance(title, term)
        FROM (SELECT title, text_terms(scored_text(title, contents.subtype, contents.content)) AS terms
              FROM {articles}),
             LATERAL term_counts(terms)
    """
    run_script(
        spark,
        query,
        Analyzer(),
        articles=Archive(spark, models("awkward").folder).articles,
    ).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Join|Exchange", plan)
    assert (
        "contents:array<struct<content:string,subtype:string>>" in plan
        and plan.count("lower(") == 1
    )


def test_functions_support_multiple_stopword_lists_and_nulls(spark):
    register_functions(spark, Analyzer(["ferries"]), prefix="dry_")
    register_functions(spark, Analyzer())
    df = spark.sql(
        "SELECT dry_text_terms('Harbour ferries'), text_terms('Harbour ferries'), dph(0, 0, 0, 0, NULL)"
    )
    assert_rows(df, [(["harbour"], ["harbour", "ferri"], 0.0)])
    values_sql = (
        "VALUES (array('b', NULL, 'a', 'b')), (array()), (NULL) AS lists(terms)"
    )
    assert_rows(
        spark.sql(f"SELECT term, tf FROM {values_sql}, LATERAL term_counts(terms)"),
        [("a", 1), ("b", 2)],
    )


def test_cli_sql_script_matches_search_scores(spark, models, tmp_path):
    awkward = models("awkward")
    (tmp_path / "weights.sql").write_text(WEIGHTS_SQL)
    input_args = [
        "--tables",
        f"news={awkward.folder}/articles.parquet",
        "--stopwords",
        f"{awkward.folder}/stopwords.parquet",
    ]
    assert (
        main(
            [
                "sql",
                "--script",
                f"{tmp_path}/weights.sql",
                *input_args,
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    corpus = awkward.corpus
    bm25_by_term = {
        term: corpus.bm25([term]) for term in corpus.postings if len(term) == 4
    }
    expected = [
        (term, doc_id, corpus.dph(term, doc_id), scores[doc_id])
        for term, scores in bm25_by_term.items()
        for doc_id in scores
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), expected)
