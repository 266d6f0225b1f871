"""Tests for the corpus pipeline on handcrafted cases. All PII, credentials and low-quality texts are synthetic."""

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpora import DOCUMENTS_SCHEMA, edge_case_rows, generate_text
from tests.support import write_parquet

SCHEMA = f"{DOCUMENTS_SCHEMA}, lang string, n_chars long, spans string, kept string, replaced string"
PASSAGE = generate_text(20, 60)
PLANTED_DOCS = {
    100: generate_text(21, 900),
    101: f"{generate_text(21, 900)} indeed",
    102: "### ".join(generate_text(22, 50).split()),
    103: f"{generate_text(23, 40)}\n{PASSAGE}",
    104: f"{PASSAGE}\n{generate_text(24, 40)}",
    105: f"{generate_text(25, 40)} kim.lee@mail.example.com",
}


def write_corpus(corpus_dir, rows):
    full_rows = [
        (doc_id, text, "en", text and len(text) or None, *["theirs"] * 3)
        for doc_id, text in rows
    ]
    write_parquet(corpus_dir / "documents.parquet", full_rows, SCHEMA)


def test_each_stage_applies_its_transformation(spark, tmp_path, word_library):
    write_corpus(tmp_path, [*edge_case_rows(), *PLANTED_DOCS.items()])
    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    texts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, str(tmp_path))
        assert result_df.dtypes == docs_df.dtypes
        result_df.write.parquet(f"{tmp_path}/{name}")
        rows = (docs_df := spark.read.parquet(f"{tmp_path}/{name}")).collect()
        assert all(
            row.n_chars == len(row.text) and row[-3:] == ("theirs",) * 3 for row in rows
        )
        texts_by_stage[name] = {
            row.doc_id: row.text for row in rows if row.doc_id in PLANTED_DOCS
        }
    assert set(texts_by_stage["quality_rules"]) == {100, 101, 103, 104, 105}
    assert set(texts_by_stage["near_duplicates"]) == {100, 103, 104, 105}
    assert texts_by_stage["repeated_passages"] == texts_by_stage["near_duplicates"] | {
        104: f"\n{generate_text(24, 40)}"
    }
    assert [
        doc_id
        for doc_id, _ in texts_by_stage["personal_data"].items()
        - texts_by_stage["repeated_passages"].items()
    ] == [105]
    pieces = (
        corpus_pipeline.packing(spark, docs_df, str(tmp_path))
        .filter("doc_id = 105")
        .collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in pieces] == [
        [*word_library.encode(texts_by_stage["personal_data"][105]).ids, 0]
    ]


@pytest.mark.parametrize(
    "rows", [[], list(PLANTED_DOCS.items())], ids=["empty", "planted"]
)
def test_pipeline_end_to_end(spark, tmp_path, rows):
    write_corpus(tmp_path, rows)
    corpus_pipeline.main(["--data", str(tmp_path), "--output", f"{tmp_path}/packed"])
    packed_df = spark.read.parquet(f"{tmp_path}/packed")
    assert {row.doc_id for row in packed_df.collect()} == dict(rows).keys() - {101, 102}


def test_passage_deduplication_leaves_no_pii_or_fragments(
    spark, tmp_path, word_library
):
    templates = {
        'To connect, put this line in your settings file: api_token = "{}"': (
            "qx81kkzv73mmpt09",
            "zt55hhqw20rrkc47",
        ),
        "{}@mail.example.com for any questions about this long message": (
            "kim.leeward",
            "odo.marchetti",
        ),
        "According to the admission form, the patient was born on {}": (
            "1984-02-27",
            "2003-11-19",
        ),
        "All these enquiries are answered in person by Dr. Quillfeather, {}": (
            "ask Quillfeather",
            "or Quillfeather",
        ),
    }
    pii_cases = [
        (template.format(value), value)
        for template, values in templates.items()
        for value in values
    ]
    rows = [
        (i, f"{generate_text(30 + i, 40)}\n{line}\n{generate_text(50 + i, 40)}")
        for i, (line, _) in enumerate(pii_cases)
    ]
    write_corpus(
        tmp_path,
        [
            *rows,
            (20, generate_text(70, 400)),
            (21, generate_text(70, 60)),
            (22, f"{generate_text(70, 120)} and a scrap"),
        ],
    )
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {piece.doc_id for piece in pieces} == {*dict(rows), 20}
    decoded = "".join(
        word_library.decode(np.frombuffer(piece.ids, "<u4").tolist())
        for piece in pieces
    )
    normalized = decoded.replace("</w>", "").replace(" ", "")
    assert normalized.count("admissionform") == 1
    assert [
        value for _, value in pii_cases if value.split()[-1].lower() in normalized
    ] == []


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, documents, name, stage):
    conflicting_columns = ("spans", "kept", "fingerprint", "plan", "ids")
    assert stage(spark, documents([], *conflicting_columns), "").collect() == []
    docs_df = documents(edge_case_rows(), *conflicting_columns)
    result_df = stage(spark, docs_df, "")
    rows = result_df.collect()
    blank_doc_ids = {1, 2, 3}
    expected_blank_ids = {"quality_rules": set(), "near_duplicates": {1}}.get(
        name, blank_doc_ids
    )
    assert {row.doc_id for row in rows} & blank_doc_ids == expected_blank_ids and 9 in {
        row.doc_id for row in rows
    }
    assert name == "packing" or (
        result_df.dtypes == docs_df.dtypes
        and all(row[2:] == ("theirs",) * 5 for row in rows)
    )
