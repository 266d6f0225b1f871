"""Tests for PII mention spans and their removal along with repeated passages. All names and addresses are synthetic."""

import random
from bisect import bisect_left
from itertools import accumulate

from pyspark.sql.functions import col

from newsieve.llm.columns import partition_point, find_matching_indices, prefix_sums
from newsieve.llm.pii.detection import find_mention_spans
from newsieve.llm.suffixes.repeats import remove_repeats


def test_array_helpers_match_python_reference(stored):
    rng = random.Random(0)
    rows = [
        (sorted(rng.choices(range(20), k=size)), rng.choices(range(20), k=size % 7))
        for size in range(35)
    ]
    values_col = col("values")
    targets_col = col("wanted")
    result_df = stored(rows, "values array<long>, wanted array<long>").select(
        "*",
        prefix_sums(values_col),
        partition_point(values_col, lambda value: value < 9),
        find_matching_indices(values_col, targets_col),
    )
    for values, targets, sums, split_index, indices in result_df.collect():
        assert (sums, split_index) == (list(accumulate(values)), bisect_left(values, 9))
        assert indices == [i for i, value in enumerate(values) if value in targets]


def test_spans_cover_exactly_the_mentions(documents):
    text = "Olé\0 The note for Dr. Ödel: ask ÖDEL at a.b@mail.example.com. Later, born on 1984-02-27"
    spans_by_doc = dict(
        documents([(1, text), (2, ""), (3, None)])
        .select("doc_id", find_mention_spans(col("text")))
        .collect()
    )
    mentions = [text.encode()[start:end].decode() for start, end, _ in spans_by_doc[1]]
    assert mentions == ["Ödel", "ÖDEL", "a.b@mail.example.com", "born on 1984-02-27"]
    assert len({label for *_, label in spans_by_doc[1]}) == 3 and (
        spans_by_doc[2],
        spans_by_doc[3],
    ) == ([], None)


def test_removes_many_repeats_from_document_with_many_names(documents):
    rng = random.Random(1)
    notice = " is away until further notice, so please ask at the front desk"
    surnames = sorted(
        {
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)).title()
            for _ in range(30_000)
        }
    )
    entries = [
        f"Dr. {surname}{'' if i % 10 else notice}" for i, surname in enumerate(surnames)
    ]
    docs_df = documents(
        [(1, notice), (2, "\n".join([*entries, surnames[0], surnames[1]]))]
    )
    cleaned_text = (
        remove_repeats(docs_df, units=find_mention_spans(col("text")))
        .filter("doc_id = 2")
        .first()
        .text
    )
    assert cleaned_text.split("\n") == [
        *(entry if i % 10 else "Dr. " for i, entry in enumerate(entries)),
        "",
        surnames[1],
    ]
