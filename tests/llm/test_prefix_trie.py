"""Tests for the prefix trie, compared with a dictionary-based reference. All chat turns are synthetic."""

import random

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import size, split

from newsieve.llm import reports
from newsieve.llm.conversations import trie
from newsieve.llm.conversations.time_forward import ExternalPriorityQueue
from newsieve.llm.conversations.trie import PrefixTrie, number_turns, build_prefix_trie
from tests.llm.tries import group_conversations, expected_trie_rows
from tests.support import assert_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
EDGE_CASE_TURNS = [
    (1, None, None, None),
    (1, -5, "user", "héllo 😀"),
    (2, 0, "", ""),
    (2, 7, "user", "héllo 😀"),
    (2, 7, "user", "héllo 😀"),
    *((3, 0, "user", text) for text in "cab"),
    *((4, turn, "user", text) for turn, text in enumerate("abd")),
    (5, 0, "us", "era"),
    (None, 0, "user", "a"),
    (-(2**63), 0, "user", "long " * 100_000),
    (2**63 - 1, 0, "user", "long " * 100_000),
    (2**40, 0, "user", "long " * 100_000 + "!"),
]


def generate_conversations():
    """Generate many conversations with few distinct turns. A third are duplicates, and two are very long."""
    rng = random.Random(0)
    conversations = {
        conv_id: rng.choices("ab", k=rng.randint(1, 9)) if conv_id % 3 else "abba"
        for conv_id in range(300)
    }
    conversations |= {300: "ab" * 60, 301: "ab" * 40 + "c" * 30}
    return [
        (conv_id * 1000, turn, "user", text * 3)
        for conv_id, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]


@given(
    st.lists(st.tuples(st.booleans(), st.integers(0, 30)), max_size=80),
    st.integers(1, 5),
)
def test_priority_queue_matches_sorted_list(operations, capacity):
    queue, reference = ExternalPriorityQueue(capacity), []
    for is_push, value in [*operations, (False, 31)]:
        if is_push:
            queue.push((value,))
            reference.append((value,))
        else:
            assert list(queue.pop_below((value,))) == sorted(
                entry for entry in reference if entry < (value,)
            )
            reference = [entry for entry in reference if entry >= (value,)]


def test_priority_queue_spills_and_limits_open_files():
    queue = ExternalPriorityQueue(10)
    values = random.Random(0).sample(range(5000), 5000)
    for value in values:
        queue.push((value,))
    assert 1 < queue.runs <= 64
    assert [value for (value,) in queue.pop_below((5000,))] == sorted(
        values
    ) and queue.runs == 0


def test_report_on_sample_conversations(spark, data_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/conversations.parquet").to_pylist()
    ]
    assert_rows(
        reports.conversation_prefixes(spark, data_dir),
        expected_trie_rows(group_conversations(rows)),
    )


def test_edge_case_turns(stored):
    turns_df = stored(
        [(*row, *["theirs"] * 3) for row in EDGE_CASE_TURNS],
        f"{TURNS_SCHEMA}, depth string, node string, slot string",
    )
    assert_rows(
        build_prefix_trie(turns_df).summary(),
        expected_trie_rows(group_conversations(EDGE_CASE_TURNS)),
    )


def test_small_shards_and_queues_do_not_change_result(stored, as_if_large, monkeypatch):
    captured_forests, original_sweep = [], trie.sweep
    monkeypatch.setattr(
        trie,
        "sweep",
        lambda forest, *args: captured_forests.append(forest)
        or original_sweep(forest, *args),
    )
    prefix_trie = PrefixTrie.build(
        number_turns(stored(generate_conversations(), TURNS_SCHEMA)),
        branching=3,
        band_turns=4,
        queue_entries=2,
    )
    assert_rows(
        prefix_trie.summary(),
        expected_trie_rows(group_conversations(generate_conversations())),
    )
    assert (
        captured_forests[0].groupBy("shard").count().agg(F.max("count")).first()[0]
        <= 3 * 4
    )


def test_empty_conversations_and_custom_size_expression(stored):
    turns_df = stored([(1, 0, "user", "a b c"), (2, 0, "user", "a b c")], TURNS_SCHEMA)
    numbered_df = number_turns(turns_df, size(split("text", " ")))
    prefix_trie = PrefixTrie.build(
        numbered_df, stored([(0,), (1,), (2,)], "conv_id long")
    )
    assert_rows(
        prefix_trie.nodes.drop("node", "parent"),
        [(0, 0, None, 3, 1, 1, 3), (1, 1, 0, 2, 0, 1, 3)],
    )
    assert_rows(
        prefix_trie.ends.join(prefix_trie.nodes.select("node", "depth"), "node").drop(
            "node"
        ),
        [(0, 0), (1, 1), (2, 1)],
    )


@pytest.mark.parametrize("rows", [[], [(None, 0, "user", "a")]])
def test_trie_is_empty_without_conversations(stored, rows):
    assert build_prefix_trie(stored(rows, TURNS_SCHEMA)).summary().collect() == []
