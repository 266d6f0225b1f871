"""Tests for SimHash near-duplicate groups, checked against an all-pairs fingerprint comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from newsieve.llm import reports, simhash
from tests.llm.corpora import edge_case_rows, generate_text
from tests.support import assert_rows


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(fingerprints, max_distance=3):
    groups = {value: {value} for value in fingerprints}
    for a, b in combinations(groups, 2):
        if (a ^ b).bit_count() <= max_distance and groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return groups


def brute_force(rows):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    groups = brute_force_components(value for _, value in doc_fingerprints)
    for doc_id, value in doc_fingerprints:
        members = [
            other_id
            for other_id, other_value in doc_fingerprints
            if other_value in groups[value]
        ]
        yield doc_id, value, min(set(members) - {None}, default=None), len(members)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("distance", [0, 1, 3])
def test_fingerprints_within_distance_match_on_some_mask(distance):
    masks = simhash.block_masks(distance)
    for bits in combinations(range(64), distance):
        flipped = sum(1 << bit for bit in bits)
        assert any(flipped & mask == 0 for mask in masks)


def test_report_on_sample_corpus(spark, data_dir, sample_texts):
    expected = [
        (doc_id, f"{value:016x}", *group)
        for doc_id, value, *group in brute_force(sample_texts)
    ]
    assert_rows(reports.simhash_groups(spark, data_dir), expected)


def test_edge_cases_and_near_duplicates(documents):
    rows = edge_case_rows() + [
        (100 + n, f"{generate_text(9, 600)} {n}") for n in range(12)
    ]
    expected = [
        (doc_id, to_signed_int64(value), *group)
        for doc_id, value, *group in brute_force(rows)
    ]
    assert len({value for _, value, min_doc_id, _ in expected if min_doc_id == 100}) > 1
    assert_rows(
        simhash.near_duplicate_groups(
            documents(rows, "fingerprint", "row", "component_id")
        ),
        expected,
    )


def test_skewed_buckets_preserve_connected_components(stored, monkeypatch, as_if_large):
    monkeypatch.setattr(simhash, "_STRIP_SIZE", 16)
    rng, random_walk = random.Random(0), [2**62]
    for _ in range(300):
        random_walk.append(
            random_walk[-1]
            ^ sum(
                1 << bit for bit in rng.sample(range(30), rng.choice([1, 3, 3, 3, 4]))
            )
        )
    groups = brute_force_components(random_walk)
    assert 1 < len({min(group) for group in groups.values()}) < 150
    components_df = simhash._with_components(
        stored(list(enumerate(random_walk)), "row long, fingerprint long"), 3
    )
    assert_rows(
        components_df.select("fingerprint", "component"),
        [(value, min(groups[value])) for value in random_walk],
    )


def test_deduplication_keeps_one_row_per_group(documents):
    rows = edge_case_rows()
    deduplicated_df = simhash.drop_near_duplicates(
        documents(rows, "row", "first", "a.b")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "row", "first", "a.b"]
    groups = brute_force_components(fingerprint(text) for _, text in rows)
    first_row_by_group = {}
    for row in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        first_row_by_group.setdefault(min(groups[fingerprint(row[1])]), row)
    assert_rows(deduplicated_df.select("doc_id", "text"), first_row_by_group.values())


def test_empty_input(documents):
    assert simhash.near_duplicate_groups(documents([])).collect() == []
