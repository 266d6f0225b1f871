"""Tests for refiled title detection when one author's daily volume is high enough to trigger tiling and prefiltering."""

import math
import random
from string import ascii_lowercase
from types import SimpleNamespace

import numpy as np

from newsieve import schemas
from newsieve.functions.screening import lcs_upper_bounds
from newsieve.operators.refiles import find_refile_chains, find_refiled_pairs
from tests.awkward_archive import DAY_MS
from tests.brute_force.corpus import refiled_title_pairs, story_chains
from tests.support import article, assert_rows


def _longest_common_subsequence(a, b):
    row = [0] * (len(b) + 1)
    for char_a in a:
        prev_row, row = row, [0]
        for j, char_b in enumerate(b):
            row.append(
                prev_row[j] + 1 if char_a == char_b else max(row[-1], prev_row[j + 1])
            )
    return row[-1]


def test_bit_parallel_lcs_matches_dynamic_programming():
    rng = random.Random(12)
    titles = [
        "".join(rng.choices("abc d", k=size))
        for size in (1, 2, 30, 62, 63, 64, 65, 100, 125, 126, 126, 240)
    ]
    longer, shorter = np.tril_indices(len(titles), -1)
    expected = [
        _longest_common_subsequence(titles[a], titles[b])
        for a, b in zip(shorter, longer)
    ]
    assert lcs_upper_bounds(titles, shorter, longer).tolist() == expected


def test_high_volume_author_matches_brute_force_near_distance_threshold(stored):
    rng = random.Random(13)
    alphabet = ascii_lowercase + " é🌿\0"
    titles = []
    for _ in range(140):
        title = rng.choices(alphabet, k=rng.choice([1, 4, 20, 21, 40, 70, 140]))
        for _ in range(4):
            titles.append("".join(title))
            for position in rng.sample(
                range(len(title)), int(len(title) * rng.choice([0, 0.3, 0.49, 0.55]))
            ):
                title[position] = "".join(
                    rng.choices(alphabet, k=rng.choice([0, 1, 1, 1, 2]))
                )
    articles = [
        article(
            i,
            title,
            author="Wire Desk",
            published_date=rng.randrange(-4, 5) * DAY_MS // 4,
        )
        for i, title in enumerate(titles)
    ]
    model = SimpleNamespace(articles=articles, by_doc=dict(enumerate(articles)))
    expected_pairs = list(refiled_title_pairs(model))

    assert len(expected_pairs) > 200
    assert_rows(find_refiled_pairs(stored(articles, schemas.ARTICLES)), expected_pairs)
    assert_rows(
        find_refile_chains(stored(articles, schemas.ARTICLES)), story_chains(model)
    )


def test_large_near_duplicate_group_is_chained_without_enumerating_all_pairs(stored):
    """The group has about 150 million edges. One outlier is connected only through its least similar member."""
    rng = random.Random(16)
    base_title = "Election night live, update"
    titles = [f"{base_title} {i}" for i in range(20_000)] + [
        f"{base_title} {'z' * 20}",
        f"{'q' * 20}{base_title[20:]} {'z' * 20}",
    ]
    titles += ["".join(rng.choices(ascii_lowercase, k=30)) for _ in range(30)]
    dates = [rng.randrange(2 * DAY_MS) for _ in range(20_000)] + [DAY_MS] * 32
    articles = [
        article(i, title, author="Live Desk", published_date=dates[i])
        for i, title in enumerate(titles)
    ]

    latest_doc_id = max(range(20_002), key=lambda i: (dates[i], i))
    expected = [
        (i, 0, 20_002, latest_doc_id) if i < 20_002 else (i, i, 1, i)
        for i in range(len(titles))
    ]
    assert_rows(find_refile_chains(stored(articles, schemas.ARTICLES)), expected)
