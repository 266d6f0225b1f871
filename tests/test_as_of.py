"""Test the as-of join, and the reuse distances built on it, against a brute-force lookup per row."""

import random
from datetime import timedelta

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from newsieve.operators.result_cache import reuse_distances
from newsieve.scale.as_of import as_of_join, make_time_range_assigner
from newsieve.scale.inversions import count_preceding_greater
from tests.awkward_archive import NEW_YEAR
from tests.support import assert_rows


@pytest.fixture
def short_ranges(monkeypatch):
    monkeypatch.setattr("newsieve.scale.as_of._ROWS_PER_RANGE", 20)


def random_events(rng, count):
    keys = ["hot"] * 6 + ["a", "b", "", None]
    times = [*range(-30, 30), *[7] * 20, None, -(2**63), 2**63 - 1]
    return [
        (rng.choice(keys), rng.choice([1, 1, 2, None]), rng.choice(times), i)
        for i in range(count)
    ]


@pytest.mark.parametrize(
    "forward, strict, tolerance",
    [(False, False, None), (True, False, 3), (False, True, 5), (True, True, None)],
)
def test_as_of_join_matches_brute_force(
    stored, short_ranges, forward, strict, tolerance
):
    rng = random.Random(3)
    rows = random_events(rng, 1500)
    versions = random_events(rng, 90) * 2

    def find_expected_version(key, part, event_time):
        candidates = [
            v
            for v in versions
            if v[:2] == (key, part) and None not in (key, part, event_time, v[2])
        ]
        gaps = [
            ((since - event_time) if forward else (event_time - since), -version, since)
            for _, _, since, version in candidates
        ]
        gap, neg_version, since = min(
            (entry for entry in gaps if entry[0] >= strict), default=(None,) * 3
        )
        return (
            (None, None)
            if gap is None or gap > (tolerance or gap)
            else (since, -neg_version)
        )

    left_df = stored(rows, "key string, part long, at long, no long")
    right_df = stored(versions, "key string, part int, since long, version long")
    options = {"forward": forward, "strict": strict, "tolerance": tolerance}
    joined_df = as_of_join(
        left_df,
        right_df,
        ["key", "part"],
        "at",
        "since",
        highest="version",
        salt_by="no",
        **options
    )
    assert_rows(joined_df, [(*row, *find_expected_version(*row[:3])) for row in rows])


def test_as_of_join_with_timestamp_tolerance_and_empty_inputs(stored):
    timestamps = [
        NEW_YEAR + timedelta(hours=1, microseconds=offset) for offset in (0, 1)
    ]
    events_df = stored([(1, ts) for ts in timestamps], "id int, at timestamp")
    versions_df = stored([(1, NEW_YEAR)], "id long, since timestamp")

    def join(left_df, right_df):
        return as_of_join(
            left_df,
            right_df,
            "id",
            "at",
            "since",
            highest="since",
            salt_by="at",
            tolerance=timedelta(hours=1),
        )

    assert_rows(
        join(events_df, versions_df),
        [(1, timestamps[0], NEW_YEAR), (1, timestamps[1], None)],
    )
    assert_rows(
        join(events_df, versions_df.limit(0)), [(1, ts, None) for ts in timestamps]
    )
    assert_rows(join(events_df.limit(0), versions_df), [])
    with pytest.raises(ValueError, match="since"):
        join(events_df.withColumn("since", lit(1)), versions_df)


def test_hot_key_is_split_across_ranges_despite_identical_timestamps(
    spark, short_ranges
):
    skewed_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 0, id) AS _key",
        "if(id % 2 = 0, 5, id) AS _at",
        "int(id) AS _turn",
    )
    range_sizes_df = (
        make_time_range_assigner(skewed_df)(skewed_df).groupBy("_key", "_range").count()
    )
    num_ranges, max_range_size = (
        range_sizes_df.filter("_key = 0").agg(F.count("*"), F.max("count")).first()
    )
    assert num_ranges > 100 and max_range_size < 200


@given(st.lists(st.integers(0, 9), max_size=40))
def test_count_preceding_greater_matches_brute_force(values):
    expected = [
        sum(other > value for other in values[:i]) for i, value in enumerate(values)
    ]
    assert count_preceding_greater(np.array(values)).tolist() == expected


def test_reuse_distances_across_many_blocks(stored, short_ranges):
    rng = random.Random(4)
    keys = [
        rng.choice(["hot", str(rng.randrange(10)), str(rng.randrange(300))])
        for _ in range(1200)
    ]
    last_seen, expected = {}, []
    for i, key in enumerate(keys):
        if key in last_seen:
            expected.append((i + 1, len(set(keys[last_seen[key] + 1 : i]))))
        last_seen[key] = i
    assert_rows(
        reuse_distances(
            stored(list(enumerate(keys, 1)), "place long, query_key string"), 1200, 50
        ),
        expected,
    )
