"""Compare each deterministic report row by row with the brute-force implementation of the same name."""

import pytest

from tests.brute_force.reports import REFERENCE_IMPLS
from tests.support import assert_rows

ARCHIVES = ["awkward", "sf0.001"]


@pytest.mark.parametrize("name", REFERENCE_IMPLS)
def test_report_equals_brute_force(outcomes, model, name):
    assert_rows(outcomes(name, model), REFERENCE_IMPLS[name](model))


def test_assert_rows_detects_mismatches(stored):
    df = stored([(1, 0.5, ["a"])], "no long, score double, terms array<string>")
    altered_rows = [
        (2, 0.5, ["a"]),
        (1, 0.5000001, ["a"]),
        (1, None, ["a"]),
        (1, 0.5, []),
    ]
    for mismatched_rows in (
        [],
        [(1, 0.5, ["a"])] * 2,
        *([row] for row in altered_rows),
    ):
        with pytest.raises(AssertionError):
            assert_rows(df, mismatched_rows)
