"""Rerun each deterministic report with broadcast joins and term-list filters disabled and key salting enabled."""

import pytest

from tests.brute_force.reports import REFERENCE_IMPLS
from tests.support import assert_rows

AS_IF_LARGE = True


@pytest.mark.parametrize("name", REFERENCE_IMPLS)
def test_report_equals_brute_force(outcomes, model, name):
    assert_rows(outcomes(name, model), REFERENCE_IMPLS[name](model))
