"""Check that every query with reference SQL returns the same result as that SQL."""

import pytest

from tests.comparison import get_reference_sql
from wickline.plans.catalog import QUERIES


@pytest.fixture(scope="module")
def snapshot(data_root):
    return data_root / "sf0.01"


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
