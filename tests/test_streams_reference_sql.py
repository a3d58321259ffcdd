"""Streaming and storage jobs whose final result is stated by DuckDB reference SQL."""

import pytest

from clickloom.plans import streams
from clickloom.plans.reference_sql import all_reference_sql
from tests.helpers import assert_same, duck_for

NAMES = sorted(n for n in all_reference_sql() if hasattr(streams, n))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, name, which):
    tables = request.getfixturevalue(which)
    df = getattr(streams, name)(spark, tables)
    assert_same(df, duck_for(tables), all_reference_sql()[name])
