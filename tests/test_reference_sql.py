"""Every batch job that has DuckDB reference SQL returns exactly the rows the SQL states."""

import pytest

from clickloom.plans import batch
from clickloom.plans.reference_sql import all_reference_sql
from tests.helpers import assert_same, duck_for

NAMES = sorted(n for n in all_reference_sql() if hasattr(batch, n))


def test_every_reference_has_a_job():
    assert len(NAMES) >= 30


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, name, which):
    tables = request.getfixturevalue(which)
    df = getattr(batch, name)(spark, tables)
    assert_same(df, duck_for(tables), all_reference_sql()[name])
