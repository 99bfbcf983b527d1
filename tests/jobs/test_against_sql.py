import pytest

from panelcast.plans.catalog import discover_jobs
from panelcast.plans.sql import load_statements
from tests.support import assert_rows


@pytest.mark.parametrize("name", load_statements())
def test_job_matches_reference_sql(tables, name):
    actual = tables.run(discover_jobs()[name])
    expected = tables.sql(load_statements()[name])
    assert list(actual.dtypes.items()) == list(expected.dtypes.items())
    assert len(actual) > 0
    assert_rows(actual, expected, atol=1e-7)
