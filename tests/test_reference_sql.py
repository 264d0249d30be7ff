"""Each query with reference SQL returns the same rows as the SQL run in DuckDB."""

import pytest

from parkflow.plans import reference_sql, reference_sql_names
from parkflow.plans.jobs import JOBS

from sql_compare import assert_same, data_dir, duck

CASES = [(name, folder) for name in reference_sql_names() for folder in ("sf0.01", "odd")]


@pytest.mark.parametrize("name,folder", CASES)
def test_query_matches_reference_sql(spark, name, folder):
    base = data_dir(folder)
    assert_same(JOBS[name](spark, base), duck(base), reference_sql(name))
