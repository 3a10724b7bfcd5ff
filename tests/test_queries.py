"""Tests for every named query, against its equivalent SQL and on empty datasets."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from opslens.queries import equivalent_sql, named_queries
from tests.support import assert_matches_sql

QUERIES = named_queries()
QUERIES_REQUIRING_TEAM = {
    "missing_team_grants",
    "topic_grants",
    "apply_grants",
    "repo_permission_sanitize",
    "topic_team_grant",
}


def check_query(spark, name, data, data_dir):
    query = QUERIES[name]
    if data == "empty" and name in QUERIES_REQUIRING_TEAM:
        with pytest.raises(LookupError, match="has no team"):
            query(spark, data_dir)
        return

    result_df = query(spark, data_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    if data == "empty":
        header_row_count = 4 if name == "object_report_full" else 0
        assert result_df.count() == header_row_count
    elif sql := equivalent_sql(query):
        assert_matches_sql(result_df, data_dir, sql)
    else:
        # The accuracy of approximate queries is covered in test_estimates.py.
        assert result_df.collect()


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, hostile_dir, empty_dir):
    """Run the selected checks in a thread pool, since each mostly waits on Spark query planning."""
    data_dirs = {"sample": sample_dir, "hostile": hostile_dir, "empty": empty_dir}
    selected = (item for item in request.session.items if item.module is request.module)
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(check_query, spark, *case, data_dirs[case[1]])
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["sample", "hostile", "empty"])
def test_query(checks, name, data):
    checks[name, data].result()
