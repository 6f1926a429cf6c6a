"""Verify that every report with a SQL definition returns exactly the same result as that SQL.

Query planning dominates the runtime on tables this small, so the comparisons run concurrently.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, get_physical_plan, get_sample_dir
from tillhouse.definitions import definition_files, sql_definition
from tillhouse.reports import get_available_reports

REPORTS = {
    name: report
    for name, report in get_available_reports().items()
    if name in definition_files()
}

# Operators that must not appear in the physical plan, by dataset.
# The edge-case ("odd") tables are treated as too large to broadcast.
FORBIDDEN_PLAN_OPERATORS = {
    "sample": r"BroadcastNestedLoopJoin|CartesianProduct|EvalPython",
    "odd": r"Broadcast|CartesianProduct|EvalPython",
    "empty": r"BroadcastNestedLoopJoin|CartesianProduct|EvalPython",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir, empty_dir):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    cases = {
        "sample": (spark, get_sample_dir("sf0.01")),
        "odd": (no_broadcast_session, odd_dir),
        "empty": (spark, empty_dir),
    }

    def compare(name, case):
        session, data_dir = cases[case]
        result_df = REPORTS[name](session, data_dir)
        assert not re.findall(
            FORBIDDEN_PLAN_OPERATORS[case], get_physical_plan(result_df)
        )
        assert_matches_sql(result_df, data_dir, sql_definition(name))

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        item.name: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", FORBIDDEN_PLAN_OPERATORS)
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_definition(request, comparisons, name, case):
    comparisons[request.node.name].result()
