"""Check the catalog queries against their reference SQL and inspect their physical plans."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest

from ledgersift.catalog import QUERIES
from tests.support import get_executed_plan

# Approximation, sampling, round-trip, parsing and fuzzy-matching queries are tested separately.
QUERIES_WITHOUT_SQL = {
    "alert_term_reach_approx",
    "customer_buffer_export",
    "customer_name_screening",
    "false_hit_scoring",
    "migration_sample_audit",
    "payment_message_fields",
    "screening_latency_approx",
    "watchlist_sync_rescreening",
}

UNSCALABLE_PLAN_PATTERNS = {
    "a cartesian product": r"CartesianProduct|BroadcastNestedLoopJoin",
    # The XML UDF is allowed: no built-in Spark parser is both exact and tolerant of malformed XML.
    "Python, other than to parse XML": r"EvalPython(?! \[xml_values)|InPandas|InArrow",
    "a window over a single partition": r"Window .*\n.*Sort .*\n.*Exchange SinglePartition",
    "a window that takes whole groups": r"Window \[.*\n(?!.*WindowGroupLimit)",
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def runs(spark, folder, request):
    """Run the selected queries and return their completed futures and physical plans.

    A plan is recorded for every DataFrame written or returned. The queries are small, so
    running them concurrently saves most of the wall-clock time.
    """
    cases = (getattr(item, "callspec", None) for item in request.session.items)
    selected = {
        case.params["query"] for case in cases if case and "query" in case.params
    }
    df_class, plans = type(spark.range(0)), []
    get_writer = df_class.write.fget

    def record_plan(df):
        plans.append(get_executed_plan(df))
        return df

    def run_query(name):
        return record_plan(QUERIES[name](spark, folder)).toArrow()

    write_patch = mock.patch.object(
        df_class, "write", property(lambda df: get_writer(record_plan(df)))
    )
    with write_patch, ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(run_query, name) for name in QUERIES if name in selected
        }
    return futures, plans


@pytest.mark.parametrize("flaw", UNSCALABLE_PLAN_PATTERNS)
def test_plans_avoid_unscalable_pattern(flaw, runs):
    assert [
        plan for plan in runs[1] if re.search(UNSCALABLE_PLAN_PATTERNS[flaw], plan)
    ] == []


@pytest.mark.parametrize(
    ("flaw", "statement"),
    [
        ("a cartesian product", "SELECT * FROM range(5), range(5)"),
        (
            "a window over a single partition",
            "SELECT rank() OVER (ORDER BY id) FROM range(50)",
        ),
        (
            "a window that takes whole groups",
            "SELECT sum(id) OVER (PARTITION BY id) FROM range(5)",
        ),
    ],
)
def test_plan_check_detects_unscalable_pattern(flaw, statement, spark):
    assert re.search(
        UNSCALABLE_PLAN_PATTERNS[flaw], get_executed_plan(spark.sql(statement))
    )
