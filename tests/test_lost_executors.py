"""Results and reported counts must not change when shuffle output is lost while a job runs."""

from __future__ import annotations

import threading
from contextlib import contextmanager

import pytest

from ledgersift.catalog import QUERIES
from ledgersift.sqltext import load_sql
from tests.comparison import assert_same_table, run_sql
from tests.support import settings

MANY_TASKS_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "1m",
}


@contextmanager
def losing_shuffle_output(spark, first_after: float = 0.7):
    """Simulate executor loss by unregistering all shuffle output at increasing intervals."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def unregister_shuffle_output():
        delay_seconds = first_after
        while not stop_event.wait(delay_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            delay_seconds *= 1.5

    thread = threading.Thread(target=unregister_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "query",
    [
        pytest.param("migrate_transactions", id="salted joins"),
        pytest.param("customer_feed_multi_source", id="numbering"),
        pytest.param("collateral_facility_tree", id="iteration"),
    ],
)
def test_query_recovers_from_lost_shuffle_output(spark, data_root, query):
    data_dir = str(data_root / "sf0.1")
    with settings(spark, MANY_TASKS_SETTINGS), losing_shuffle_output(spark):
        result = QUERIES[query](spark, data_dir).toArrow()
    assert_same_table(result, run_sql(load_sql(query), data_dir))
