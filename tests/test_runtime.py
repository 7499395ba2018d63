from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from ledgersift import runtime
from tests.support import rows


def session(master: str, checkpoint_dir: str | None):
    """Return a mock SparkSession with the given master and checkpoint directory."""
    spark = mock.Mock(
        **{"conf.get.return_value": checkpoint_dir, "sparkContext.master": master}
    )
    checkpoint_dirs = [None]
    spark.sparkContext.setCheckpointDir = checkpoint_dirs.append
    spark.sparkContext.getCheckpointDir = lambda: checkpoint_dirs[-1]
    return spark


def test_checkpoint_root_uses_configured_directory():
    assert (
        runtime.get_checkpoint_root(session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://somewhere:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_directory(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_root(session(master, None))


def test_local_mode_creates_and_reuses_checkpoint_directory():
    spark = session("local[2]", None)
    assert Path(runtime.get_checkpoint_root(spark)).is_dir()
    assert runtime.get_checkpoint_root(spark) == runtime.get_checkpoint_root(spark)


def test_materialized_rows_are_computed_once_and_stored_under_checkpoint_root(spark):
    nondeterministic_df = spark.range(100).selectExpr(
        "reflect('java.util.UUID', 'randomUUID') AS value"
    )
    materialized_df, max_value = runtime.materialize_with_metric(
        nondeterministic_df, F.max("value")
    )
    assert rows(materialized_df) == rows(materialized_df)
    assert rows(materialized_df)[-1] == (max_value,)
    root = runtime.get_checkpoint_root(spark).removeprefix("file:")
    assert all(root in path for path in materialized_df.inputFiles())


def test_concurrent_tasks_preserve_result_order_and_propagate_exceptions(spark):
    assert runtime.concurrently(spark, spark.range(3).count, spark.range(2).count) == [
        3,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        runtime.concurrently(spark, lambda: 1, lambda: 1 / 0)
