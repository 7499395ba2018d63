"""Compare corpus reports with their reference SQL implementations."""

from __future__ import annotations

from ledgersift.llm.queries import benchmark_contamination, quality_verdicts
from ledgersift.sqltext import load_sql
from tests.comparison import assert_same_table, run_sql


def test_quality_statistics(spark, sample_dir):
    stats_df = quality_verdicts(spark, sample_dir).drop("kept", "rule")
    assert_same_table(stats_df, run_sql(load_sql("quality_statistics"), sample_dir))


def test_benchmark_contamination(spark, sample_dir):
    expected = run_sql(load_sql("benchmark_contamination"), sample_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(benchmark_contamination(spark, sample_dir), expected)
