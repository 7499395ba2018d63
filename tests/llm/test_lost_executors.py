"""Corpus results must not change when shuffle output is lost while a job runs."""

from __future__ import annotations

import pytest

from ledgersift.llm.queries import near_duplicate_classes, source_mix
from tests.comparison import assert_same_table
from tests.support import settings
from tests.test_lost_executors import MANY_TASKS_SETTINGS, losing_shuffle_output


@pytest.mark.parametrize("query", [near_duplicate_classes, source_mix])
def test_job_recovers_from_lost_shuffle_files(spark, sample_dir, query):
    expected = query(spark, sample_dir).toArrow()
    with settings(spark, MANY_TASKS_SETTINGS), losing_shuffle_output(spark):
        assert_same_table(query(spark, sample_dir), expected)
