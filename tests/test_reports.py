"""All customer data in these tests is synthetic."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgersift.operators.rows import create_literal_df
from ledgersift.plans.reports import filings, high_risk, queries
from ledgersift.sources.tables import SourceTables
from ledgersift.sources.warehouse import Warehouse
from tests.support import collect_as_dict, rows, settings


def make_customer(key, score=80, **overrides):
    cohort_fields = {
        "record_status": "O",
        "customer_type": "P",
        "risk_score": Decimal(score),
    }
    return cohort_fields | {"customer_key": key, **overrides}


@pytest.fixture(scope="module")
def report(spark, sample_dir, tmp_path_factory):
    """Publish the report and return a function that reads a section's records in file order."""
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("report"))
    score_range = high_risk.ScoreRange(50, 90)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        high_risk.publish_report(
            SourceTables(spark, sample_dir), warehouse, score_range
        )

    def read_section(name):
        files = sorted(Path(warehouse.folder(name)).rglob("*.parquet"))
        return [
            record
            for file in files
            for record in pq.ParquetFile(file).read().to_pylist()
        ]

    return read_section


@pytest.fixture(scope="module")
def scores(report):
    return {
        record["customer_key"]: record["risk_score"] for record in report("overview")
    }


def test_sections_cover_requested_cohort(report, scores):
    assert 50 <= min(scores.values()) < 70 < max(scores.values()) <= 90
    for name in ("profile", "flags", "occupation", "cases", "reviews"):
        assert {record["customer_key"] for record in report(name)} == set(scores)


@pytest.mark.parametrize("name", ["profile", "flags", "occupation"])
def test_section_is_sorted_by_risk_score_descending(report, scores, name):
    written_scores = [scores[record["customer_key"]] for record in report(name)]
    assert written_scores == sorted(scores.values(), reverse=True)


@pytest.mark.parametrize(
    ("name", "column"),
    [("cases", "queue_name"), ("reviews", "next_review"), ("filings", "first_filed")],
)
def test_section_is_sorted_by_its_sort_column_nulls_first(report, name, column):
    written_values = [record[column] for record in report(name)]
    assert len(set(written_values)) > 2
    assert written_values == sorted(
        written_values, key=lambda value: (value is not None, value)
    )


def test_filings_are_aggregated_by_id_number(spark, make_tables):
    early_filing = {"filed": datetime(2020, 1, 2)}
    late_filing = {"filed": datetime(2021, 1, 1)}
    tables = make_tables(
        customer_master=[
            make_customer("a", id_number="id1 ", sar_filed=True, filings=[late_filing]),
            make_customer("b", id_number="ID1", sar_filed=False),
            make_customer(
                "c", id_number=" ", sar_filed=True, sar_updated=datetime(2022, 3, 4)
            ),
            make_customer("outside", 10, id_number="Id1", filings=[early_filing, None]),
            make_customer("unknown", 10, id_number=" ", filings=[early_filing]),
        ]
    )
    history_df = queries.high_risk_sar_history(spark, tables.folder)
    assert rows(history_df) == [("ID1", early_filing["filed"], late_filing["filed"], 3)]
    profile_df = queries.high_risk_profile(spark, tables.folder)
    sar_dates = collect_as_dict(profile_df, "customer_key", "sar_date")
    assert sar_dates == {"a": "20200102", "b": "", "c": "20220304"}


def test_flags_distinguish_missing_extension_from_null_mask(spark, make_tables):
    customers = [
        make_customer("a", ext={"flag_mask": 130}),
        make_customer("b", ext={}),
        make_customer("c"),
    ]
    flags_df = queries.high_risk_flags(
        spark, make_tables(customer_master=customers).folder
    )
    assert rows(flags_df, "customer_key", "blacklist", "pep", "pep_associate") == [
        ("a", "N", "Y", "Y"),
        ("b", "N", "N", "N"),
        ("c", None, None, None),
    ]


def test_extracts_requested_filings_without_truncation_or_duplicates(
    spark, make_tables
):
    filing = {"remark": "line\r\n" * 5000}
    tables = make_tables(
        customer_master=[
            make_customer(number, customer_no=number, filings=[filing])
            for number in ("n1 ", "n2")
        ]
    )
    requested_df = create_literal_df(
        spark, [("N1",), ("n1",), (None,)], "customer_no string"
    )
    extract_df = filings.get_customer_filings(
        tables["customer_master"], requested_df, tables.codes
    )
    assert rows(extract_df, "customer_no", "remark") == [("n1 ", filing["remark"])]
