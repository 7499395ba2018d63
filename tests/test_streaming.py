"""All events and payments in these tests are synthetic."""

from __future__ import annotations

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pytest

from ledgersift.operators.ranges import compute_covering_ranges, in_ranges
from ledgersift.operators.rows import create_literal_df
from ledgersift.plans.feeds.rates import get_latest_rates
from ledgersift.sources.schemas import SCHEMAS
from ledgersift.sources.tables import read_parquet_stream
from ledgersift.sources.warehouse import Warehouse
from ledgersift.streaming import digests, errors, payments
from tests.support import (
    SimulatedCrash,
    reopen_warehouse,
    rows,
    count_scanned_rows,
    settings,
    stop_at_rename,
    write_table,
)

NOON = datetime(2024, 3, 10, 12)


class LandingFolder:
    """A streaming source directory that receives one Parquet file per delivery."""

    def __init__(self, spark, folder: Path, table: str):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.numbers = count()
        folder.mkdir()

    def deliver(self, *records: dict) -> None:
        write_table(self.folder / "_incomplete", self.table, list(records))
        (self.folder / "_incomplete").rename(
            self.folder / f"{next(self.numbers)}.parquet"
        )

    def stream(self):
        return read_parquet_stream(self.spark, str(self.folder), SCHEMAS[self.table])


@pytest.fixture
def log(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "inbox", "events")


def at(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def error(event_id, minutes, **overrides):
    return {"event_id": event_id, "ts": at(minutes), "event_type": "error"} | overrides


def delete_last_commit(root: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after writing a batch's output."""
    (commits_dir,) = Path(root).glob("_bookmarks/*/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_window_status_counts_late_and_duplicate_errors_across_restarts(log, warehouse):
    log.deliver(
        error(1, 0), error(2, 5), error(3, 600, event_type="view"), error(4, 0, ts=None)
    )
    errors.compute_window_status(log.stream, warehouse)
    log.deliver(*[error(5, 4.9)] * 2, error(7, 4.9), error(9, 1))
    errors.compute_window_status(log.stream, reopen_warehouse(warehouse))
    delete_last_commit(warehouse.root)
    status_df = errors.compute_window_status(log.stream, reopen_warehouse(warehouse))

    assert status_df.count() == 288
    assert rows(status_df.filter("status <> 'OK'")) == [
        (at(0), 5, "CRITICAL", 2, at(4.9), 7),
        (at(5), 1, "WARNING", 1, at(5), 2),
    ]
    statuses = [
        errors.get_status_at(status_df, at(m), timedelta(minutes=5))[0]
        for m in (5, 14, 15, 9999)
    ]
    assert statuses == ["CRITICAL", "WARNING", "OK", "OK"]


def test_window_duration_thresholds_and_watermark_are_configurable(log, warehouse):
    def compute_status():
        return errors.compute_window_status(
            log.stream, warehouse, 60, errors.Thresholds(2, 3), "1 hour"
        )

    log.deliver(error(1, 0), error(2, 300))
    compute_status()
    log.deliver(error(3, 1), error(4, 301))
    status_df = compute_status()
    assert status_df.count() == 24
    actual = rows(
        status_df.filter("error_count > 0"), "window_start", "error_count", "status"
    )
    assert actual == [(at(0), 1, "OK"), (at(300), 2, "WARNING")]
    with pytest.raises(ValueError):
        errors.compute_window_status(log.stream, warehouse, minutes=7)


def test_status_is_unknown_for_unreadable_log_but_not_empty_log(spark, log, warehouse):
    assert rows(errors.compute_window_status(log.stream, warehouse)) == []
    (log.folder / "broken.parquet").write_text("deliberately not Parquet")
    for stream_factory in (
        log.stream,
        lambda: read_parquet_stream(spark, f"{log.folder}/absent", "ts date"),
    ):
        status_df = errors.compute_window_status(stream_factory, warehouse)
        assert rows(status_df, "status", "status_code") == [("UNKNOWN", 3)]
        assert (
            errors.get_status_at(status_df, NOON, timedelta(minutes=5))[0] == "UNKNOWN"
        )


def test_write_failure_raises_instead_of_reporting_unknown(log, warehouse):
    log.deliver(error(1, 0))
    Path(warehouse.root).mkdir()
    Path(warehouse.root, "_staging").write_text("a file where a folder must go")
    with pytest.raises(Exception, match="_staging"):
        errors.compute_window_status(log.stream, warehouse)


def test_sliding_windows_overlap_and_skip_only_harmless_codes(log, warehouse):
    props = ['{"k": 7}', '{"k": 8}', '{"k": "7"}', "unreadable", None, '{"k": 7} junk']
    log.deliver(
        *(error(1, 2, props=text) for text in props), error(2, 5.5), error(3, 6)
    )
    assert rows(errors.sliding_status(log.stream(), warehouse, harmless_codes=[7])) == [
        (at(0), at(6), 6, "CRITICAL"),
        (at(5), at(11), 2, "WARNING"),
    ]


def test_long_running_query_processes_new_files_at_full_parallelism(
    spark, log, warehouse
):
    def wait_for_version(version):
        deadline = time.monotonic() + 120
        while Warehouse(spark, warehouse.root, read_only=True).version < version:
            assert not job.done() and time.monotonic() < deadline
            time.sleep(0.1)

    with settings(spark, {"spark.sql.shuffle.partitions": "20"}), ThreadPoolExecutor(
        1
    ) as pool:
        log.deliver(error(1, 2))
        job = pool.submit(
            errors.sliding_status, log.stream(), warehouse, [], every="0.1 seconds"
        )
        try:
            wait_for_version(1)
            log.deliver(error(2, 3))
            wait_for_version(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert rows(job.result(), "error_count") == [(2,)]
    state_store_dirs = list(Path(warehouse.root).glob("_bookmarks/*/state/0/[0-9]*"))
    assert len(state_store_dirs) == 20


def test_digests_merge_batches_exactly_once(log, warehouse):
    def update_digests():
        return digests.maintain_window_digests(
            log.stream(), reopen_warehouse(warehouse), [5], 3, critical_from=6
        )

    log.deliver(
        error(1, 1), error(2, 3, props="two\r\nlines"), error(3, 2), error(8, 7)
    )
    update_digests()
    log.deliver(error(4, 0), error(5, 3), error(6, 0.5))
    with pytest.raises(SimulatedCrash), stop_at_rename(1):
        update_digests()
    update_digests()
    delete_last_commit(warehouse.root)
    first_window, second_window = rows(update_digests())

    assert first_window[:5] == (5, at(0), "Critical", 6, "5,2,3")
    assert second_window[:5] == (5, at(5), "Warning", 1, "8")
    digest = json.loads(first_window[5])
    assert datetime.fromisoformat(digest["Timestamp"]) == at(5)
    assert (digest["CheckWindow"], digest["ErrorCount"]) == ("5 minutes", 6)
    assert digest["Errors"][1] == {
        "TimeCreated": "2024-03-10T12:03:00.000000",
        "Id": 2,
        "ProviderName": None,
        "Message": "two lines",
    }


def corrupt_day_partition(warehouse, day: str) -> None:
    """Corrupt the files in a date partition so that any later read of them fails."""
    files = list(Path(warehouse.root).glob(f"*/*={day}/load=*/part-*"))
    assert files
    for file in files:
        file.write_text("junk")


def test_digest_batch_reads_only_affected_date_partitions(log, warehouse):
    log.deliver(error(1, 0), error(2, 1440), error(3, 2880))
    digests.maintain_window_digests(log.stream(), warehouse, [60])
    corrupt_day_partition(warehouse, "2024-03-11")
    log.deliver(error(4, 1), error(5, 2940))
    digests.maintain_window_digests(log.stream(), warehouse, [60])
    affected_df = warehouse.read_days(
        digests.DIGESTS_TABLE, [date(2024, 3, 10), date(2024, 3, 12)]
    )
    assert rows(affected_df, "newest_ids") == [("3",), ("4,1",), ("5",)]


def test_wire_batch_reads_only_affected_date_partitions(
    spark, tmp_path, make_tables, warehouse
):
    source = LandingFolder(spark, tmp_path / "inbox", "core_txn")
    rates_df = get_latest_rates(make_tables().codes)
    base_wire = {"kind": "WIRE_IN", "record_type": "M", "status": "OK"}
    wires = [
        base_wire | {"txn_id": year, "txn_date": f"{year}0101"}
        for year in (2024, 2025, 2026)
    ]
    for batch in (wires, wires[::2]):
        source.deliver(*batch)
        payments.maintain_wire_feed(source.stream(), rates_df, warehouse)
        corrupt_day_partition(warehouse, "2025-01-01")
    affected_df = warehouse.read_days(
        payments.WIRES, [date(2024, 1, 1), date(2026, 1, 1)]
    )
    assert rows(affected_df, "txn_id") == [(2024,), (2026,)]


def test_wire_deduplication_scan_does_not_grow_with_partition_size(
    spark, tmp_path, make_tables, warehouse
):
    source = LandingFolder(spark, tmp_path / "inbox", "core_txn")
    rates_df = get_latest_rates(make_tables().codes)
    base_wire = {
        "kind": "WIRE_IN",
        "record_type": "M",
        "status": "OK",
        "txn_date": "20260630",
    }
    duplicate_ids = [7, 9_001, 15_000]
    scanned_row_counts = []
    for start_id, size in [(0, 20_000), (20_000, 200_000)]:
        source.deliver(
            *(
                base_wire | {"txn_id": n}
                for n in [*reversed(range(start_id, size)), *duplicate_ids]
            )
        )
        assert (
            payments.maintain_wire_feed(source.stream(), rates_df, warehouse).count()
            == size
        )
        batch_df = create_literal_df(
            spark, zip([*duplicate_ids, *range(size, size + 500)]), "txn_id long"
        )
        candidates_df = payments.read_candidate_duplicate_ids(
            batch_df, [date(2026, 6, 30)], warehouse
        )
        scanned_row_counts.append(count_scanned_rows(candidates_df))
        assert rows(candidates_df) == list(zip(duplicate_ids))
    assert (
        scanned_row_counts[0]
        == scanned_row_counts[1]
        <= len(duplicate_ids) * payments.PARQUET_PAGE_ROW_LIMIT
    )


@pytest.mark.parametrize(
    ("keys", "expected"),
    [
        ([None], []),
        ([5, 5, None], [(5, 5)]),
        ([1, 2, 3, 10, 12, 50], [(1, 3), (10, 12), (50, 50)]),
        ([-(2**63), -1, 0, 2**63 - 1], [(-(2**63),) * 2, (-1, 0), (2**63 - 1,) * 2]),
    ],
)
def test_covering_ranges_include_all_non_null_keys(spark, keys, expected):
    batch_df = create_literal_df(spark, zip(keys), "key long")
    assert compute_covering_ranges(batch_df, "key", most=3) == expected
    assert (
        batch_df.filter(in_ranges("key", expected)).count() == batch_df.dropna().count()
    )


def test_collect_errors_processes_each_record_exactly_once(log, tmp_path):
    def collect_error_ids():
        return rows(errors.collect_errors(log.stream(), str(tmp_path)), "event_id")

    assert collect_error_ids() == []
    log.deliver(error(1, 0), error(1, 0), error(2, 0, event_type="view"))
    assert collect_error_ids() == [(1,), (1,)]
    (log.folder / "0.parquet").write_text(
        "overwritten to prove that it is not read again"
    )
    log.deliver(error(3, -99999), error(4, 0, ts=None))
    os.utime(log.folder / "1.parquet", (1e9, 1e9))
    assert collect_error_ids() == collect_error_ids() == [(1,), (1,), (3,), (4,)]
    delete_last_commit(tmp_path)
    assert collect_error_ids() == [(1,), (1,), (3,), (4,)]


def test_wires_are_deduplicated_regardless_of_lateness(
    spark, tmp_path, make_tables, warehouse
):
    source = LandingFolder(spark, tmp_path / "inbox", "core_txn")
    rates_df = get_latest_rates(make_tables().codes)
    txn_dates = {1: "20260630", 2: "20200101", 3: None, 4: "", 5: "20260630"}

    def ingest_wires(*txn_ids):
        base_wire = {"kind": "WIRE_OUT", "record_type": "M", "status": "OK"}
        source.deliver(
            *(base_wire | {"txn_id": n, "txn_date": txn_dates[n]} for n in txn_ids)
        )
        return payments.maintain_wire_feed(
            source.stream(), rates_df, reopen_warehouse(warehouse)
        )

    ingest_wires(1, 1, 3)
    ingest_wires(3, 4)
    delete_last_commit(warehouse.root)
    assert rows(ingest_wires(1, 2, 4, 5), "txn_id", "txn_date") == list(
        txn_dates.items()
    )


def test_volumes_are_grouped_by_local_date_and_include_late_messages(
    spark, tmp_path, warehouse
):
    source = LandingFolder(spark, tmp_path / "inbox", "payment_message")

    def ingest_messages(*messages):
        source.deliver(*messages)
        reopened_warehouse = reopen_warehouse(warehouse)
        return payments.maintain_screening_volumes(
            source.stream(), reopened_warehouse, "Asia/Tokyo"
        )

    timeout_fields = {"outcome": "FAILED", "elapsed_ms": 60_000}
    ingest_messages(
        {"created": at(179), "hits": [{}, None]},
        {"created": at(180)},
        {"created": None},
    )
    assert rows(ingest_messages({"created": at(0)} | timeout_fields)) == [
        (date(2024, 3, 10), None, 2, 1, 2, 1),
        (date(2024, 3, 11), None, 1, 0, 0, 0),
    ]
