from __future__ import annotations

import shlex
from datetime import datetime

import pytest

from ledgersift.cli import main, utc_time
from ledgersift.plans.screening.scoring import AlertModel
from ledgersift.sources.warehouse import Warehouse
from tests.support import code, read_column_without_spark

DEPOSIT_ARGS = "--business-day 2026-06-30 --cutoff 20260601"
REPLAY_ARGS = "--run-a 2026-07-01 2026-07-02 --run-b 2026-07-02 2026-07-03"


@pytest.fixture
def cli(spark, data_root, tmp_path):
    # The message and the customer number are synthetic.
    (tmp_path / "XA_20260601_R_1.txt").write_text("message")
    (tmp_path / "wanted.csv").write_text("customer_no\nC1\n")

    def run(line: str) -> int:
        line = line.format(
            data=f"--data {data_root}/sf0.001", root=data_root, files=tmp_path
        )
        return main([*shlex.split(line), "--out", str(tmp_path / "out")])

    return run


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("sync-watchlists {data} --list strong_alias BRANCH 1", "watchlist_audit"),
        ("find-entries {data} --group 1", "entries"),
        (
            "unite-regions --pattern {root}/{{region}}/events.parquet --regions sf0.001",
            "events",
        ),
        ("report-high-risk {data} --lowest 60", "overview"),
        ("extract-filings {data} --wanted {files}/wanted.csv", "filings"),
        ("screen-names {data} --typos 2 --similarity 0.66 --reworded", "name_matches"),
        ("sync-parties {data}", "customers_to_rescore"),
        ("total-wires {data}", "wire_monthly_totals"),
        ("compare-replays {data} " + REPLAY_ARGS, "one_sided_hits"),
        ("prepare-json-requests {data} --files {files} --prefix X", "requests"),
        ("prepare-soap-requests --files {files} --prefix X", "requests"),
        ("watch-errors {data}", "sliding_windows_6_5"),
        ("digest-errors {data}", "error_digests"),
        ("stream-wires {data}", "wire_feed"),
        ("stream-volumes {data} --zone UTC", "screening_volumes"),
    ],
)
def test_command_publishes_table(spark, cli, tmp_path, line, table):
    assert cli(line) == 0
    assert Warehouse(spark, tmp_path / "out").has(table)


@pytest.mark.parametrize(
    ("line", "files"),
    [
        ("export-customers {data}", "*.csv"),
        ("load-deposits {data} " + DEPOSIT_ARGS, "*.parquet"),
        ("deliver-csv {data} --run-date 2026-07-01", "loan_feed/*.csv"),
    ],
)
def test_command_writes_to_fixed_path(cli, tmp_path, line, files):
    assert cli(line) == 0
    assert list((tmp_path / "out").glob(files))


def test_layout_file_sets_fields_and_constants(cli, tmp_path):
    layouts = '{"loan_feed": {"fields": ["bank", "application_code"], "constants": {"bank": "B"}}}'
    (tmp_path / "layouts.json").write_text(layouts)
    assert (
        cli("deliver-csv {data} --run-date 2026-07-01 --layouts {files}/layouts.json")
        == 0
    )
    (file,) = tmp_path.glob("out/*/*.csv")
    assert set(file.read_text().splitlines()) == {
        '"bank","application_code"',
        '"B","LNA"',
    }


def test_lookup_and_screening_use_synced_watchlists(make_tables, tmp_path):
    # The names are synthetic. The feed contains the first and no longer contains the second.
    entry = {
        "entry_id": 1,
        "store": "GLOBAL",
        "group_no": 1,
        "entity_id": 2,
        "deleted": "N",
    }
    tables = make_tables(
        feed_entity=[
            {
                "entity_id": 1,
                "aliases": [{"alias_name": "Nova Tel", "property_bits": 1}],
            }
        ],
        list_entry=[entry | {"entry_name": "Olde Mann"}],
        core_customer=[{"customer_seq": 7, "english_name": "Olde Mann"}],
        customer_alias=[{"alias_id": 1, "customer_seq": 7, "alias_name": "Tell, Nova"}],
        code_lookup=[code("GLOBAL_GROUP", "1", "Sanctions")],
    )

    def run_and_read(line: str, table: str, column: str) -> list:
        assert (
            main([*shlex.split(line), "--data", tables.folder, "--out", str(tmp_path)])
            == 0
        )
        return read_column_without_spark(tmp_path / table, column)

    assert run_and_read("screen-names", "name_matches", "listed_name") == ["OLDE MANN"]
    for sync_command in ["sync-watchlists --list primary GLOBAL 1 --rescreen"] * 2:
        assert run_and_read(sync_command, "changed_matches", "change") == [
            "CLEARED",
            "RAISED",
        ]
    assert run_and_read(
        f"screen-names --lists {tmp_path}", "name_matches", "listed_name"
    ) == ["NOVA TEL"]
    assert run_and_read(
        f"find-entries --lists {tmp_path} --name 'nova tel'", "entries", "entry_id"
    ) == [2]


def test_timestamps_with_offset_are_converted_to_utc():
    assert (
        utc_time("2026-07-01T08:00+08:00")
        == utc_time("2026-07-01")
        == datetime(2026, 7, 1)
    )


def test_query_can_be_published_and_shown(cli, capsys):
    for line in ("query latest_fx_rates {data}", "show latest_fx_rates"):
        assert cli(line) == 0
    assert "EUR" in capsys.readouterr().out


def test_stored_model_scores_later_dates_without_retraining(spark, cli, tmp_path):
    assert cli("score-alerts {data} --first 2026-06-21 --last 2026-06-25") == 0
    model = AlertModel.load(Warehouse(spark, tmp_path / "out"))
    assert (
        cli("score-alerts {data} --first 2026-06-26 --last 2026-06-30 --stored-model")
        == 0
    )
    assert (
        model.weights and AlertModel.load(Warehouse(spark, tmp_path / "out")) == model
    )


def test_deliver_feeds_prints_control_totals(cli, capsys):
    assert cli("deliver-feeds {data} --run-date 2026-07-01 --feeds loan_feed") == 0
    assert "loan_feed|2026-06-30" in capsys.readouterr().out


def test_migration_fails_on_unknown_module_and_can_be_rolled_back(cli, capsys):
    assert cli("migrate CIF OTHER {data} --shared-numbers --run-id trial") == 1
    assert cli("rollback {data} --run-id trial") == 0
    assert "rows_removed" in capsys.readouterr().out


def test_check_errors_exits_with_status_code(cli):
    assert cli("check-errors {data} --minutes 1440 --critical 1 --at 2024-01-03") == 2
    assert cli("check-errors --data {files}/absent") == 3
