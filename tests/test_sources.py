from __future__ import annotations

import csv
import re
import uuid
from collections import Counter
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersift.operators.rows import create_literal_df
from ledgersift.plans.migration.queries import customer_buffer_export
from ledgersift.sources.csv_files import export_csv, read_text_csv
from ledgersift.sources.regions import read_regions
from ledgersift.sources.schemas import SCHEMAS, SchemaMismatchError
from ledgersift.sources.tables import SourceTables
from ledgersift.sources.text_files import read_text_files
from tests.support import (
    SimulatedCrash,
    code,
    get_executed_plan,
    rows,
    stop_after_writing,
)

EDGE_CASE_TEXT_STRATEGY = st.text(
    '", \t\r\n\\#\0aé王😀\N{ZERO WIDTH NO-BREAK SPACE}', max_size=6
)


def test_sample_tables_match_declared_schemas(spark, sample_dir):
    SourceTables(spark, sample_dir).check(*SCHEMAS)


def test_schema_check_reports_every_mismatched_column(spark, tmp_path):
    spark.sql("SELECT '1' AS xref_id, 'x' AS kind").write.parquet(
        str(tmp_path / "wave")
    )
    tables = SourceTables(spark, "elsewhere", {"key_xref": str(tmp_path / "wave")})
    with pytest.raises(
        SchemaMismatchError, match="xref_id is string, expected bigint.*flag is missing"
    ):
        tables.check("key_xref")


def test_invalid_or_missing_settings_fall_back_to_default(spark, make_tables):
    codes = make_tables(
        code_lookup=[code("SETTING", "A", "4"), code("SETTING", "B", "x")]
    ).codes
    settings_df = spark.range(1).select(*(codes.int_setting(name, 7) for name in "ABC"))
    assert rows(settings_df) == [(4, 7, 7)]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.none() | EDGE_CASE_TEXT_STRATEGY, EDGE_CASE_TEXT_STRATEGY),
        min_size=20,
        max_size=100,
    )
)
def test_csv_export_round_trips_special_characters(spark, tmp_path_factory, records):
    export_dir = tmp_path_factory.mktemp("export") / "t"
    load = export_csv(
        create_literal_df(spark, records, "a string, b string"), export_dir
    )
    expected = Counter((a or "", b) for a, b in records)
    assert (load.count, Counter(rows(load.rows.fillna("")))) == (len(records), expected)

    stdlib_row_counts = Counter()
    for path in export_dir.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            assert file.readline() == '"a","b"\n'
            stdlib_row_counts.update(
                map(tuple, csv.reader(file, quoting=csv.QUOTE_NONNUMERIC))
            )
    assert stdlib_row_counts == expected


def test_customer_export_round_trips_columns_and_rows(spark, any_dir):
    staged_df = SourceTables(spark, any_dir)["customer_buffer"].drop(
        "risks", "accounts", "parties"
    )
    exported_df = customer_buffer_export(spark, any_dir)
    assert (exported_df.columns, rows(exported_df)) == (
        staged_df.columns,
        rows(staged_df.fillna("")),
    )


def test_export_overwrites_previous_files_only_on_success(spark, tmp_path):
    def read_data_lines() -> list[str]:
        files = (tmp_path / "t").rglob("*.csv")
        return sorted(
            line for file in files for line in file.read_text().splitlines()[1:]
        )

    export_csv(spark.range(2), tmp_path / "t")
    with pytest.raises(SimulatedCrash), stop_after_writing("t"):
        export_csv(spark.range(5), tmp_path / "t")
    assert read_data_lines() == ['"0"', '"1"']
    export_csv(spark.range(7, 8), tmp_path / "t")
    assert read_data_lines() == ['"7"']


def test_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        export_csv(spark.range(2), tmp_path)
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


@pytest.mark.parametrize("quoting", [csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_spreadsheet_csv_is_read_unchanged(spark, tmp_path, quoting, line_end):
    records = [(" a, b ", 'say "hi"\\'), ("one\r\ntwo\nthree", "王"), ("#1", "")]
    with (tmp_path / "list.csv").open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, quoting=quoting, lineterminator=line_end).writerows(
            [("x", "y"), *records]
        )
    actual = rows(read_text_csv(spark, tmp_path, ["x", "y"]))
    assert actual == sorted((x, y or None) for x, y in records)


def test_read_text_files_handles_empty_files_and_special_characters_in_names(
    spark, tmp_path
):
    files = {"X1.txt": "a\r\nb\n", "X empty+%.txt": "", "X a+b%20.txt": "é"}
    for name, body in (files | {"Y1.txt": "no", "X1.bak": "no"}).items():
        (tmp_path / name).write_bytes(body.encode())
    assert rows(read_text_files(spark, tmp_path, "X", ".txt")) == sorted(files.items())
    assert rows(read_text_files(spark, tmp_path, "X empty", ".txt"), "body") == [("",)]
    for input_dir, prefix in (
        (tmp_path, "Z"),
        (tmp_path, "?"),
        (tmp_path / "absent", "X"),
    ):
        with pytest.raises(FileNotFoundError):
            read_text_files(spark, input_dir, prefix, ".txt")


def test_read_text_files_skips_subdirectories_and_uses_native_scan(spark, tmp_path):
    input_dir = tmp_path / "in [a] {b} 100%+é"
    (input_dir / "day=1").mkdir(parents=True)
    # The first file is deliberately invalid UTF-8; the second is uncompressed despite its .gz extension.
    files = {"X王.gz": b"\xff!", "X2.gz": b"\xef\xbb\xbfplain"}
    files |= {"day=1/X3.gz": b"no", "day=1/X4.gz": b""}
    for name, body in files.items():
        (input_dir / name).write_bytes(body)
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget
    write_spy = property(
        lambda df: plans.append(get_executed_plan(df)) or original_write(df)
    )
    with mock.patch.object(df_class, "write", write_spy):
        actual = rows(read_text_files(spark, input_dir, "X", ".gz"))
    assert actual == [("X2.gz", "\ufeffplain"), ("X王.gz", "\ufffd!")]
    assert "FileScan binaryFile" in plans[0]
    assert not re.search("Python|RDD|InArrow|LocalTableScan", "".join(plans))


@pytest.fixture
def regions(spark, tmp_path):
    projections = {
        "N": "1 AS a, 2 AS b",
        "S": "4 AS b, 3 AS a",
        "E": "'5' AS a, 6 AS b, 7 AS c",
    }
    for region, projection in projections.items():
        spark.sql(f"SELECT {projection}").write.parquet(str(tmp_path / region))
    return lambda *names: read_regions(
        spark, f"{tmp_path}/{{region}}", names, "a int, b int"
    )


def test_regions_are_unioned_by_name_and_pruned(regions):
    assert rows(regions("N", "S")) == [("N", 1, 2), ("S", 3, 4)]
    assert (
        get_executed_plan(regions("N", "S").filter("region = 'S'")).count("FileScan")
        == 1
    )


def test_schema_mismatch_reports_region_and_columns(regions):
    with pytest.raises(
        SchemaMismatchError, match="region E: column a is string.*column c is not"
    ):
        regions("N", "E")
