from __future__ import annotations

import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, length

from ledgersift.functions import dates, flags, lists, names, text
from ledgersift.operators.rows import create_literal_df


@pytest.fixture
def evaluate(spark):
    def apply_and_collect(column_fn, values, data_type="string"):
        df = create_literal_df(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return apply_and_collect


@pytest.fixture
def check(evaluate):
    def assert_cases(column_fn, cases, data_type="string"):
        assert (
            dict(zip(cases, evaluate(column_fn, list(cases), data_type), strict=True))
            == cases
        )

    return assert_cases


def test_match_keys_ignore_case_and_trailing_spaces_only(check):
    check(text.match_key, {"Acme  ": "ACME", " zoë\t": " ZOË\t", " ": "", None: None})
    check(text.number_key, {"c1 ": "C1", "  ": None, "": None, None: None})


def test_zero_padding_never_truncates(check):
    check(
        lambda c: text.zero_pad(c, 4),
        {"25": "0025", "12345": "12345", "": "0000", None: None},
    )
    check(
        lambda c: text.zero_pad_or_null(c, 4), {"25": "0025", "12345": None, None: None}
    )


def test_removes_control_characters_and_line_breaks(check):
    check(text.without_controls, {"a\tb\r\nc ": "abc "})
    check(text.without_line_breaks, {"a\tb\r\nc": "a\tbc"})
    check(text.one_line, {" a\r\n\nb\n": "a b", None: None})


def test_recoding_and_masking(check):
    check(lambda c: text.recode(c, {"a": "1"}, "?"), {"a": "1", "A": "?", None: "?"})
    check(
        lambda c: text.mask_user_id(c, "SYSTEM"), {"clerk": "SYSTEM", " ": "", None: ""}
    )


def test_surrogate_keys_are_deterministic_per_value_and_namespace(evaluate):
    key, repeated_key, other_key = evaluate(
        lambda c: text.surrogate_key(c, "one"), ["a", "a", "b"]
    )
    assert key == repeated_key != other_key
    assert re.fullmatch(r"[0-9A-F]{8}(-[0-9A-F]{4}){3}-[0-9A-F]{12}", key)
    assert evaluate(lambda c: text.surrogate_key(c, "two"), ["a"]) != [key]


def test_date_parsing_is_strict(check):
    invalid_dates = [
        "20230229",
        "00000000",
        "00000101",
        "2024029",
        " 20240229",
        "20240229\n",
        None,
    ]
    check(
        dates.parse_date,
        {"20240229": date(2024, 2, 29), **dict.fromkeys(invalid_dates)},
    )
    check(
        lambda c: dates.parse_date(c, "/"),
        {"2024/02/09": date(2024, 2, 9), "2024/2/9": None},
    )
    valid_dates = [
        "20240229",
        "2024-02-29",
        "2024-02-29 10:11:12.123",
        "2024-02-29 9:00:00 AM",
    ]
    invalid_cases = {"2024-02": None, "2024-02-29 99:99": None}
    check(
        dates.parse_mixed_date,
        dict.fromkeys(valid_dates, date(2024, 2, 29)) | invalid_cases,
    )


def test_timestamp_in_session_timezone_dst_gap_is_preserved(check):
    dst_gap_ts = datetime(2026, 3, 8, 2, 30)
    check(
        dates.parse_timestamp,
        {"2026-03-08 02:30:00": dst_gap_ts, "2021-02-30 09:00:00": None},
    )
    check(
        lambda c: dates.from_instant(dates.to_instant(c)),
        {dst_gap_ts: dst_gap_ts},
        "timestamp_ntz",
    )


def test_formats_partial_dates(check):
    cases = {
        ("1980", None, "3"): "1980",
        ("1980", "feb", "3"): "19800203",
        ("1980", "02", "29"): "19800229",
        ("1980", "Feb", "30"): None,
        ("80", "2", "3"): None,
        (None, "2", "3"): None,
    }
    check(lambda c: dates.format_partial_date(c[0], c[1], c[2]), cases, "array<string>")


def test_period_end_is_exclusive(check):
    june = dates.Period.days(date(2026, 6, 1), date(2026, 6, 30))
    cases = {
        june.start: True,
        datetime(2026, 6, 30, 23): True,
        datetime(2026, 7, 1): False,
    }
    check(june.contains, cases, "timestamp_ntz")


def test_splits_recodes_and_joins_delimited_lists(check):
    check(lists.tokens, {"A|A| |b |": ["A", "A", "b "], "": [], None: None})
    recode_cases = {"01;06": "A02~A09", "zz;;01": "zz~~A02", "": "", None: None}
    check(
        lambda c: lists.recode_tokens(c, {"01": "A02", "06": "A09"}, ";", "~"),
        recode_cases,
    )
    join_cases = {("b", None, "a", "b"): "b;a;b", (None,): None, (): None, None: None}
    check(lambda c: lists.join_non_null(c, ";"), join_cases, "array<string>")


def test_ties_resolve_to_first_minimum_and_last_maximum(check):
    words = ("bb", "a", "c", "dd")
    for select_item, expected in ((lists.least_item, "a"), (lists.greatest_item, "dd")):
        cases = {words: expected, (): None, None: None}
        check(
            lambda c: select_item(c, lambda item: [length(item)]),
            cases,
            "array<string>",
        )
    check(
        lists.distinct_items,
        {(2, None, 1, 2, None): [None, 1, 2], (): []},
        "array<int>",
    )


def test_combines_bitmasks_and_flags_and_ranks_risk(check):
    mask_cases = {(2, 10): 10, (None, 4): 4, (None, None): 0}
    check(lambda c: flags.combine_masks(c[0], c[1]), mask_cases, "array<int>")
    flag_cases = {(None, None): None, (None, False): False, (False, True): True}
    check(lambda c: flags.combine_flags(c[0], c[1]), flag_cases, "array<boolean>")
    check(flags.risk_rank, {"L": 1, "M": 2, "H": 3, "h": 0, None: 0})


def test_normalizes_and_tokenizes_names(check):
    cases = {
        "Müller & Søn Co., Ltd.": ["MULLER", "SON"],
        "ＡＣＭＥ\tS.A.": ["ACME"],
        "O'Neil-Smith": ["ONEIL", "SMITH"],
        "Zoe\N{COMBINING DIAERESIS}": ["ZOE"],
        "Company Ltd": ["COMPANY", "LTD"],
        "王小明": ["王小明"],
        "--": [],
        None: None,
    }
    check(names.name_words, cases)
