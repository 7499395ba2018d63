"""Tests for name screening. All names are synthetic, and the misspellings are deliberate."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter, defaultdict
from functools import cache
from itertools import permutations, product
from unittest import mock

import pytest
import regex
from pyspark.sql.functions import spark_partition_id, xxhash64

from ledgersift.functions.names import spelled_words
from ledgersift.operators import similarity
from ledgersift.operators.rows import create_literal_df
from ledgersift.operators.similarity import (
    SPELLING_TOLERANCE,
    Tolerance,
    match_similar_names,
)
from ledgersift.plans.screening import names, queries
from ledgersift.sources.tables import SourceTables
from tests.support import code, rows, rows_shuffled

LIVE_ENTRY_DEFAULTS = {"store": "GLOBAL", "group_no": 1, "deleted": "N"}


def collect_similar_names(spark, left, right, tolerance: Tolerance) -> list[tuple]:
    inputs = create_literal_df(spark, zip(left), "a string"), create_literal_df(
        spark, zip(right), "b string"
    )
    return rows(match_similar_names(*inputs, tolerance))


def test_screening_matches_spelling_variants_but_not_different_names(
    spark, make_tables
):
    expected_typos = {
        "ZOE MULLERMANN ": 0,
        "Müllermann, Zoë": 0,
        "ZoeMullermann": 0,
        "Zoe Mullermann Co., Ltd.": 0,
        **dict.fromkeys(
            ["Zoe Mullerman", "Zoe Mulelrmann", "Mullermann Zoo", "Aoe Mullermann"], 1
        ),
        **dict.fromkeys(
            ["Umar", "王小朋", "Camal Hassan", "Ivan Sokolov", "Maria Ana Lopez"], 1
        ),
    }
    non_matches = [
        "Zoe Mollerman",
        "Mullermann",
        "Aria Lopezz",
        "王大朋",
        "李华",
        "Ivan Igor Sokolov",
    ]
    non_matches += ["Deleted Name", "Ruritania", "", "--", None]
    listed = ["Zoë Müllermann", "Omar", "王小明", "李明", "Hassan Kamal", "Maria Lopez"]
    entries = [{"entry_name": name} for name in [*listed, "Ivan Petrovich Sokolov"]]
    entries += [{"entry_name": "Deleted Name", "deleted": "Y"}]
    entries += [{"entry_name": "Ruritania", "group_no": 2}]
    customers = enumerate([*expected_typos, *non_matches])
    tables = make_tables(
        core_customer=[
            {"customer_seq": n, "english_name": name} for n, name in customers
        ],
        list_entry=[
            LIVE_ENTRY_DEFAULTS | entry | {"entry_id": n}
            for n, entry in enumerate(entries)
        ],
        code_lookup=[code("GLOBAL_GROUP", "2", "Countries", kind="2")],
    )
    matches = queries.customer_name_screening(spark, tables.folder, Tolerance())
    assert rows(matches, "customer_seq", "typos") == list(
        enumerate(expected_typos.values())
    )


def test_every_origin_is_screened_and_each_entry_counts_once(spark, make_tables):
    name_fields = {"english_name": "Jose Silva", "native_name": "José Silva"}
    tables = make_tables(
        core_customer=[
            {"customer_seq": 1, "holders": [name_fields, name_fields], **name_fields}
        ],
        customer_alias=[
            {"customer_seq": seq, "alias_name": "Silva, Josef"} for seq in (1, 99)
        ],
        list_entry=[
            LIVE_ENTRY_DEFAULTS
            | {"entry_id": 1, "entry_name": "Jose Silva", "native_name": "José Silva"},
            LIVE_ENTRY_DEFAULTS
            | {
                "entry_id": 2,
                "native_name": "JOSE SILVA",
                "entity_id": 8,
                "group_no": 5,
            },
        ],
    )
    entry_summary = 2, 8, "GLOBAL:1 GLOBAL:5"
    inputs = (
        tables[name] for name in ("core_customer", "customer_alias", "list_entry")
    )
    assert rows(names.screen_customers(*inputs, tables.codes)) == [
        (1, "ALIAS", "SILVA JOSEF", "JOSE SILVA", 1, *entry_summary),
        (1, "CUSTOMER", "JOSE SILVA", "JOSE SILVA", 0, *entry_summary),
        (1, "HOLDER", "JOSE SILVA", "JOSE SILVA", 0, *entry_summary),
    ]


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    indel_costs = edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    return min(*indel_costs, edit_distance(a[1:], b[1:]) + (a[0] != b[0]))


def brute_force_min_errors(left_name: str, right_name: str, similarity: float) -> int:
    """Return the lowest error count over all word alignments, or 99 if none meets `similarity`."""

    def word_distance(a: str, b: str) -> int:
        transpositions = (
            a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)
        )
        return min(edit_distance(a, b), 1 if b in transpositions else 99)

    short, long = sorted((left_name.split(), right_name.split()), key=len)
    alignments = [(0, ["".join(short)], ["".join(long)])]
    if len(short) == len(long) or 2 <= len(short) == len(long) - 1:
        alignments += [
            (len(long) - len(short), short, p) for p in permutations(long, len(short))
        ]
    totals = [99]
    for dropped_words, left_words, right_words in alignments:
        edits = sum(map(word_distance, left_words, right_words))
        max_length = max(len("".join(left_words)), len("".join(right_words)))
        totals += [edits + dropped_words] * (
            max_length - edits >= similarity * max_length
        )
    return min(totals)


@pytest.mark.parametrize("tolerance", [Tolerance(0), Tolerance(1), Tolerance(2, 0.7)])
def test_fuzzy_matching_agrees_with_brute_force(spark, tolerance):
    rng = random.Random(tolerance.typos)

    def random_name() -> str:
        sizes = rng.choices([1, 2, 3, 4], k=rng.randint(1, 3))
        return " ".join("".join(rng.choices("abc😀", k=size)) for size in sizes)

    left, right = ({random_name() for _ in range(150)} for _ in range(2))
    scored_pairs = (
        (a, b, brute_force_min_errors(a, b, tolerance.similarity))
        for a, b in product(left, right)
    )
    expected = sorted(pair for pair in scored_pairs if pair[2] <= tolerance.typos)
    assert (
        collect_similar_names(spark, [*left, None, ""], [*right, None, ""], tolerance)
        == expected
    )


def test_listed_names_match_despite_injected_typos(spark, sample_dir):
    rng = random.Random(1)
    tables = SourceTables(spark, sample_dir)
    entries = names.get_listed_names(tables["list_entry"], tables.codes, Tolerance())
    listed = [row[0] for row in rows(entries)]

    def inject_typo(name: str) -> str:
        word, *other_words = sorted(name.split(), key=len, reverse=True)
        pos = rng.randrange(len(word) - 1)
        first, second = word[pos : pos + 2]
        edits = [second, "Q" + second, first + "Q" + second, second + first]
        variants = [[word[:pos] + edit + word[pos + 2 :]] for edit in edits]
        words = (
            rng.choice(variants + [[word, "EXTRA"]] * bool(other_words)) + other_words
        )
        return " ".join(rng.sample(words, len(words)))

    expected_pairs = {
        (inject_typo(name), name) for name in listed if max(map(len, name.split())) > 2
    }
    matches = collect_similar_names(
        spark, [name for name, _ in expected_pairs], listed, Tolerance()
    )
    assert len(expected_pairs) > 500 and expected_pairs <= {
        pair[:2] for pair in matches
    }


def test_sync_raises_new_and_reactivated_names_and_clears_only_fully_delisted(
    spark, make_tables
):
    def make_entity(entity_id: int, name: str) -> dict:
        return {
            "entity_id": entity_id,
            "aliases": [{"alias_name": name, "property_bits": 1}],
        }

    entries = [
        {
            "entity_id": 2,
            "entry_name": "Revived One",
            "native_name": "王小明",
            "deleted": "Y",
        },
        {"entity_id": 3, "entry_name": "Dropped One"},
        {"entity_id": 4, "entry_name": "Kept By Hand"},
        {"entry_name": "Kept by hand", "group_no": 9},
    ]
    customers = ["One Fresh", "Revived Ona", "王小明", "Dropped One", "Kept By Hand"]
    tables = make_tables(
        feed_entity=[
            make_entity(1, "Fresh One"),
            make_entity(5, "fresh one"),
            make_entity(2, "Revived One"),
        ],
        list_entry=[
            LIVE_ENTRY_DEFAULTS | entry | {"entry_id": n}
            for n, entry in enumerate(entries)
        ],
        core_customer=[
            {"customer_seq": n, "english_name": c} for n, c in enumerate(customers)
        ],
    )
    assert rows(
        queries.watchlist_sync_rescreening(spark, tables.folder).drop("origin")
    ) == [
        (0, "ONE FRESH", "FRESH ONE", "RAISED", 0, 2, 1),
        (1, "REVIVED ONA", "REVIVED ONE", "RAISED", 1, 1, 2),
        (2, "王小明", "王小明", "RAISED", 0, 1, 2),
        (3, "DROPPED ONE", "DROPPED ONE", "CLEARED", 0, 1, 3),
    ]


def reference_clean_name(name: str | None) -> str:
    unaccented = regex.sub(r"\p{M}", "", unicodedata.normalize("NFD", name or ""))
    return " ".join(regex.findall(r"[\p{L}\p{Nd}]+", unaccented.upper()))


def count_spelling_errors(left_name: str, right_name: str) -> int | None:
    left_counts = Counter(left_name.split())
    right_counts = Counter(right_name.split())
    left_only = list((left_counts - right_counts).elements())
    right_only = list((right_counts - left_counts).elements())
    if len(left_only) == len(right_only) == 1:
        return (
            1
            if brute_force_min_errors(*left_only, *right_only, similarity=0) == 1
            else None
        )
    return None if left_only or right_only else 0


def test_name_normalization_applies_full_unicode_decomposition(spark):
    raw_names = [
        "Zoë O'Neil-Łuk Ltd.",
        "Zoe\u0308",
        "Йосиф Ёж",
        "Ἀθηνᾶ",
        "김민준 하",
        "がぎ",
        "Straße 7",
    ]
    raw_names += ["\uf900\U0002f800\u212b", "ＡＢ\t王", "-- --", ""]
    tokenized_df = create_literal_df(spark, zip(raw_names), "name string").select(
        "name", spelled_words("name")
    )
    assert dict(rows(tokenized_df)) == {
        name: reference_clean_name(name).split() for name in raw_names
    }


def test_spelling_only_matching_agrees_with_brute_force(spark):
    rng = random.Random(5)

    def random_name() -> str:
        sizes = rng.choices([1, 2, 3], k=rng.randint(1, 3))
        return " ".join("".join(rng.choices("ab😀", k=size)) for size in sizes)

    left, right = ({random_name() for _ in range(200)} for _ in range(2))
    scored_pairs = (
        (a, b, count_spelling_errors(a, b)) for a, b in product(left, right)
    )
    assert collect_similar_names(spark, left, right, SPELLING_TOLERANCE) == sorted(
        p for p in scored_pairs if p[2] is not None
    )


@pytest.mark.parametrize("crowded", [slice(0), slice(0, None, 2), slice(None)])
def test_matches_do_not_depend_on_which_blocking_keys_are_hot(spark, crowded):
    rng = random.Random(7)

    def random_name() -> str:
        sizes = rng.choices([1, 2, 3], k=rng.randint(1, 4))
        return " ".join("".join(rng.choices("a😀", k=size)) for size in sizes)

    def fake_hot_keys(df, key, share):
        return {
            key: [row[0] for row in rows(df.select(xxhash64(key)).distinct())][crowded]
        }

    left, right = ({random_name() for _ in range(200)} for _ in range(2))
    expected = [
        (a, b, typos)
        for a, b in product(left, right)
        if (typos := count_spelling_errors(a, b)) == 0
        or (typos and min(len(a), len(b)) > 3)
    ]
    inputs = (
        create_literal_df(spark, zip([*side, *side, None, ""]), f"{column} string")
        for side, column in ((left, "a"), (right, "b"))
    )
    with mock.patch.object(similarity, "hot_keys", fake_hot_keys):
        assert rows(
            match_similar_names(*inputs, SPELLING_TOLERANCE, short_length=3)
        ) == sorted(expected)


def test_empty_or_blank_input_returns_no_matches(spark):
    assert collect_similar_names(spark, [], [], SPELLING_TOLERANCE) == []
    assert (
        collect_similar_names(
            spark, [None, ""], ["ANA RUIZ", None, ""], SPELLING_TOLERANCE
        )
        == []
    )


def test_shuffled_rows_scale_with_word_count_not_character_count(spark):
    name_expr = "left(md5(string(id)), 12) || ' ' || right(md5(string(id)), 12)"
    listed_df = spark.range(5_000).selectExpr(f"{name_expr} AS b")
    inputs = listed_df.selectExpr("substr(b, 2) AS a"), listed_df
    assert match_similar_names(*inputs, SPELLING_TOLERANCE).count() == 5_000
    with mock.patch.object(similarity, "materialize", rows_shuffled):
        assert match_similar_names(*inputs, SPELLING_TOLERANCE) < 6 * 10_000


def test_names_with_hot_blocking_key_are_spread_across_partitions(spark):
    skewed_df = spark.range(20_000).selectExpr("md5(string(id)) || ' TRADING' AS name")
    for partitioned_df, _ in similarity._partition_names(
        [skewed_df, skewed_df], SPELLING_TOLERANCE
    ):
        partition_sizes = dict(
            partitioned_df.groupBy(spark_partition_id()).count().collect()
        )
        assert max(partition_sizes.values()) < sum(partition_sizes.values()) / 6


def test_short_names_require_exact_spelling(spark, make_tables):
    customers = ["Li Na", "Li Ne", "Lin Na", "Ana Ruiz", "Ana Ruiz Ltd"]
    tables = make_tables(
        core_customer=[
            {"customer_seq": n, "english_name": c} for n, c in enumerate(customers)
        ],
        list_entry=[
            LIVE_ENTRY_DEFAULTS
            | {"entry_id": 1, "entry_name": "Na Li", "native_name": "Ruiz Anna"}
        ],
        code_lookup=[code("SETTING", "SHORT_NAME_LENGTH", "5")],
    )
    matches = queries.customer_name_screening(spark, tables.folder)
    assert rows(matches, "party_name", "typos") == [("ANA RUIZ", 1), ("LI NA", 0)]


def test_screening_sample_data_agrees_with_brute_force(spark, data_root):
    tables = SourceTables(spark, data_root / "sf0.001")
    codes = {(row.code_set, row.code): row for row in tables["code_lookup"].collect()}
    short_name_length = int(codes["SETTING", "SHORT_NAME_LENGTH"].label)
    parties, entry_ids_by_name = set(), defaultdict(set)
    for entry in (
        tables["list_entry"].filter("store <> 'INCOMING' AND deleted = 'N'").collect()
    ):
        group = codes.get((f"{entry.store}_GROUP", str(entry.group_no)))
        if not group or group.kind not in ("2", "6", "7"):
            for raw_name in (entry.entry_name, entry.native_name):
                entry_ids_by_name[reference_clean_name(raw_name)].add(entry.entry_id)
    aliases = rows(tables["customer_alias"], "customer_seq", "alias_name")
    for customer in tables["core_customer"].collect():
        people = [
            ("CUSTOMER", customer),
            *(("HOLDER", h) for h in customer.holders or [] if h),
        ]
        raw_names = [
            (o, p[name]) for o, p in people for name in ("english_name", "native_name")
        ]
        raw_names += [
            ("ALIAS", alias) for seq, alias in aliases if seq == customer.customer_seq
        ]
        parties |= {
            (customer.customer_seq, o, reference_clean_name(name))
            for o, name in raw_names
        }
    expected = [
        (seq, origin, name, listed_name, typos, len(entry_ids))
        for (seq, origin, name), (listed_name, entry_ids) in product(
            parties, entry_ids_by_name.items()
        )
        if name and (typos := count_spelling_errors(name, listed_name)) is not None
        if typos == 0 or min(len(name), len(listed_name)) > short_name_length
    ]
    assert (
        rows(queries.customer_name_screening(spark, tables.folder))
        == sorted(expected)
        != []
    )
