"""Screen wire parties, customers and their related parties against watchlist names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    lit,
    sort_array,
    transform,
)

from ledgersift.functions.names import normalize_exact_name, name_words, spelled_words
from ledgersift.operators.joins import lookup_join, semi_join, tiled_join
from ledgersift.operators.rows import explode_children, union_all
from ledgersift.operators.similarity import (
    SPELLING_TOLERANCE,
    Tolerance,
    match_similar_names,
)
from ledgersift.plans.feeds.transactions import (
    beneficiary_name,
    parse_originator_line,
    filter_wires,
)
from ledgersift.plans.watchlist.directory import (
    GOODS_LIST_TYPE,
    entry_kind,
    join_group_details,
)
from ledgersift.plans.watchlist.sync import filter_live_stores
from ledgersift.runtime import concurrently, materialize
from ledgersift.sources.codebook import CodeBook

_PARTY_COLUMNS = ["customer_seq", "origin", "party_name"]


def match_wire_parties(transactions_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Return wires whose originator or beneficiary exactly matches a live watchlist entry."""
    wires_df = filter_wires(transactions_df).select(
        "txn_id",
        "customer_id",
        normalize_exact_name(parse_originator_line("originator_2")).alias("ORIGINATOR"),
        normalize_exact_name(beneficiary_name()).alias("BENEFICIARY"),
    )
    parties_df = wires_df.unpivot(
        ["txn_id", "customer_id"], None, "side", "matched_name"
    )
    watchlist_df = _filter_live_entries(entries_df).select(
        normalize_exact_name("entry_name").alias("matched_name"),
        "entry_id",
        "store",
        "group_no",
    )
    # Semi-join first to drop nearly all wires before deduplicating redeliveries and materializing.
    matched_df = semi_join(
        parties_df.filter("matched_name <> ''"), watchlist_df, "matched_name"
    ).distinct()
    return tiled_join(
        materialize(matched_df), watchlist_df, "matched_name", "txn_id", "entry_id"
    ).select(
        "txn_id", "side", "entry_id", "matched_name", "store", "group_no", "customer_id"
    )


def screen_customers(
    customers_df: DataFrame,
    aliases_df: DataFrame,
    entries_df: DataFrame,
    codes: CodeBook,
    tolerance: Tolerance = SPELLING_TOLERANCE,
) -> DataFrame:
    """Screen all customers, holders and aliases against live watchlists with :func:`name_matches`."""
    parties_df, watchlist_df = concurrently(
        customers_df.sparkSession,
        lambda: materialize(get_party_names(customers_df, aliases_df, tolerance)),
        lambda: materialize(get_listed_names(entries_df, codes, tolerance)),
    )
    return name_matches(parties_df, watchlist_df, codes, tolerance)


def get_party_names(
    customers_df: DataFrame, aliases_df: DataFrame, tolerance: Tolerance
) -> DataFrame:
    """Return each customer's distinct normalized names, with ``origin`` CUSTOMER, HOLDER or ALIAS.

    Normalization folds case and strips accents and punctuation, and also legal forms if
    ``tolerance.reworded`` is set. Both English and native names are included; aliases of unknown
    customers are excluded.
    """
    name_cols = ["english_name", "native_name"]
    valid_aliases_df = semi_join(aliases_df, customers_df, "customer_seq")
    sources = {
        "CUSTOMER": (customers_df, name_cols),
        "HOLDER": (
            explode_children(customers_df, "holders", name_cols, keep=["customer_seq"]),
            name_cols,
        ),
        "ALIAS": (valid_aliases_df, ["alias_name"]),
    }
    all_names_df = union_all(
        df.select(
            "customer_seq", lit(origin), _explode_normalized_names(cols, tolerance)
        ).toDF(*_PARTY_COLUMNS)
        for origin, (df, cols) in sources.items()
    )
    return all_names_df.distinct()


def get_listed_names(
    entries_df: DataFrame, codes: CodeBook, tolerance: Tolerance
) -> DataFrame:
    """Return one row per normalized name on the live party watchlists.

    Each row includes the number of ``entries`` with that name, their minimum ``entity_id`` and
    their ``lists`` formatted as ``store:group``.
    """
    party_entries_df = join_group_details(
        _filter_live_entries(entries_df), codes, "left"
    ).filter(
        (entry_kind("list_type") == "NAME")
        & ~col("list_type").eqNullSafe(GOODS_LIST_TYPE)
    )
    list_ids = sort_array(collect_set(concat_ws(":", "store", "group_no")))
    return (
        party_entries_df.withColumn(
            "listed_name",
            _explode_normalized_names(["entry_name", "native_name"], tolerance),
        )
        .groupBy("listed_name")
        .agg(
            count("*").alias("entries"),
            F.min("entity_id").alias("entity_id"),
            array_join(list_ids, " ").alias("lists"),
        )
    )


def name_matches(
    parties_df: DataFrame,
    watchlist_df: DataFrame,
    codes: CodeBook,
    tolerance: Tolerance,
) -> DataFrame:
    """Return each pair of party row and listed name within ``tolerance``, with its ``typos`` count.

    Typos are allowed only if both names are longer than the SHORT_NAME_LENGTH setting. Names are
    compared once, regardless of how many parties and entries share them. The matches are then
    joined back to the parties with a tiled join, to handle skew from common names.
    """
    name_dfs = parties_df.select("party_name"), watchlist_df.select("listed_name")
    similar_df = match_similar_names(
        *name_dfs, tolerance, codes.int_setting("SHORT_NAME_LENGTH", 0)
    )
    matches_df = materialize(lookup_join(similar_df, watchlist_df, "listed_name"))
    joined_df = tiled_join(
        parties_df, matches_df, "party_name", "customer_seq", "listed_name"
    )
    return joined_df.select(*dict.fromkeys([*parties_df.columns, *matches_df.columns]))


def _filter_live_entries(entries_df: DataFrame) -> DataFrame:
    return filter_live_stores(entries_df).filter("deleted = 'N'")


def _explode_normalized_names(name_cols: list[str], tolerance: Tolerance) -> Column:
    """Explode ``name_cols`` into one row per distinct, non-empty normalized name."""
    tokenize = name_words if tolerance.reworded else spelled_words
    normalized_names = transform(
        array_compact(array(*name_cols)), lambda s: array_join(tokenize(s), " ")
    )
    return explode(array_remove(array_distinct(normalized_names), ""))
