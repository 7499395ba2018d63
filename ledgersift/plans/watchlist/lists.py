"""Flatten the sanctions feed into the lists used for screening.

Every list has one row per entity and screened name, with ``updated`` as the row's version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_contains,
    array_distinct,
    array_max,
    col,
    concat,
    exists,
    explode,
    inline,
    length,
    lit,
    rtrim,
    struct,
    substring,
    transform,
    translate,
    upper,
    when,
)

from ledgersift.functions import ColumnLike
from ledgersift.functions.dates import format_compact_date, format_partial_date
from ledgersift.functions.flags import has_any_bits
from ledgersift.functions.lists import size_or_zero, join_non_null, least_item
from ledgersift.functions.text import has_text, match_key, recode
from ledgersift.operators.rows import explode_children
from ledgersift.sources.codebook import CodeBook

DETAIL_COLUMNS = ["address", "city", "country", "id_type", "id_number", "dob"]

# Code values used by the feed.
SANCTIONED_BIT = 1
SANCTIONS_CATEGORY = "Sanctions Lists"
BIRTH_DATE_TYPE = "Date of Birth"
ORIGINAL_SCRIPT_TYPE = "OSN"
INACTIVE_STATUS = "Inactive"
GENDER_CODES = {"Male": "M", "Female": "F"}

# Column widths of the list tables, and placeholder text for values that do not fit.
PLACE_WIDTH = 100
ID_NUMBER_WIDTH = 44
CITATIONS_WIDTH = 400
CITATIONS_OVERFLOW_MESSAGE = "See the provider for further information"
IDENTIFIER_NOTE = "; see the provider for details"


def primary_list(entities: DataFrame, codes: CodeBook) -> DataFrame:
    """Return each sanctioned name with its entity's first non-deleted address, ID and birth date."""
    names = F.filter("aliases", _is_sanctioned)
    return _explode_distinct_names(
        _with_details(entities, codes), names, DETAIL_COLUMNS
    )


def strong_alias_list(entities: DataFrame, codes: CodeBook) -> DataFrame:
    """Return the primary list with gender, excluding weak aliases, which cause most false hits."""
    sanctioned_aliases = _with_details(entities, codes).select(
        "entity_id",
        *DETAIL_COLUMNS,
        when(~col("deleted"), recode("gender", GENDER_CODES)).alias("gender"),
        inline(F.filter("aliases", _is_sanctioned)),
    )
    strong_aliases = sanctioned_aliases.filter(
        has_any_bits("strength_bits", codes.int_setting("ALIAS_STRENGTH"))
    )
    return _deduplicate_names(strong_aliases, "alias_name", [*DETAIL_COLUMNS, "gender"])


def ownership_list(
    entities: DataFrame, codes: CodeBook, fold_dashes: bool = False
) -> DataFrame:
    """Return the names of active entities owned or controlled by sanctioned parties.

    ``address`` holds the official lists that cite the entity. Categories must match exactly, unless
    ``fold_dashes`` is set to normalize the feed's en and em dashes to hyphens.
    """
    citations = join_non_null("list_refs", ";")
    too_long = length(rtrim(citations)) >= CITATIONS_WIDTH
    owned_entities = (
        _explode_categories(entities, codes, fold_dashes)
        .filter("is_ownership")
        .withColumn(
            "address", when(too_long, CITATIONS_OVERFLOW_MESSAGE).otherwise(citations)
        )
    )
    names = F.filter(
        "aliases", lambda alias: ~alias["subtype"].eqNullSafe(ORIGINAL_SCRIPT_TYPE)
    )
    return _explode_distinct_names(owned_entities, names, ["address"])


def identifier_list(
    entities: DataFrame, codes: CodeBook, fold_dashes: bool = False
) -> DataFrame:
    """Return the passport, vessel, company and other ID numbers of sanctioned or owned entities.

    The number is used as the screened name, and its type is part of the entry's key.
    """
    is_sanctioned = array_contains(
        _filter_live_items("categories")["level_2"], SANCTIONS_CATEGORY
    )
    listed_entities = _explode_categories(entities, codes, fold_dashes).filter(
        (col("is_ownership") | is_sanctioned) & (size_or_zero("aliases.updated") > 0)
    )
    version = array_max("aliases.updated").alias("updated")
    identifiers = (
        explode_children(
            listed_entities.select("entity_id", version, "identifiers"),
            "identifiers",
            ["deleted", "id_type", "id_number"],
            keep=["entity_id", "updated"],
        )
        .filter("NOT deleted")
        .join(codes.codes("SCREENED_ID_TYPE", "id_type"), "id_type", "left_semi")
    )
    note = concat("id_type", lit(IDENTIFIER_NOTE)).alias("address")
    return _deduplicate_names(identifiers, "id_number", within=["id_type"]).select(
        "entity_id", "id_type", "entry_name", "updated", note
    )


def jurisdiction_list(
    entities: DataFrame, codes: CodeBook, authority: str
) -> DataFrame:
    """Return the primary list restricted to entities cited by ``authority``.

    A deceased person's assets stay frozen, so a cited person who is deceased and has no remaining
    sanctioned alias is listed under their full name, with origin DECEASED.
    """
    cited_entities = entities.filter(
        exists(
            "list_refs", lambda citation: upper(citation).contains(authority.upper())
        )
    )
    sanctioned_names = transform(
        F.filter("aliases", _is_sanctioned),
        lambda alias: _name_struct(alias["alias_name"], alias["updated"]),
    )
    has_sanctioned_name = exists("aliases", _is_sanctioned)
    fallback_names = array(
        _name_struct(col("full_name"), format_compact_date("updated_utc"))
    )
    names = when(has_sanctioned_name, sanctioned_names).when(
        col("deceased"), fallback_names
    )
    origin = when(has_sanctioned_name, "NAME").otherwise("DECEASED")
    enriched = _with_details(cited_entities, codes).withColumn("origin", origin)
    return _explode_distinct_names(enriched, names, [*DETAIL_COLUMNS, "origin"])


def _name_struct(alias_name: Column, updated: Column) -> Column:
    return struct(alias_name.alias("alias_name"), updated.alias("updated"))


def _is_sanctioned(alias: Column) -> Column:
    return alias["alias_name"].isNotNull() & has_any_bits(
        alias["property_bits"], SANCTIONED_BIT
    )


def _filter_live_items(items: ColumnLike) -> Column:
    return F.filter(items, lambda item: ~item["deleted"])


def _first_live_item(items: ColumnLike) -> Column:
    return least_item(
        _filter_live_items(items), lambda item: [item["seq"].isNull(), item["seq"]]
    )


def _with_details(entities: DataFrame, codes: CodeBook) -> DataFrame:
    birth_dates = F.filter("dates", lambda item: item["date_type"] == BIRTH_DATE_TYPE)
    with_first_items = entities.withColumns(
        {
            "place": _first_live_item("addresses"),
            "document": _first_live_item("identifiers"),
            "birth": _first_live_item(birth_dates),
        }
    )
    birth = col("birth")
    return with_first_items.withColumns(
        {
            "address": col("place.address"),
            "city": substring("place.city", 1, PLACE_WIDTH),
            "country": substring("place.country", 1, PLACE_WIDTH),
            "id_type": when(
                has_text("document.id_type"), codes.setting("OTHER_ID_CODE")
            ),
            "id_number": substring("document.id_number", 1, ID_NUMBER_WIDTH),
            "dob": format_partial_date(
                birth["year_text"], birth["month_text"], birth["day_text"]
            ),
        }
    )


def _explode_categories(
    entities: DataFrame, codes: CodeBook, fold_dashes: bool
) -> DataFrame:
    """Return one row per active entity and distinct non-deleted category, with ``is_ownership``."""
    category = translate("category", "–—", "--") if fold_dashes else col("category")
    ownership_categories = codes.codes("OWNERSHIP_CATEGORY", "category").select(
        category.alias("category"), lit(True).alias("is_ownership")
    )
    return (
        entities.filter(col("status") != INACTIVE_STATUS)
        .withColumn(
            "category",
            explode(array_distinct(_filter_live_items("categories")["level_3"])),
        )
        .withColumn("category", category)
        .join(ownership_categories, "category", "left")
    )


def _explode_distinct_names(
    entities: DataFrame, names: Column, entity_columns: Sequence[str]
) -> DataFrame:
    exploded = entities.select("entity_id", *entity_columns, inline(names))
    return _deduplicate_names(exploded, "alias_name", entity_columns)


def _deduplicate_names(
    df: DataFrame,
    name_column: str,
    entity_columns: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate each entity's names by match key, keeping the minimum name and latest version.

    ``within`` lists additional grouping columns. ``entity_columns`` are passed through and must be
    constant per entity.
    """
    entity_aggs = (any_value(column).alias(column) for column in entity_columns)
    return (
        df.filter(col(name_column).isNotNull())
        .groupBy("entity_id", match_key(name_column), *within)
        .agg(
            F.min(name_column).alias("entry_name"),
            F.max("updated").alias("updated"),
            *entity_aggs,
        )
        .select("entity_id", "entry_name", "updated", *within, *entity_columns)
    )
