"""Migration write steps. Each step computes a change set and applies it to the target tables.

A change set that feeds several tables, or updates one, is first saved to a run-specific table.
This avoids recomputing it and gives auditors an exact record of the changes.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, when

from ledgersift.functions.text import surrogate_key
from ledgersift.operators.changes import replace_groups, upsert
from ledgersift.plans.migration import (
    accounts,
    customers,
    history,
    lists,
    parties,
    reviews,
    risk,
)
from ledgersift.plans.migration.context import Migration
from ledgersift.runtime import concurrently, materialize
from ledgersift.sources.folders import StorageFormat
from ledgersift.sources.warehouse import Publication

Counts = dict[str, int]

SETTING_ADDED_CODE = "01"

# The large target tables consist mostly of hexadecimal keys, which Snappy does not compress.
_ZSTD_OPTIONS = {"compression": "zstd"}


def match_customers(run: Migration, out: Publication) -> Counts:
    """Write the customer match decisions, from which the key map is derived."""
    mapped_count = count_if(col("action").isin(customers.MAPPED_ACTIONS))
    result = out.replace(run.own("decisions"), run.decide(), mapped=mapped_count)
    return {"key_map": result.measures["mapped"]}


def quarantine_customers(run: Migration, out: Publication) -> Counts:
    """Append quarantined customers to the exceptions table, which is shared by all runs."""
    quarantined_df = customers.get_quarantined_customers(
        run.buffer, run.recorded("decisions")
    )
    result = out.append(
        "exceptions", quarantined_df.withColumn("run_id", lit(run.options.run_id))
    )
    return {"exceptions": result.count}


def create_customers(run: Migration, out: Publication) -> Counts:
    """Insert one master row per new customer. A later step populates the risk values."""
    passthrough_cols = [
        "customer_type",
        "full_name",
        "native_name",
        "nationality",
        "record_status",
    ]
    new_customers_df = _get_new_profiles(run).selectExpr(
        "customer_key",
        "target_no AS customer_no",
        *passthrough_cols,
        "to_timestamp_ntz(opened) AS opened",
    )
    return {"customers": out.append("customers", new_customers_df).count}


def add_profiles(run: Migration, out: Publication) -> Counts:
    """Insert profiles for new customers that do not have one yet."""
    missing_df = _get_new_profiles(run).join(
        run.target.read("profiles"), "customer_key", "left_anti"
    )
    return {"profiles": out.append("profiles", missing_df).count}


def add_customer_numbers(run: Migration, out: Publication) -> Counts:
    """Insert the missing mappings from customer number to customer key."""
    created_df = customers.get_target_customers(run.key_map.filter("action = 'INSERT'"))
    existing_df = run.target.read("customer_numbers").select("customer_no").distinct()
    missing_df = created_df.toDF("customer_key", "customer_no").join(
        existing_df, "customer_no", "left_anti"
    )
    return {"customer_numbers": out.append("customer_numbers", missing_df).count}


def add_codes(run: Migration, out: Publication) -> Counts:
    """Insert the new customers' product and purpose codes."""
    result = out.replace(
        run.own("codes"), customers.build_new_codes(run.buffer, run.staged_map)
    )
    products_df, purposes_df = (
        result.rows.filter(col("code_kind") == kind).select("customer_key", "code")
        for kind in ("PRODUCT", "PURPOSE")
    )
    _append_all(run, out, {"products": products_df, "purposes": purposes_df})
    return {"codes": result.count}


def add_accounts(run: Migration, out: Publication) -> Counts:
    """Insert the new customers' accounts, and the expected activity for those accounts only."""
    existing_df = run.target.read("accounts")
    xref_df = run.tables["key_xref"]
    new_df = accounts.build_new_accounts(
        run.buffer, run.staged_map, xref_df, existing_df, run.options.prefix
    )
    result = out.replace(run.own("accounts"), new_df)
    key_exprs = ["customer_key", "final_account AS account_no"]
    parts = {
        "accounts": result.rows.selectExpr(*key_exprs, *accounts.ATTRIBUTE_COLUMNS),
        "expected_activity": result.rows.selectExpr(
            *key_exprs, "application", *accounts.EXPECTED_ACTIVITY_COLUMNS
        ),
    }
    _append_all(run, out, parts)
    return {"accounts": result.count}


def prepare_history_inputs(
    run: Migration, family: history.HistoryFamily, keep_orphans: bool = False
) -> tuple[DataFrame, DataFrame, list[int]]:
    """Return a history family's rekeyed staged rows, target rows and hot customer key hashes."""
    history_df = run.tables["txn_history"]
    prefix = run.options.prefix
    key_map = run.key_map
    tasks = (
        lambda: materialize(accounts.get_account_mappings(run.tables["key_xref"])),
        lambda: history.find_hot_history_keys(history_df),
    )
    mappings_df, hot_keys = run.shared(
        "history", partial(concurrently, run.tables.spark, *tasks)
    )
    return (
        history.rekey_history(
            family, history_df, key_map, mappings_df, prefix, hot_keys, keep_orphans
        ),
        run.target.read(family.table),
        history.get_hot_customer_hashes(family, key_map, hot_keys["source_key"]),
    )


def add_monthly_facts(run: Migration, out: Publication) -> Counts:
    """Append monthly customer totals, partitioned by channel."""
    return _append_history(run, out, history.MONTHLY_FACTS)


def add_account_summaries(run: Migration, out: Publication) -> Counts:
    """Append monthly account totals, partitioned by channel."""
    return _append_history(run, out, history.ACCOUNT_SUMMARIES)


def add_transactions(run: Migration, out: Publication) -> Counts:
    """Append transaction details, partitioned by type."""
    return _append_history(run, out, history.TRANSACTIONS)


def merge_risk_ratings(run: Migration, key_map: DataFrame) -> DataFrame:
    """Return the existing, incoming and merged risk values for customers with a staged rating."""
    incoming_df = risk.aggregate_incoming_risk(run.buffer, key_map)
    ratings_df = risk.merge_ratings(incoming_df, run.target.read("customers"))
    return risk.merge_flags(
        ratings_df, run.target.read("extensions"), run.target.read("answers")
    )


def assess_risk(run: Migration, out: Publication) -> Counts:
    """Record the pre- and post-merge risk values for the three ``update_*`` steps to apply."""
    inserted_count = expr("count_if(operation = 'INSERT')")
    result = out.replace(
        run.own("risk"),
        merge_risk_ratings(run, run.staged_map),
        inserted=inserted_count,
    )
    return {"risk_profiles": result.count, "extensions": result.measures["inserted"]}


def update_ratings(run: Migration, out: Publication) -> Counts:
    """Upsert the merged ratings into the customer master.

    Customers created by this run are written to separate files, so a rollback can exclude those
    files entirely.
    """
    restricted_flag = expr(
        "CASE WHEN restricted THEN 'Y' WHEN NOT restricted THEN 'N' END"
    )
    ratings_df = run.recorded("risk").select("customer_key", *risk.RATING_COLUMNS)
    changes = ratings_df.withColumn("restricted", restricted_flag)
    updated_df = upsert(run.target.read("customers"), changes, ["customer_key"])
    is_new = col("customer_key").eqNullSafe(
        surrogate_key("customer_no", run.options.run_id)
    )
    split_df = updated_df.filter(is_new).union(updated_df.filter(~is_new))
    out.replace("customers", split_df, StorageFormat(options=_ZSTD_OPTIONS))
    return {}


def update_flags(run: Migration, out: Publication) -> Counts:
    """Upsert the extension and answer tables."""
    risk_df = run.recorded("risk")
    extensions_df = risk_df.select("customer_key", "flag_mask", "bearer_shares")
    answers_df = risk_df.filter("in_answer").select("customer_key", "answer")
    concurrently(
        run.tables.spark,
        partial(_upsert, run, out, "extensions", extensions_df),
        partial(_upsert, run, out, "answers", answers_df),
    )
    return {}


def update_cases(run: Migration, out: Publication) -> Counts:
    """Propagate changed attributes to open cases."""
    updated_df = risk.update_open_cases(run.recorded("risk"), run.target.read("cases"))
    result = out.replace(run.own("cases"), updated_df)
    _upsert(run, out, "cases", result.rows.drop("target_no"), "case_no")
    return {"cases": result.count}


def merge_reviews(run: Migration, out: Publication) -> Counts:
    """Merge the staged reviews into the target.

    Must run before :func:`update_ratings`, because it compares against the pre-merge risk levels.
    """
    existing_df = run.target.read("reviews")
    customers_df = run.target.read("customers")
    merged_df = reviews.merged_reviews(
        run.buffer, run.staged_map, customers_df, existing_df, run.options.stamp
    )
    added_count = expr("count_if(outcome IN ('SEEDED', 'ADVANCED'))")
    result = out.replace(run.own("reviews"), merged_df, added=added_count)
    updated_df = replace_groups(existing_df, result.rows, "customer_key")
    out.replace("reviews", updated_df, StorageFormat(options=_ZSTD_OPTIONS))
    return {"reviews": result.measures["added"]}


def merge_parties(run: Migration, out: Publication) -> Counts:
    """Write the merged related parties, with a partition for each known role."""
    existing_df = run.target.read("parties")
    result = out.replace(
        run.own("parties"),
        parties.merged_parties(
            run.buffer, run.staged_map, existing_df, run.options.stamp
        ),
        inserted=expr("count_if(operation = 'INSERT')"),
        updated=expr("count_if(operation = 'UPDATE')"),
    )
    storage_format = StorageFormat(partition_by="role_table", options=_ZSTD_OPTIONS)
    known_role = when(col("party_role").isin(parties.ROLES), col("party_role"))
    merged_df = replace_groups(existing_df, result.rows, "customer_key")
    out.replace(
        "parties", merged_df.withColumn("role_table", known_role), storage_format
    )
    return {
        "parties": result.measures["inserted"],
        "parties_updated": result.measures["updated"],
    }


def add_party_subtypes(run: Migration, out: Publication) -> Counts:
    """Insert the subtype codes missing from the target."""
    new_df = parties.build_new_subtypes(
        run.buffer, run.staged_map, run.target.read("party_subtypes")
    )
    return {"party_subtypes": out.append("party_subtypes", new_df).count}


def add_list_groups(run: Migration, out: Publication) -> Counts:
    """Write the group map and append the renumbered groups to the branch's list groups."""
    incoming_df = lists.get_numbered_groups(run.tables.codes, "INCOMING")
    group_map = lists.renumber_groups(
        incoming_df,
        run.target.read("list_groups"),
        run.options.prefix,
        run.options.stamp.actor,
    )
    result = out.replace(run.own("group_map"), group_map)
    groups_df = result.rows.drop("old_group").withColumnRenamed("new_group", "group_no")
    out.append("list_groups", groups_df)
    return {"list_groups": result.count}


def add_list_entries(run: Migration, out: Publication) -> Counts:
    """Append new entries to the name, country and bank-code partitions of ``list_entries``."""
    staged_df = run.tables["list_entry"]
    existing_df = run.target.read("list_entries")
    new_df = lists.build_new_entries(
        staged_df, run.recorded("group_map"), existing_df, run.options.stamp.actor
    )
    result = out.append(
        "list_entries", new_df, StorageFormat(partition_by="destination")
    )
    return {"list_entries": result.count}


def add_screening_settings(run: Migration, out: Publication) -> Counts:
    """Append the new settings, disabled, to the pending, live and history tables."""
    new_df = lists.build_new_settings(run.tables.codes, run.recorded("group_map"))
    result = out.replace(run.own("settings"), new_df)
    audit_cols = {
        "action_code": lit(SETTING_ADDED_CODE),
        **run.options.stamp.columns("action"),
    }
    parts = {
        "pending_settings": result.rows,
        "live_settings": result.rows,
        "settings_history": result.rows.withColumns(audit_cols),
    }
    _append_all(run, out, parts)
    return {"settings": result.count}


def publish_wire_settings(run: Migration, out: Publication) -> Counts:
    """Publish the next version of the wire settings, retaining the rules of earlier versions."""
    next_version_df = lists.build_next_wire_version(
        run.target.read("wire_lists"),
        run.target.read("wire_rules"),
        run.recorded("settings"),
    )
    result = out.replace(run.own("wire_settings"), next_version_df)
    all_lists_df = result.rows.filter("item_kind <> 'RULE'")
    out.replace("wire_lists", all_lists_df.drop("item_kind"))
    parts = {
        "wire_list_history": all_lists_df.withColumns(
            run.options.stamp.columns("action")
        ),
        "pending_wire_lists": result.rows.filter("item_kind = 'NEW_LIST'").drop(
            "item_kind"
        ),
        "wire_rules": result.rows.filter("item_kind = 'RULE'").select(
            "version_no", "item"
        ),
    }
    _append_all(run, out, parts)
    return {"wire_settings": result.count}


def _get_new_profiles(run: Migration) -> DataFrame:
    build_profiles = partial(customers.new_profiles, run.buffer, run.staged_map)
    return run.shared("profiles", lambda: materialize(build_profiles()))


def _append_all(
    run: Migration, out: Publication, parts: Mapping[str, DataFrame]
) -> None:
    concurrently(
        run.tables.spark, *(partial(out.append, *part) for part in parts.items())
    )


def _get_comparable_history(run: Migration) -> tuple[DataFrame, bool]:
    """Return the migrated customers' target history and whether any new customer has history."""
    existing_by_table = {
        family.table: run.target.read(family.table)
        for family in history.HISTORY_FAMILIES
    }
    comparable_df = history.select_comparable_history(existing_by_table, run.key_map)
    return comparable_df, history.has_created_customer_history(
        comparable_df, run.key_map
    )


def _append_history(
    run: Migration, out: Publication, family: history.HistoryFamily
) -> Counts:
    staged_df, existing_df, hot_hashes = prepare_history_inputs(run, family)
    may_have_created_history = True
    if run.options.join_once:
        # Any publication may add history, so only steps in the same publication share the result.
        cache_key = f"history at version {run.target.version}"
        comparable_df, may_have_created_history = run.shared(
            cache_key, partial(_get_comparable_history, run)
        )
        existing_df = comparable_df.filter(col("table_name") == family.table)
    new_df = history.build_rows_to_insert(
        family,
        staged_df,
        existing_df,
        hot_hashes,
        run.key_map,
        may_have_created_history,
    )
    storage_format = StorageFormat(
        partition_by=family.kind_column, options=_ZSTD_OPTIONS
    )
    return {family.table: out.append(family.table, new_df, storage_format).count}


def _upsert(
    run: Migration, out: Publication, table: str, changes: DataFrame, *keys: str
) -> None:
    updated_df = upsert(run.target.read(table), changes, ["customer_key", *keys])
    out.replace(table, updated_df, StorageFormat(options=_ZSTD_OPTIONS))
