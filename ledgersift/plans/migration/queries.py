"""Migration queries over a directory of source tables.

Each query runs its prerequisite steps against temporary target tables and returns the changes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from ledgersift.functions.text import match_key
from ledgersift.operators.rows import union_all
from ledgersift.plans.migration import (
    accounts,
    activity,
    audits,
    customers,
    history,
    risk,
    steps,
)
from ledgersift.plans.migration.context import Migration, MigrationOptions, Step
from ledgersift.plans.migration.modules import MODULES, RUN_LOG_TABLE, run_module
from ledgersift.plans.migration.rollback import roll_back
from ledgersift.runtime import concurrently, create_scratch_dir
from ledgersift.sources.csv_files import export_csv
from ledgersift.sources.tables import SourceTables


def migration_run(
    spark: SparkSession, data_dir: str, modules: Sequence[str] = (*MODULES, "OTHER")
) -> DataFrame:
    """Run the migration modules and return the run log.

    The last default module, ``OTHER``, demonstrates how an unknown module is logged.
    """
    run = _create_trial_run(spark, data_dir)
    for module in modules:
        run_module(run, module)
    return run.target.read(RUN_LOG_TABLE).select(
        "step", "module", "error_flag", "row_count", "message"
    )


def migration_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and roll back the customer modules, counting rows added, removed and kept per table."""
    run = _create_trial_run(spark, data_dir)
    for module in ("CIF", "ACCT", "TRXN", "CUST_NP", "RP_NP"):
        run_module(run, module)
    return roll_back(run)


def migration_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what the customer merge would match, create, quarantine and skip."""
    run = _create_trial_run(spark, data_dir)
    return customers.summarize_decisions(run.buffer, run.decide())


def customer_buffer_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged customers to CSV and return the rows read back from the export."""
    buffer = SourceTables(spark, data_dir)["customer_buffer"]
    return export_csv(
        buffer, f"{create_scratch_dir(spark, 'trial')}/customer_buffer"
    ).rows.fillna("")


def migrate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the migration decision for each staged customer."""
    run = _run_customer_matching(
        spark, data_dir, [steps.quarantine_customers, steps.create_customers]
    )
    return run.recorded("decisions").drop("flag")


def migrate_customers_unmapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged customer's matched or new key when both banks share customer numbers."""
    run = _create_trial_run(spark, data_dir, MigrationOptions(shared_numbers=True))
    run.apply(steps.match_customers)
    run.apply(steps.create_customers)
    decisions = run.recorded("decisions").filter("action <> 'SKIPPED'")
    return decisions.selectExpr(
        "source_key",
        "target_no",
        "action",
        "master_key AS matched_key",
        "coalesce(master_key, new_key) AS customer_key",
    )


def migration_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined customers, with the reason and the number of excluded accounts."""
    run = _run_customer_matching(spark, data_dir, [steps.quarantine_customers])
    return run.target.read("exceptions").drop("run_id")


def migrate_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed profile of each new customer."""
    run = _run_customer_matching(
        spark, data_dir, [steps.add_profiles, steps.add_customer_numbers]
    )
    return _read_added_rows(run, "profiles")


def migrate_customer_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product or purpose code of each new customer."""
    return (
        _run_customer_matching(spark, data_dir, [steps.add_codes])
        .recorded("codes")
        .drop("customer_key")
    )


def migrate_account_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final account number for each staged account."""
    tables = SourceTables(spark, data_dir)
    staged_tables = tables["customer_buffer"], tables["txn_history"]
    return accounts.build_account_keys(
        *staged_tables, tables["key_xref"], MigrationOptions.prefix
    )


def migrate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts added for new customers, with their expected activity."""
    return (
        _run_customer_matching(spark, data_dir, [steps.add_accounts])
        .recorded("accounts")
        .drop("customer_key")
    )


def migrate_monthly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly customer totals added to the target."""
    return _read_added_rows(
        _run_customer_matching(spark, data_dir, [steps.add_monthly_facts]),
        "monthly_facts",
    )


def migrate_account_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly account totals added to the target."""
    return _read_added_rows(
        _run_customer_matching(spark, data_dir, [steps.add_account_summaries]),
        "account_summaries",
    )


def migrate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction details added to the target."""
    return _read_added_rows(
        _run_customer_matching(spark, data_dir, [steps.add_transactions]),
        "transactions",
    )


def combine_monthly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum both banks' monthly totals for each migrated customer."""
    run = _run_customer_matching(spark, data_dir)
    return history.combined_monthly_facts(run.tables["txn_history"], run.key_map)


def expected_activity_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which a migrated account exceeded its expected activity."""
    run = _run_customer_matching(
        spark, data_dir, [steps.add_accounts, steps.add_account_summaries]
    )
    return activity.find_activity_breaches(
        run.recorded("accounts"), _read_added_rows(run, "account_summaries")
    )


def monthly_fact_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals for the staged monthly facts by channel and load status."""
    facts = _get_history_load_status(
        _run_customer_matching(spark, data_dir), history.MONTHLY_FACTS
    )
    totals = (F.sum(name).alias(name) for name in ("total_amt", "total_cnt"))
    return facts.groupBy("channel", "fate").agg(count("*").alias("row_count"), *totals)


def history_load_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows of all three history tables by kind and load status."""
    run = _run_customer_matching(spark, data_dir)

    def count_by_load_status(family: history.HistoryFamily) -> DataFrame:
        grouped = _get_history_load_status(run, family).groupBy(
            lit(family.table), family.kind_column, "fate"
        )
        return grouped.count().toDF("table_name", "kind", "fate", "row_count")

    return union_all(
        concurrently(
            spark, *(partial(count_by_load_status, f) for f in history.HISTORY_FAMILIES)
        )
    )


def merge_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged risk rating for each customer with a staged rating."""
    assessment_steps = [steps.create_customers, steps.assess_risk]
    run = _run_customer_matching(
        spark, data_dir, assessment_steps, [steps.update_ratings]
    )
    return run.recorded("risk").select("target_no", *risk.RATING_COLUMNS)


def merge_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged watch flags and questionnaire answer per customer with a staged rating."""
    run = _run_customer_matching(
        spark, data_dir, [steps.assess_risk], [steps.update_flags]
    )
    return run.recorded("risk").select("target_no", "operation", *risk.FLAG_COLUMNS)


def risk_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk attributes changed by the merge, with their old and new values."""
    run = _create_trial_run(spark, data_dir)
    return risk.find_attribute_changes(
        steps.merge_risk_ratings(run, customers.key_map(run.decide()))
    )


def propagate_to_open_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open cases updated with changed risk attributes."""
    run = _run_customer_matching(
        spark, data_dir, [steps.assess_risk], [steps.update_cases]
    )
    return run.recorded("cases").drop("customer_key")


def merge_review_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the migrated customers' reviews after the merge."""
    run = _run_customer_matching(spark, data_dir, [steps.merge_reviews])
    return run.recorded("reviews").select(
        "target_no", "review_date", "status", "outcome"
    )


def merge_related_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the migrated customers' related parties after the merge."""
    merged = _run_customer_matching(spark, data_dir, [steps.merge_parties]).recorded(
        "parties"
    )
    reference = match_key("reference").alias("reference")
    return merged.select(
        "target_no", "party_role", reference, "flag_mask", "deleted", "operation"
    )


def merge_party_subtypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the party subtype codes added to the target."""
    added = _read_added_rows(
        _run_customer_matching(spark, data_dir, [steps.add_party_subtypes]),
        "party_subtypes",
    )
    return added.select("target_no", "reference", "subtype", "deleted")


def migrate_list_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged watchlist groups with their new group numbers."""
    return _run_group_renumbering(spark, data_dir).recorded("group_map")


def migrate_list_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist entries added to the name, country and bank-code tables."""
    added = _read_added_rows(
        _run_group_renumbering(spark, data_dir, steps.add_list_entries), "list_entries"
    )
    output_columns = (
        "entry_name native_name country id_number deleted created_by created".split()
    )
    return added.selectExpr(
        "entry_id", "destination", "group_no AS new_group", *output_columns
    )


def expand_screening_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disabled screening settings added for the migrated watchlists."""
    return _run_group_renumbering(
        spark, data_dir, steps.add_screening_settings
    ).recorded("settings")


def version_wire_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new version of the domestic-wire screening settings."""
    run = _run_group_renumbering(
        spark, data_dir, steps.add_screening_settings, steps.publish_wire_settings
    )
    return run.recorded("wire_settings")


def account_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping from old to new customer and account numbers."""
    run = _create_trial_run(spark, data_dir)
    return accounts.build_crosswalk(run.buffer, run.decide(), run.tables["key_xref"])


def migration_sample_audit(
    spark: SparkSession, data_dir: str, seed: int = 0, per_stratum: int = 1
) -> DataFrame:
    """Audit a stratified sample of the merged risk levels."""
    run = _run_customer_matching(spark, data_dir)
    existing = run.target.read("customers")
    created = customers.new_profiles(run.buffer, run.key_map)
    customer_types = union_all(
        df.select("customer_key", "customer_type") for df in (existing, created)
    )
    ratings = risk.merge_ratings(
        risk.aggregate_incoming_risk(run.buffer, run.key_map), existing
    )
    merged = ratings.join(customer_types, "customer_key")
    return audits.sample_audit(run.buffer, run.key_map, merged, seed, per_stratum)


def verify_flag_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merged customers whose watch flags differ from those of their renumbered source."""
    run = _run_customer_matching(spark, data_dir)
    incoming = risk.aggregate_incoming_risk(run.buffer, run.key_map)
    merged = risk.merge_flags(
        incoming, run.target.read("extensions"), run.target.read("answers")
    )
    return audits.find_flag_mask_differences(
        run.buffer, run.key_map, run.tables["key_xref"], merged
    )


def verify_renumbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each customer requiring renumbering was loaded under its new number."""
    results, _ = audits.check_renumbering(
        _run_customer_matching(spark, data_dir).recorded("decisions")
    )
    return results


def conflicting_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-reference rows that are ignored because they conflict with an earlier row."""
    return audits.find_conflicting_mappings(SourceTables(spark, data_dir)["key_xref"])


def flag_mask_sum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose watch flags would be corrupted by summing the bitmasks."""
    run = _create_trial_run(spark, data_dir)
    return audits.find_summed_mask_errors(run.buffer, customers.key_map(run.decide()))


def _create_trial_run(
    spark: SparkSession, data_dir: str, options: MigrationOptions | None = None
) -> Migration:
    return Migration(
        SourceTables(spark, data_dir), create_scratch_dir(spark, "trial"), options
    )


def _run_customer_matching(
    spark: SparkSession, data_dir: str, *stages: Sequence[Step]
) -> Migration:
    run = _create_trial_run(spark, data_dir, MigrationOptions(join_once=False))
    for stage in ([steps.match_customers], *stages):
        run.apply(*stage)
    return run


def _run_group_renumbering(
    spark: SparkSession, data_dir: str, *later_steps: Step
) -> Migration:
    run = _create_trial_run(spark, data_dir)
    for step in (steps.add_list_groups, *later_steps):
        run.apply(step)
    return run


def _get_history_load_status(
    run: Migration, family: history.HistoryFamily
) -> DataFrame:
    return history.with_load_status(
        family, *steps.prepare_history_inputs(run, family, keep_orphans=True)
    )


def _read_added_rows(run: Migration, table: str) -> DataFrame:
    added = run.target.published(table).drop("customer_key")
    return added.withColumnRenamed("account_no", "final_account")
