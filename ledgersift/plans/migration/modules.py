"""Run migration modules and record them in a run log. An interrupted run can be resumed."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from ledgersift.operators.rows import create_literal_df
from ledgersift.plans.migration import steps
from ledgersift.plans.migration.context import Migration, Step

log = logging.getLogger(__name__)

RUN_LOG_TABLE = "run_log"
_LOG_SCHEMA = """step int, module string, error_flag string, row_count bigint, message string,
    run_id string"""


@dataclass(frozen=True)
class MigrationModule:
    """A group of migration steps and the source tables they require.

    ``stages`` run sequentially, and the steps within a stage run concurrently. The logged row
    count is the sum of the metrics named in ``counted``.
    """

    sources: Sequence[str]
    stages: Sequence[Sequence[Step]]
    counted: Sequence[str]


MODULES = {
    "CIF": MigrationModule(
        sources=["customer_buffer", "key_xref", "customer_master"],
        stages=[
            [steps.match_customers],
            [
                steps.quarantine_customers,
                steps.create_customers,
                steps.add_profiles,
                steps.add_customer_numbers,
                steps.add_codes,
            ],
        ],
        counted=["key_map"],
    ),
    "ACCT": MigrationModule(
        sources=["customer_buffer", "key_xref"],
        stages=[[steps.add_accounts]],
        counted=["accounts"],
    ),
    "TRXN": MigrationModule(
        sources=["txn_history", "key_xref"],
        stages=[
            [
                steps.add_monthly_facts,
                steps.add_account_summaries,
                steps.add_transactions,
            ]
        ],
        counted=["monthly_facts", "account_summaries", "transactions"],
    ),
    "CUST_NP": MigrationModule(
        sources=["customer_buffer"],
        stages=[
            [steps.assess_risk, steps.merge_reviews],
            [steps.update_ratings, steps.update_flags, steps.update_cases],
        ],
        counted=["risk_profiles"],
    ),
    "RP_NP": MigrationModule(
        sources=["customer_buffer"],
        stages=[[steps.merge_parties, steps.add_party_subtypes]],
        counted=["parties", "parties_updated"],
    ),
    "SPEC": MigrationModule(
        sources=["list_entry", "code_lookup"],
        stages=[
            [steps.add_list_groups],
            [steps.add_list_entries, steps.add_screening_settings],
            [steps.publish_wire_settings],
        ],
        counted=["list_entries"],
    ),
}


def run_module(run: Migration, module_name: str) -> bool:
    """Run a module and log the result, skipping it if it has already completed.

    Returns False for an unknown module, without migrating any data. Exceptions are logged and
    re-raised.
    """
    if module_name not in MODULES:
        _log_call(
            run,
            module_name,
            error=f"no such module; the modules are {', '.join(MODULES)}",
        )
        return False
    if run.finished(module_name) is not None:
        log.info(
            "module %s of run %s has already finished", module_name, run.options.run_id
        )
        return True
    module = MODULES[module_name]
    unused_sources = (
        {"key_xref"} if module_name == "CIF" and run.options.shared_numbers else set()
    )
    try:
        run.tables.check(
            *(source for source in module.sources if source not in unused_sources)
        )
        for stage in module.stages:
            run.apply(*stage)
    except Exception as error:
        _log_call(run, module_name, error=f"{type(error).__name__}: {error}")
        raise
    row_counts = get_row_counts(run)
    _log_call(
        run, module_name, row_count=sum(row_counts[metric] for metric in module.counted)
    )
    return True


def get_row_counts(run: Migration) -> dict[str, int]:
    """Return the row counts reported by all completed steps of the run."""
    all_steps = (
        step for module in MODULES.values() for stage in module.stages for step in stage
    )
    step_metrics = (run.finished(step.__name__) or {} for step in all_steps)
    return {
        metric: count for metrics in step_metrics for metric, count in metrics.items()
    }


def _log_call(
    run: Migration, module_name: str, row_count: int = 0, error: str | None = None
) -> None:
    message = error or "completed"
    level = logging.ERROR if error else logging.INFO
    log.log(level, "%s: %s (%d rows)", module_name, message, row_count)
    call_number = (run.target.finished(RUN_LOG_TABLE) or {"calls": 0})["calls"] + 1
    record = (
        call_number,
        module_name,
        "Y" if error else "N",
        row_count,
        message,
        run.options.run_id,
    )
    log_df = create_literal_df(run.tables.spark, [record], _LOG_SCHEMA)
    with run.target.publish() as publication:
        publication.append(
            RUN_LOG_TABLE, log_df.withColumns(run.options.stamp.columns("logged"))
        )
        publication.finish(RUN_LOG_TABLE, calls=call_number)
        if not error:
            publication.finish(run.own(module_name))
