"""Audit metadata for job runs. Jobs never read the system clock, so every run is reproducible."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit

from ledgersift.functions.dates import timestamp_ntz_literal

SYSTEM_ACTOR = "SYSTEM"

# Run date for the built-in queries when the caller does not specify one.
DEFAULT_RUN_DATE = date(2026, 7, 1)


@dataclass(frozen=True)
class Stamp:
    """The actor and timestamp recorded on the rows that a job changes."""

    actor: str = SYSTEM_ACTOR
    at: datetime = datetime.combine(DEFAULT_RUN_DATE, time.min)

    def columns(self, event: str) -> dict[str, Column]:
        """Return the ``<event>_by`` and ``<event>_at`` audit columns."""
        return {
            f"{event}_by": lit(self.actor),
            f"{event}_at": timestamp_ntz_literal(self.at),
        }


def processing_date(run_date: date) -> date:
    """Return the business date that a run reports on: the calendar day before ``run_date``."""
    return run_date - timedelta(days=1)
