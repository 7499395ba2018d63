"""Context for a migration run: its inputs, target tables and completed steps."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial
from threading import Lock
from typing import Any, TypeVar

from pyspark.sql import DataFrame

from ledgersift.plans.migration import customers
from ledgersift.plans.migration.target import get_initial_table_loaders
from ledgersift.runtime import concurrently, materialize
from ledgersift.sources.tables import SourceTables
from ledgersift.sources.warehouse import Publication, Warehouse
from ledgersift.stamp import Stamp

T = TypeVar("T")

ROLLED_BACK = "rolled_back"

# A step writes to the publication and returns named row counts. Completion is tracked by its name.
Step = Callable[["Migration", Publication], dict[str, int]]


@dataclass(frozen=True)
class MigrationOptions:
    """Configuration for a migration run.

    ``run_id`` identifies the migration wave; rerunning with the same id resumes it. ``prefix`` is
    prepended to unmapped account numbers and to the descriptions of migrated lists. Set
    ``shared_numbers`` if both banks use the same customer numbers, so that customers are matched
    without the cross-reference. ``join_once`` joins the staged customers and the target's history to
    the key map once for all steps, which is not worth the cost when running only one or two steps.
    """

    run_id: str = "wave-1"
    prefix: str = "M"
    shared_numbers: bool = False
    stamp: Stamp = field(default_factory=Stamp)
    join_once: bool = True


class Migration:
    """Applies steps to the target tables under ``root``, each at most once per run."""

    def __init__(
        self, tables: SourceTables, root: str, options: MigrationOptions | None = None
    ):
        self.tables = tables
        self.options = options or MigrationOptions()
        self.target = Warehouse(tables.spark, root, get_initial_table_loaders(tables))
        self._shared: dict[str, Any] = {}
        self._sharing = Lock()

    def shared(self, name: str, compute: Callable[[], T]) -> T:
        """Return a result cached across steps. The first caller computes it while others block."""
        with self._sharing:
            if name not in self._shared:
                self._shared[name] = compute()
            return self._shared[name]

    @property
    def buffer(self) -> DataFrame:
        return self.tables["customer_buffer"]

    @property
    def key_map(self) -> DataFrame:
        """The persisted key map. Recomputing it would match customers that this run inserted."""
        return customers.key_map(self.recorded("decisions"))

    @property
    def staged_map(self) -> DataFrame:
        """The persisted key map, pre-joined to the staged customers if ``join_once`` is set."""
        if not self.options.join_once:
            return self.key_map
        join_staged = partial(customers.with_staged, self.buffer, self.key_map)
        return self.shared("staged", lambda: materialize(join_staged()))

    def decide(self) -> DataFrame:
        """Resolve each staged customer against the current target without publishing anything."""
        existing = self.target.read("customers")
        namespace = self.options.run_id
        if self.options.shared_numbers:
            return customers.resolve_by_shared_number(self.buffer, existing, namespace)
        return customers.resolve_customers(
            self.buffer, self.tables["key_xref"], existing, namespace
        )

    def own(self, name: str) -> str:
        """Return the run-scoped name of a table or step."""
        return f"runs/{self.options.run_id}/{name}"

    def recorded(self, name: str) -> DataFrame:
        """Read a table in which an earlier step of this run recorded its changes."""
        return self.target.read(self.own(name))

    def finished(self, step_name: str) -> dict[str, int] | None:
        """Return a completed step's row counts, or None if the step is pending."""
        return self.target.finished(self.own(step_name))

    def apply(self, *steps: Step) -> None:
        """Run the pending steps concurrently and publish atomically. Steps must be independent."""
        if self.finished(ROLLED_BACK) is not None:
            raise RuntimeError(
                f"run {self.options.run_id} was rolled back; use a new run id"
            )
        pending = [step for step in steps if self.finished(step.__name__) is None]
        if not pending:
            return
        with self.target.publish() as publication:
            tasks = (partial(step, self, publication) for step in pending)
            results = concurrently(self.tables.spark, *tasks)
            for step, counts in zip(pending, results, strict=True):
                publication.finish(self.own(step.__name__), **counts)
