"""Registry of built-in queries by name. Each takes a session and a directory of source tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgersift.plans.feeds import queries as feeds
from ledgersift.plans.migration import queries as migration
from ledgersift.plans.reports import queries as reports
from ledgersift.plans.screening import queries as screening
from ledgersift.plans.watchlist import queries as watchlist
from ledgersift.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (watchlist, migration, feeds, reports, screening, streaming)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and inspect.getmodule(query) is module
    and not name.startswith("_")
}
