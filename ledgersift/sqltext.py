"""Load the DuckDB reference SQL that each Spark query is validated against.

The statements are stored in ``sql`` directories next to the jobs. A ``-- uses: a, b`` line
includes the named statements as common table expressions (CTEs).
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PACKAGE_DIR = Path(__file__).parent


@cache
def _find_sql_files(*more_folders: Path) -> dict[str, Path]:
    return {
        path.stem: path
        for root in (_PACKAGE_DIR, *more_folders)
        for path in root.rglob("*.sql")
    }


def list_statement_names(*more_folders: Path) -> set[str]:
    """Return the statement names available to :func:`load_sql`."""
    return set(_find_sql_files(*more_folders))


def load_sql(name: str, *more_folders: Path) -> str:
    """Load ``<name>.sql`` from the package or ``more_folders``, with its dependencies as CTEs."""
    files = _find_sql_files(*more_folders)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for dependencies in _USES_PATTERN.findall(sql):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
