"""DuckDB SQL reference implementations of the standard analyses, used to test the Spark jobs.

Each file in `sql/` contains one SELECT that references input tables or other SQL files by name.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_sql(name: str) -> bool:
    """Return whether a SQL definition with the given name exists."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def _collect_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    """Add a definition and its transitive dependencies to `resolved` in topological order."""
    if name not in resolved:
        sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
        for dependency in filter(has_sql, re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql)):
            _collect_dependencies(dependency, resolved)
        resolved[name] = sql
    return resolved


def build_sql(name: str) -> str:
    """Build a self-contained query for a definition, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _collect_dependencies(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
