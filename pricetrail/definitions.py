"""Reference SQL definitions of the job outputs, written for DuckDB.

Each package keeps a straightforward, cell-level definition of each result in ``sql/NAME.sql``,
not optimized for scale. The jobs never run these. The tests compare every job with its
definition, and analysts can use them to verify a figure locally.

A definition references input tables and other definitions by name. The ``{{NAME}}`` placeholder
inlines another definition in full, for the few that re-evaluate it on different input.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def is_defined(name: str) -> bool:
    """Return whether the named result has a SQL definition."""
    return name in _find_sql_files()


def statement(name: str) -> str:
    """Render a definition's SQL, which needs the tables listed by :func:`resolve_dependencies`."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: build_standalone_sql(match[1]), _read_sql(name)
    )


def resolve_dependencies(name: str) -> list[str]:
    """Return a definition's direct and transitive dependencies in topological order."""
    table_refs = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _read_sql(name))
    direct_deps = [table for table in dict.fromkeys(table_refs) if is_defined(table)]
    return list(
        dict.fromkeys(
            node for dep in direct_deps for node in (*resolve_dependencies(dep), dep)
        )
    )


def build_standalone_sql(name: str) -> str:
    """Build a statement that needs only the input tables, with dependencies included as CTEs."""
    cte_names = (*resolve_dependencies(name), name)
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{statement(cte_name)})"
        for cte_name in cte_names
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def _read_sql(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8")
