"""Load the DuckDB ``.sql`` files that define the expected results of the queries."""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    package_dir = Path(__file__).parent.parent
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in package_dir.rglob("*.sql")
    }


def has_statement(name: str) -> bool:
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build the SQL for a file, including its transitive ``-- uses:`` dependencies as CTEs."""
    ctes = (
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    all_deps = [
        resolved for dep in direct_deps for resolved in _resolve_dependencies(dep)
    ]
    return list(dict.fromkeys([*all_deps, name]))
