"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each is stored in the `sql` directory next to its query's code. They are written for clarity rather
than scale, and the tests validate the Spark queries against them.

A file may start with `-- uses: a, b`, which makes those definitions available as CTEs;
`a as t` substitutes the definition `a` for the input table `t`. `normal_cdf(column)` is expanded
inline at load time, since DuckDB has no such function.
"""

from __future__ import annotations

import re
from pathlib import Path

from tickframe.functions.black import normal_cdf_sql

_PACKAGE_DIR = Path(__file__).parent


def list_definition_names() -> list[str]:
    """Return the names of all SQL definitions, including shared intermediate steps."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _resolve_dependencies(name, ctes)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str, ctes: dict[str, str]) -> None:
    """Add a definition and its dependencies to `ctes` in topological order."""
    name, _, alias = name.strip().partition(" as ")
    if name not in ctes:
        [path] = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
        sql = path.read_text()
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(","):
                _resolve_dependencies(dependency, ctes)
        ctes[name] = re.sub(
            r"normal_cdf\((\w+)\)", lambda match: normal_cdf_sql(match[1]), sql
        )
    if alias:
        ctes[alias] = f"SELECT * FROM {name}\n"
