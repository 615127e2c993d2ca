"""DuckDB SQL reference implementations of the named queries.

``<name>.sql`` corresponds to the query of the same name, and the tests compare their results. A statement
can select from any other by name; those in ``shared`` exist only as dependencies of other statements.
"""

import re
from functools import cache
from pathlib import Path

_SQL_DIR = Path(__file__).parent


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8") for path in _SQL_DIR.rglob("*.sql")
    }


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL reference implementation."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_statement(name: str) -> str:
    """Build a query's self-contained SQL statement over the plant's tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    dependencies = [
        table
        for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_sql_files()[name])
        if table in _load_sql_files()
    ]
    return [
        cte_name
        for dependency in dependencies
        for cte_name in _resolve_dependencies(dependency)
    ] + [name]
