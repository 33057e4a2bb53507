"""Reference definitions of the queries in DuckDB SQL, independent of the Spark implementation.

The ``.sql`` files sit alongside the queries, and the tests assert that both return the same rows.
A file may select from any other by name and use the macros in ``macros.sql``.
"""

import re
from functools import cache
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def get_definition(name: str) -> str:
    """Return the named definition as a self-contained SQL statement over the input tables."""
    return inline_dependencies(f"SELECT * FROM {name}")


def inline_dependencies(sql: str) -> str:
    """Inline the definitions that a statement references as CTEs and expand its macros."""
    ctes = [
        f"{name} AS (\n{_read_sql_files()[name]})"
        for name in _resolve_dependencies(sql)
    ]
    return _expand_macros(
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql}\n)" if ctes else sql
    )


def is_defined(name: str) -> bool:
    return name in _read_sql_files()


@cache
def _read_sql_files() -> dict[str, str]:
    return {path.stem: path.read_text("utf-8") for path in _SQL_DIR.glob("*/*.sql")}


def _resolve_dependencies(sql: str) -> dict[str, None]:
    """Return a statement's transitive dependencies in topological order."""
    dependencies = {}
    for name in filter(is_defined, re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql)):
        dependencies |= _resolve_dependencies(_read_sql_files()[name]) | {name: None}
    return dependencies


def _expand_macros(sql: str) -> str:
    macros = (_SQL_DIR / "macros.sql").read_text("utf-8")
    for name, body in reversed(
        re.findall(r"CREATE MACRO (\w+)\(x\) AS\s+(.*?);", macros, re.S)
    ):
        template = "(" + re.sub(r"\bx\b", r"(\\1)", body) + ")"
        sql = re.sub(rf"\b{name}\(([^()]*)\)", template, sql)
    return sql
