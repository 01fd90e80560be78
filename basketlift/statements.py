"""Reference implementations of the job outputs in plain DuckDB SQL.

Each package's `sql` folder holds one SELECT per result, written for clarity rather than
scale: it joins every click to every purchase and every target to every control. The tests
compare the Spark jobs against these queries. A file may select from source tables and from other files
by name. A `-- replace: a by b` directive substitutes file `b` for `a` in all of that file's dependencies.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


@cache
def _load_sql_files() -> dict[str, str]:
    sql_dirs = [package / "sql" for package in files(__package__).iterdir()]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }


def list_statement_names() -> set[str]:
    """Return the names of all results that have a reference SQL statement."""
    return set(_load_sql_files())


def build_statement(
    name: str, parent_replacements: dict[str, str] | None = None
) -> str:
    """Build a self-contained query over the source tables, inlining its dependencies as CTEs."""
    replacements = {**(parent_replacements or {}), **_parse_replacements(name)}
    ctes = {}

    def add_cte(cte_name: str) -> None:
        if cte_name != name and _parse_replacements(cte_name):
            ctes[cte_name] = build_statement(cte_name, replacements)
            return
        sql = _load_sql_files()[replacements.get(cte_name, cte_name)]
        for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if table in _load_sql_files() and table not in ctes:
                add_cte(table)
        ctes[cte_name] = sql

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _parse_replacements(name: str) -> dict[str, str]:
    return dict(
        re.findall(
            r"^-- replace: (\w+) by (\w+)$", _load_sql_files()[name], re.MULTILINE
        )
    )
