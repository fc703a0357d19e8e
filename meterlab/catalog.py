"""Registry of built-in queries and their reference SQL definitions in the DuckDB dialect.

A query is a function that takes a SparkSession and a directory of ``<table>.parquet`` inputs. Queries that run
a job write its output tables to a new directory under ``spark.checkpoint.dir``.

Each file in ``jobs/sql`` is a single SELECT over the input tables and the dependencies listed on its
``-- uses:`` line, where ``a(b=c)`` means definition ``a`` with its input ``b`` replaced by ``c``.
The definitions favour clarity over scalability and serve as the specification in the tests.
"""

from __future__ import annotations

import inspect
import re
from importlib import resources

from meterlab.jobs import (
    audits,
    comparison,
    feeds,
    fleet,
    forest,
    linear,
    lstm,
    meters,
    preparation,
    profiles,
    streams,
)

QUERIES = {
    name: function
    for module in (
        preparation,
        profiles,
        audits,
        feeds,
        meters,
        fleet,
        linear,
        forest,
        lstm,
        comparison,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    if function.__module__ == module.__name__ and not name.startswith("_")
}

SQL_DIR = resources.files("meterlab.jobs") / "sql"


def names() -> set[str]:
    """Return the names of all SQL definitions, including intermediate ones used only as dependencies."""
    return {
        file.name.removesuffix(".sql")
        for file in SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    }


def build_sql(name: str) -> str:
    """Build a self-contained SQL statement for the named definition, with its dependencies as CTEs."""
    return _render_cte_query(name, {})


def _render_cte_query(name: str, ctes: dict[str, str]) -> str:
    _add_cte(name, ctes)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def _add_cte(name: str, ctes: dict[str, str]) -> None:
    sql = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()
    dependency_spec = "".join(re.findall(r"^-- uses: (.*)", sql, re.MULTILINE))
    for dependency, input_name, replacement in re.findall(
        r"(\w+)(?:\((\w+)=(\w+)\))?", dependency_spec
    ):
        if input_name:
            ctes[dependency] = _render_cte_query(
                dependency, {input_name: build_sql(replacement)}
            )
        elif dependency not in ctes:
            _add_cte(dependency, ctes)
    ctes[name] = sql
