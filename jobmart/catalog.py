"""Registry of named queries, with equivalent SQL for those that return exact results.

A named query is a public function taking ``(spark, data_dir)`` in a subpackage's ``queries``
module. Its SQL equivalent, written for DuckDB over the same tables, is the file of the same name
in that subpackage's ``sql`` folder. A header such as ``-- uses: parsed_pages`` declares
dependencies on other SQL files, which can then be selected from by name.
"""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

from jobmart.schemas import Tables

AREAS = (
    "plans",
    "feed",
    "updates",
    "reports",
    "listing",
    "streaming",
    "network",
    "estimates",
    "models",
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, in ``AREAS`` order."""
    modules = (import_module(f"jobmart.{area}.queries") for area in AREAS)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def run(
    name: str, spark: SparkSession, data_dir: str | Tables, output: str | None = None
) -> DataFrame:
    """Run a named query on a folder or stored tables, forwarding ``output`` if it is accepted."""
    query = get_named_queries()[name]
    if "output" in inspect.signature(query).parameters:
        return query(spark, data_dir, output=output)
    return query(spark, data_dir)


@cache
def _read_sql_files() -> dict[str, str]:
    folders = (resources.files(f"jobmart.{area}") / "sql" for area in AREAS)
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in folders
        if folder.is_dir()
        for file in folder.iterdir()
    }


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the transitive dependencies of ``sql`` in topological order."""
    header = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    names = header.group(1).split(", ") if header else []
    deps = (
        dep
        for name in names
        for dep in [*_resolve_dependencies(_read_sql_files()[name]), name]
    )
    return list(dict.fromkeys(deps))


def inline_sql_dependencies(sql: str) -> str:
    """Prepend the dependencies of ``sql`` as common table expressions."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql_files()[name]})"
        for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def get_equivalent_sql() -> dict[str, str]:
    """Return a self-contained SQL statement for each named query with an exact SQL equivalent."""
    sql_by_name = _read_sql_files()
    return {
        name: inline_sql_dependencies(sql_by_name[name])
        for name in get_named_queries()
        if name in sql_by_name
    }
