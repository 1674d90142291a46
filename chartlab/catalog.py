"""Registry of named queries, with DuckDB reference SQL for those that have exact results.

A query is a function of (spark, data_dir) in a package's `queries` module. Its reference SQL, if
any, is `sql/<name>.sql` in that package; `${other}` inlines another statement as a subquery.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ["plans", "streaming", "analytics", "models"]


def queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = [import_module(f"chartlab.{package}.queries") for package in _PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.getmodule(member) is module and not name.startswith("_")
    }


def get_sql_statement(name: str) -> str | None:
    """Return the fully expanded reference SQL for `name`, or None if it has none."""
    for package in [*_PACKAGES, "records"]:
        sql_file = resources.files(f"chartlab.{package}") / "sql" / f"{name}.sql"
        if sql_file.is_file():
            return expand_sql_references(sql_file.read_text(encoding="utf-8"))
    return None


def expand_sql_references(sql: str) -> str:
    """Replace each `${name}` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{get_sql_statement(match[1])})", sql
    )
