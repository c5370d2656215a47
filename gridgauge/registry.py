"""Registry of built-in queries and the reference SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("energy", "monitoring", "history", "forecast", "streaming", "plans")


def discover_queries() -> dict[str, Query]:
    """Return the `queries` modules' public functions. Each takes a session and a data folder."""
    modules = [import_module(f"gridgauge.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_reference_sql() -> dict[str, str]:
    """Load the reference DuckDB SQL that tests use to validate query results.

    Each file is named after its query and stored in the package's `sql` folder. Files prefixed with
    an underscore contain common table expressions. Any file may include another as `{{name}}`.
    """
    return {
        name: expand_includes(sql)
        for name, sql in _read_sql_files().items()
        if name[0] != "_"
    }


def expand_includes(sql: str) -> str:
    """Recursively replace each `{{name}}` placeholder with the contents of that SQL file."""
    sql_by_name = _read_sql_files()

    def resolve_include(match: re.Match) -> str:
        return expand_includes(sql_by_name.get(f"_{match[1]}") or sql_by_name[match[1]])

    return re.sub(r"\{\{(\w+)\}\}", resolve_include, sql)


@cache
def _read_sql_files() -> dict[str, str]:
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text("utf-8").strip()
        for package in _PACKAGES
        for file in resources.files(f"gridgauge.{package}").joinpath("sql").iterdir()
    }
    return dict(sorted(sql_by_name.items()))
