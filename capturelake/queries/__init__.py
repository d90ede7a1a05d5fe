"""Predefined queries. Each takes a SparkSession and a data folder containing the tables as ``<name>.parquet``.

Each query runs an operator or job with fixed example parameters. Queries that write output use the shared folder and
return the data read back from it. Where a query can be expressed in plain SQL, ``sql/<query>.sql`` contains the DuckDB
equivalent, which the tests use to validate its result.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession


def by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries (the public functions defined in this package's modules), keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def equivalent_sql(name: str) -> str:
    """Load ``sql/<name>.sql``, recursively replacing each ``{{other}}`` placeholder with the query of that name."""
    template = (
        files(__name__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"({equivalent_sql(match[1])})", template
    )
