"""Helpers for sharing expressions between the DataFrame API and the SQL table functions."""

import functools
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


class sql_expression:
    """Decorator for a function that builds Spark SQL from column names or other SQL snippets.

    ``url_key("url")`` returns a Column; ``url_key.sql("url")`` returns the SQL string, for use in a larger expression.
    """

    def __init__(self, template: Callable[..., str]):
        self._template = template
        functools.update_wrapper(self, template)

    def sql(self, *args, **kwargs) -> str:
        return f"({self._template(*args, **kwargs)})"

    def __call__(self, *args, **kwargs) -> Column:
        return expr(self.sql(*args, **kwargs))


def quote(text: str) -> str:
    """Quote ``text`` as a SQL string literal, escaping backslashes, quotes and ``${variable}`` substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def quote_all(values: Iterable[str]) -> str:
    """Format values as comma-separated string literals, for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(quote, values))
