"""Wildcard and regex predicates on strings. All are case-sensitive, and null values never match."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from capturelake.functions.expression import quote, sql_expression

_GLOB_TO_LIKE = str.maketrans({"*": "%", "%": r"\%", "_": r"\_", "\\": r"\\"})


@sql_expression
def valid_regex(pattern: str) -> str:
    """Return the pattern if Java can compile it, otherwise null. Unlike ``rlike``, this never fails the job."""
    return f"if({pattern} IS NULL, NULL, try_reflect('java.util.regex.Pattern', 'compile', {pattern}))"


@sql_expression
def anchored_regex(pattern: str) -> str:
    """Anchor a valid pattern so that it must match the entire string."""
    # A pattern may end inside a \Q literal or a comment, which must be terminated before closing the group.
    suffixes = (r")\z", r"\E)\z", "\n)\\z")
    prefix = quote(r"\A(?:")
    return f"coalesce({', '.join(valid_regex.sql(f'concat({prefix}, {pattern}, {quote(suffix)})') for suffix in suffixes)})"


def _validate_pattern(pattern: str, whole: bool) -> str:
    """Validate a pattern eagerly in the JVM, so that errors are raised before any data is read."""
    regex_expr = anchored_regex if whole else valid_regex
    query = f"SELECT nvl2({valid_regex.sql('col1')}, {regex_expr.sql('col1')}, NULL) FROM VALUES ({quote(pattern)})"
    validated_pattern = SparkSession.active().sql(query).first()[0]
    if validated_pattern is None:
        raise ValueError(f"Malformed regular expression: {pattern!r}")
    return validated_pattern


def _to_string_column(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("string")


def like(value: Column | str, pattern: str) -> Column:
    """Match the entire string, where ``%`` is any sequence of characters, ``_`` is one and all else is literal."""
    return _to_string_column(value).like(pattern.replace("\\", r"\\"))


def glob(value: Column | str, pattern: str) -> Column:
    """Match the entire string, where ``*`` is any sequence of characters and all else, including ``?``, is literal."""
    return _to_string_column(value).like(pattern.translate(_GLOB_TO_LIKE))


def contains_regex(value: Column | str, pattern: str) -> Column:
    """Check whether a Java regular expression matches anywhere in the string."""
    return _to_string_column(value).rlike(_validate_pattern(pattern, whole=False))


def matches_regex(value: Column | str, pattern: str) -> Column:
    """Check whether a Java regular expression matches the entire string."""
    return _to_string_column(value).rlike(_validate_pattern(pattern, whole=True))
