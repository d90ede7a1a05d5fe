"""Filter captures by URL, time, status and MIME type.

The predicates are plain Columns: combine them with ``&``, ``|`` and ``~`` and pass them to ``where``. On a stored key
they are pushed down to the Parquet scan as range filters, which enables data skipping on tables sorted by key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, when

from capturelake.functions.expression import quote
from capturelake.functions.times import (
    Instant,
    timestamp_literal,
    time_digits,
    utc_month,
    utc_year,
)
from capturelake.functions.urls import matches_pattern, site_of, url_key
from capturelake.operators.relational import with_column_once


def with_urlkey(captures: DataFrame) -> DataFrame:
    """Derive a ``urlkey`` column from ``url`` unless one already exists."""
    return (
        captures
        if "urlkey" in captures.columns
        else with_column_once(captures, "urlkey", url_key("url"))
    )


def with_calendar(captures: DataFrame) -> DataFrame:
    """Add the UTC ``year``, ``month`` and 14-digit ``time_digits`` of the capture time."""
    time = "captured_at"
    return captures.withColumns(
        {
            "year": utc_year(time),
            "month": utc_month(time),
            "time_digits": time_digits(time),
        }
    )


def url_matches(pattern: str) -> Column:
    """Match captures of a page (``host/a``), prefix (``host/a*``), directory (``host/a/*``) or domain (``*.host``).

    The pattern and the captured URL are compared by normalized URL key, so equivalent spellings match.
    """
    if pattern in (None, "", "*"):
        raise ValueError("A URL pattern is required")
    return matches_pattern("urlkey", quote(pattern))


def on_host(host: str) -> Column:
    """Match captures of one host and port, excluding subdomains."""
    return col("urlkey").startswith(concat(site_of(url_key.sql(quote(host))), lit(")")))


def captured_in_period(
    *,
    since: Instant | None = None,
    after: Instant | None = None,
    until: Instant | None = None,
    before: Instant | None = None,
) -> Column:
    """Match captures in a time range. ``since`` and ``until`` are inclusive; ``after`` and ``before`` are exclusive.

    Omitted bounds are not applied. A capture with a null timestamp fails every bound that is given.
    """
    time = col("captured_at")
    condition = lit(True)
    for bound, compare in (
        (since, time.__ge__),
        (after, time.__gt__),
        (until, time.__le__),
        (before, time.__lt__),
    ):
        if bound is not None:
            condition &= compare(timestamp_literal(bound))
    return condition


def in_years(start: int | None = None, end: int | None = None) -> Column:
    """Match captures in an inclusive range of UTC years, using a timestamp range so that Parquet statistics apply."""
    return captured_in_period(
        since=None if start is None else f"{start:04}-01-01",
        before=None if end is None else f"{end + 1:04}-01-01",
    )


def has_time() -> Column:
    """Match captures with a non-null timestamp."""
    return col("captured_at").isNotNull()


def is_success() -> Column:
    """Match captures with status 200; other 2xx responses do not contain a complete page."""
    return col("statuscode") == 200


def is_html_page() -> Column:
    """Match successful captures whose MIME type in the index is HTML."""
    return is_success() & (col("mimetype") == "text/html")


def status_category() -> Column:
    """Classify the status code as ``Success`` (200), ``Error`` (400 and above) or ``Other`` (including unknown)."""
    return (
        when(is_success(), "Success")
        .when(col("statuscode") >= 400, "Error")
        .otherwise("Other")
    )
