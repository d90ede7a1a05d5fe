"""UTC date fields and 14-digit capture index timestamps, all independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit

from capturelake.functions.expression import quote, sql_expression

Instant = datetime | str

_TIME_DIGITS = r"\A(?!0000)[0-9]{14}\z"
_ISO_SECONDS = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"


def to_utc(moment: Instant) -> datetime:
    """Convert a datetime or ISO string to a UTC datetime, treating naive values as UTC."""
    parsed = datetime.fromisoformat(moment) if isinstance(moment, str) else moment
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def timestamp_literal(moment: Instant) -> Column:
    """Create a timestamp literal from a datetime or ISO string."""
    return lit(to_utc(moment))


@sql_expression
def epoch_day(time: str) -> str:
    """Return the number of whole UTC days since the Unix epoch."""
    return f"int(floor(unix_seconds({time}) / 86400))"


@sql_expression
def utc_date(time: str) -> str:
    """Return the date in UTC."""
    return f"date_from_unix_date({epoch_day.sql(time)})"


@sql_expression
def utc_year(time: str) -> str:
    """Return the year in UTC."""
    return f"year({utc_date.sql(time)})"


@sql_expression
def utc_month(time: str) -> str:
    """Return the month in UTC, from 1 to 12."""
    return f"month({utc_date.sql(time)})"


@sql_expression
def whole_seconds_between(start: str, end: str) -> str:
    """Return ``end`` minus ``start`` in seconds, truncated toward zero."""
    return f"(unix_micros({end}) - unix_micros({start})) div 1000000"


@sql_expression
def time_digits(time: str) -> str:
    """Format a timestamp as UTC ``yyyyMMddHHmmss``. Avoids ``date_format``, which uses the session time zone."""
    date = utc_date.sql(time)
    seconds = f"pmod(unix_seconds({time}), 86400)"
    date_part = f"year({date}) * 10000L + month({date}) * 100 + day({date})"
    time_part = (
        f"{seconds} div 3600 * 10000 + {seconds} div 60 % 60 * 100 + {seconds} % 60"
    )
    return f"lpad(string(({date_part}) * 1000000 + {time_part}), 14, '0')"


@sql_expression
def parse_time_digits(text: str) -> str:
    """Parse UTC ``yyyyMMddHHmmss``; return null unless the text is exactly 14 digits forming a valid timestamp."""
    return f"if({text} RLIKE {quote(_TIME_DIGITS)}, try_to_timestamp({text} || 'Z', 'yyyyMMddHHmmssX'), NULL)"


@sql_expression
def parse_iso_seconds(text: str) -> str:
    """Parse a ``yyyy-MM-ddTHH:mm:ss`` prefix as UTC, ignoring the rest; return null if there is no valid prefix."""
    return parse_time_digits.sql(
        f"translate(regexp_extract({text}, {quote(_ISO_SECONDS)}, 0), '-T:', '')"
    )
