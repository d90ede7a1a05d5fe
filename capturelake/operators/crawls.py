"""Select crawls by explicit ID, falling back to a time range and then to the latest crawl.

The catalog comes from a single JSON document, so it is passed to tasks as a scalar subquery rather than joined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    sort_array,
    struct,
)

from capturelake.functions.expression import sql_expression
from capturelake.functions.times import Instant, timestamp_literal
from capturelake.operators.selection import captured_in_period


@sql_expression
def overlapping_crawl_ids(entries: str, from_ts: str, to_ts: str) -> str:
    """Return the IDs of the catalog entries that overlap a time range.

    A null bound is open-ended, but nothing matches if both are null. Missing crawl times default to the Unix epoch.
    """
    from_predicate = f"({from_ts} IS NULL OR coalesce(entry.to_ts, timestamp_seconds(0)) >= {from_ts})"
    to_predicate = (
        f"({to_ts} IS NULL OR coalesce(entry.from_ts, timestamp_seconds(0)) <= {to_ts})"
    )
    has_period = f"coalesce({from_ts}, {to_ts}) IS NOT NULL"
    return f"array_distinct(filter({entries}, entry -> {has_period} AND {from_predicate} AND {to_predicate}).crawl_id)"


@sql_expression
def chosen_crawl_ids(entries: str, named: str, from_ts: str, to_ts: str) -> str:
    """Return the first non-empty ID array of: the named crawls, crawls overlapping the range, the latest crawl."""
    candidates = (
        f"array_distinct(array_compact({named}))",
        overlapping_crawl_ids.sql(entries, from_ts, to_ts),
        f"filter({entries}, entry -> entry.is_latest).crawl_id",
    )
    return f"get(filter(array({', '.join(candidates)}), choice -> size(choice) > 0), 0)"


def aggregate_catalog_entries(catalog: DataFrame) -> DataFrame:
    """Aggregate the catalog into a single row with an ``entries`` array."""
    return catalog.agg(
        collect_list(struct("crawl_id", "from_ts", "to_ts", "is_latest")).alias(
            "entries"
        )
    )


def _with_catalog(
    df: DataFrame, catalog: DataFrame, name: str, value: Column
) -> DataFrame:
    """Add a column whose ``value`` expression may reference the catalog as ``_entries``."""
    return (
        df.withColumn("_entries", aggregate_catalog_entries(catalog).scalar())
        .withColumn(name, value)
        .drop("_entries")
    )


def crawls_in_period(periods: DataFrame, catalog: DataFrame) -> DataFrame:
    """Explode each row that has a ``from_ts`` or ``to_ts`` into one row per overlapping ``crawl_id``."""
    return _with_catalog(
        periods,
        catalog,
        "crawl_id",
        explode(overlapping_crawl_ids("_entries", "from_ts", "to_ts")),
    )


def with_resolved_crawls(lookups: DataFrame, catalog: DataFrame) -> DataFrame:
    """Replace each crawl lookup's ``crawl_ids`` with the distinct crawls it should query."""
    return _with_catalog(
        lookups,
        catalog,
        "crawl_ids",
        chosen_crawl_ids("_entries", "crawl_ids", "from_ts", "to_ts"),
    )


def select_crawls(
    captures: DataFrame,
    catalog: DataFrame | None = None,
    crawl_ids: Sequence[str] = (),
    since: Instant | None = None,
    until: Instant | None = None,
) -> DataFrame:
    """Filter captures by time range and crawl.

    Uses ``crawl_ids`` if given, falling back to the crawls overlapping the range and then to the latest crawl.
    If the table is partitioned by ``crawl_id``, only the selected partitions are read.
    """
    in_period = captures.filter(captured_in_period(since=since, until=until))
    if crawl_ids:
        return in_period.filter(col("crawl_id").isin(*crawl_ids))
    if catalog is None:
        raise ValueError("A catalog is needed unless the crawls are named")
    if since is None and until is None:
        return in_period.filter(
            col("crawl_id") == catalog.filter("is_latest").select("crawl_id").scalar()
        )
    bounds = {"since": since, "until": until}
    period = {
        name: lit(None).cast("timestamp") if ts is None else timestamp_literal(ts)
        for name, ts in bounds.items()
    }
    selected_ids = (
        aggregate_catalog_entries(catalog)
        .withColumns(period)
        .select(chosen_crawl_ids("entries", "array()", *period))
    )
    return in_period.filter(array_contains(selected_ids.scalar(), col("crawl_id")))


def sorted_crawl_ids(captures: DataFrame) -> Column:
    """Return an index's crawl IDs as a sorted array, with one element per partition regardless of row count."""
    return captures.agg(sort_array(collect_set("crawl_id"))).scalar()
