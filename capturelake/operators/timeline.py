"""Skew-tolerant window functions over each page's capture history.

A plain window processes all rows of a page in one task. Here the few hot pages that would overload a shuffle partition
are split by day. Each day is aggregated to one row, these aggregates supply the values from earlier or later days, and
the window runs per day. All other pages use the plain window. Input values are column names or SQL expressions.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from capturelake.functions.expression import quote_all
from capturelake.functions.times import epoch_day
from capturelake.operators.relational import partitioning_sample

# Minimum sampled rows for a page to be hot: a third of a shuffle partition, or a third of 1/2,000 of the table.
_HOT_SAMPLE_ROWS = 33


@dataclass(frozen=True)
class _Nearest:
    """The nearest non-null ``value`` before or after the current row."""

    value: str
    ahead: bool

    def over(
        self, column: str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        offset_expr = expr(f"{'lead' if self.ahead else 'lag'}({column}) IGNORE NULLS")
        return offset_expr.over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        )

    def summary(self, column: str, order_cols: Sequence[str]) -> Column:
        return (min_by if self.ahead else max_by)(
            column, when(isnotnull(column), struct(*order_cols))
        )

    def combine(self, same_day: Column, other_days: Column) -> Column:
        return coalesce(same_day, other_days)


@dataclass(frozen=True)
class _Running:
    """A running aggregate of ``value`` over all rows before or after the current row."""

    value: str
    ahead: bool
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]

    def over(
        self, column: str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        # Reverse the sort order to aggregate following rows: Spark takes quadratic time for a shrinking frame.
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(desc if self.ahead else asc, order_cols)
        )
        return self.aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def summary(self, column: str, order_cols: Sequence[str]) -> Column:
        return self.aggregate(column)


# ``over`` evaluates a lookup on a window, ``summary`` aggregates a day for other days, and ``combine`` merges the two.
WindowLookup = _Nearest | _Running


def previous(value: str) -> WindowLookup:
    """Return a lookup for the last non-null value before the current row."""
    return _Nearest(value, ahead=False)


def following(value: str) -> WindowLookup:
    """Return a lookup for the first non-null value after the current row."""
    return _Nearest(value, ahead=True)


def min_after(value: str) -> WindowLookup:
    """Return a lookup for the minimum over the following rows (null if there are none)."""
    return _Running(value, True, F.min, least)


def sum_before(value: str) -> WindowLookup:
    """Return a lookup for the sum over the preceding rows (0 if there are none)."""
    return _Running(
        value,
        False,
        F.sum,
        lambda same_day, other_days: zeroifnull(same_day) + zeroifnull(other_days),
    )


@dataclass(frozen=True)
class Timelines:
    """Windows partitioned by ``urlkey`` and ordered by ``captured_at``. ``hot_pages`` never affects the results."""

    hot_pages: Sequence[str | None]

    @classmethod
    def of(cls, captures: DataFrame) -> "Timelines":
        """Detect hot pages from a sample of bounded size."""
        sample_counts = Counter(
            partitioning_sample(captures.select("urlkey")).toArrow()[0].to_pylist()
        )
        return cls(
            [page for page, count in sample_counts.items() if count >= _HOT_SAMPLE_ROWS]
        )

    def look(
        self,
        df: DataFrame,
        apart: Sequence[str] = (),
        then_by: Sequence[str] = (),
        **lookups: WindowLookup,
    ) -> DataFrame:
        """Add one column per window lookup. Results are undefined for rows with a null key or timestamp.

        ``apart`` lists additional partition columns, and ``then_by`` breaks ties between rows with the same
        timestamp. The result keeps ``_hash`` and ``_day`` so that subsequent calls avoid another shuffle.
        """
        order_cols = ["captured_at", *then_by]
        timeline_cols = ["_hash", "urlkey", *apart]
        partition_cols = [*timeline_cols, "_day"]
        if "_day" not in df.columns:
            day = when(self._is_hot(), epoch_day("captured_at")).otherwise(0)
            df = df.withColumns({"_hash": xxhash64("urlkey", *apart), "_day": day})
        df = df.withColumns(
            {f"_own_{name}": expr(lookup.value) for name, lookup in lookups.items()}
        )

        results = {
            name: lookup.combine(
                lookup.over(f"_own_{name}", partition_cols, order_cols),
                col(f"_far_{name}"),
            )
            for name, lookup in lookups.items()
        }
        temp_cols = [
            f"_{prefix}_{name}" for prefix in ("own", "far") for name in lookups
        ]
        if not self.hot_pages:
            return (
                df.withColumns({f"_far_{name}": lit(None) for name in lookups})
                .withColumns(results)
                .drop(*temp_cols)
            )

        agg_exprs = [
            lookup.summary(f"_own_{name}", order_cols).alias(name)
            for name, lookup in lookups.items()
        ]
        daily_aggregates = (
            df.filter(self._is_hot()).groupBy(*partition_cols).agg(*agg_exprs)
        )
        other_days = daily_aggregates.select(
            *partition_cols,
            *(
                lookup.over(name, timeline_cols, ["_day"]).alias(f"_far_{name}")
                for name, lookup in lookups.items()
            ),
        )
        return (
            df.join(other_days, partition_cols, "left")
            .withColumns(results)
            .drop(*temp_cols)
        )

    def _is_hot(self) -> Column:
        is_hot_key = expr(
            f"urlkey IN ({quote_all(page for page in self.hot_pages if page is not None) or 'NULL'})"
        )
        return is_hot_key | isnull("urlkey") if None in self.hot_pages else is_hot_key
