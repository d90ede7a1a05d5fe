"""Row numbering, limits and pagination over a total order, without shuffling all rows to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from capturelake.operators.relational import ascending, splittable_join
from capturelake.operators.slices import SLICE, Slices
from capturelake.schemas import INDEX_ORDER
from capturelake.session import materialize

# Max offset + limit for merging each partition's top rows in one task; above it, distributed row numbering is used.
MERGE_DEPTH = 10_000


def sort_with_salt(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort like ``orderBy``, but salt duplicate rows so that they can span multiple partitions."""
    return (
        Slices.of(df, order)
        .distribute(df)
        .drop(SLICE)
        .sortWithinPartitions(*ascending(*order))
    )


def with_row_number(
    df: DataFrame, order: Sequence[str], output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number in ``order``, restarting for each group of the non-null ``within`` columns.

    Rows are numbered per slice, then offset by the row count of the preceding slices. The sorted slices are
    materialized to shared storage first, so that counting and numbering see each duplicate row in the same slice.
    """
    id_cols = {SLICE: spark_partition_id(), "_serial": monotonically_increasing_id()}
    sorted_df = materialize(sort_with_salt(df, [*within, *order]).withColumns(id_cols))

    keys = [*within, SLICE]
    sizes = sorted_df.groupBy(*keys).agg(
        count("*").alias("_size"), F.max("_serial").alias("_last_serial")
    )
    last_position = F.sum("_size").over(Window.partitionBy(*within).orderBy(SLICE))
    offsets = sizes.select(*keys, (last_position - col("_last_serial")).alias("_shift"))
    # Without ``within`` there is only one offset per shuffle partition, so broadcasting is safe at any row count.
    joined = (
        splittable_join(sorted_df, offsets, keys)
        if within
        else sorted_df.join(broadcast(offsets), keys)
    )
    return joined.select(*df.columns, expr("_serial + _shift").alias(output_col))


def floor_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """As-of join each row to the ``lookup`` row with the greatest ``key`` <= its own; unmatched rows get nulls.

    Both tables are range-partitioned into the same slices. Only the last lookup row of each slice is carried forward
    to later slices.
    """
    value_cols = [name for name in lookup.columns if name != key]
    combined = df.unionByName(
        lookup.select(key, struct(key, *value_cols).alias("_mark")),
        allowMissingColumns=True,
    )
    sliced = materialize(
        Slices.of(combined, [key, "isnull(_mark)"]).distribute(combined)
    )
    prior_max = F.max("_mark").over(
        Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        sliced.groupBy(SLICE)
        .agg(F.max("_mark").alias("_mark"))
        .select(SLICE, prior_max.alias("_earlier"))
    )
    floor_match = coalesce(
        F.max("_mark").over(Window.partitionBy(SLICE).orderBy(key)), "_earlier"
    )
    joined = (
        sliced.join(broadcast(carryover), SLICE)
        .withColumn("_floor", floor_match)
        .filter("_mark IS NULL")
    )
    return joined.select(*df.columns, *(f"_floor.{name}" for name in value_cols))


def take_ordered(
    df: DataFrame,
    limit: int,
    order: Sequence[str] = INDEX_ORDER,
    skip: int = 0,
    output_col: str = "row_no",
) -> DataFrame:
    """Apply ``ORDER BY order LIMIT limit OFFSET skip`` and number the returned rows from 1 in ``output_col``."""
    if limit < 0 or skip < 0:
        raise ValueError(f"Limit and offset cannot be negative: {limit}, {skip}")
    if skip + limit <= MERGE_DEPTH:
        top_rows = df.orderBy(*ascending(*order)).limit(skip + limit)
        numbered = top_rows.withColumn(
            output_col, row_number().over(Window.orderBy(*ascending(*order)))
        )
    else:
        numbered = with_row_number(df, order, output_col)
    relative_position = col(output_col).cast("bigint") - skip
    return numbered.withColumn(output_col, relative_position).filter(
        col(output_col).between(1, limit)
    )


def result_pages(captures: DataFrame, page_size: int) -> DataFrame:
    """Paginate an index by limit and offset, returning each page's offset, size, and first and last capture."""
    if page_size < 1:
        raise ValueError(f"A result page holds at least one row: {page_size}")
    # The remaining columns of the index order only break ties on these two.
    sort_cols = ["urlkey", "captured_at"]
    numbered = with_row_number(captures.select(*sort_cols), sort_cols, "position")
    total_rows = captures.agg(count("*")).scalar()

    index_in_page = (col("position") - 1) % page_size
    boundary_rows = numbered.filter(
        index_in_page.isin(0, page_size - 1) | (col("position") == total_rows)
    )
    pages = boundary_rows.groupBy(
        (col("position") - 1 - index_in_page).alias("skip_rows")
    ).agg(
        F.min(struct("position", *sort_cols)).alias("first"),
        F.max(struct("position", *sort_cols)).alias("last"),
    )
    return pages.selectExpr(
        "skip_rows",
        "last.position - skip_rows AS captures",
        "first.urlkey AS first_urlkey",
        "first.captured_at AS first_at",
        "last.urlkey AS last_urlkey",
        "last.captured_at AS last_at",
    )
