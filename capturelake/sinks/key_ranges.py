"""Sorted, range-partitioned tables in which an upsert rewrites only the affected key ranges.

Each range is a directory of sorted Parquet files, and a *manifest* records its lower bound. New rows are assigned to
ranges by a sort-based floor join against those bounds, so neither the manifest nor the rows are broadcast. A range
that has doubled in size is split evenly on its next write. The first split keeps the range's name and therefore
supersedes it, like any overwritten partition.

Each write stores its manifest in its version directory, so both are committed together. Readers can ignore the
manifest and treat this as an ordinary table.
"""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, row_number, struct

from capturelake.functions.expression import quote_all
from capturelake.operators.ordering import floor_join
from capturelake.operators.relational import anti_join_keys
from capturelake.operators.slices import SLICE, slices_by_size
from capturelake.session import materialize
from capturelake.sinks.tables import SUCCESS_MARKER_OPTIONS, Table

RANGE_COLUMN = "key_range"

# The range for keys that sort before the lower bounds of all other ranges.
_FIRST_RANGE = "first"
_SORT_KEY_COLUMN = "_row_point"
_MANIFEST_FOLDER = "_manifest/ranges"
_MANIFEST_SCHEMA = f"{RANGE_COLUMN} string, written_in string, first_point string, last_point string, rows bigint"


@dataclass(frozen=True, kw_only=True)
class RangePartitionedTable(Table):
    """A table range-partitioned by ``point``, a SQL expression for each row's unique, non-null string sort key.

    The schema ends with the string column ``key_range``. A range has at least ``range_rows`` rows, unless it is the
    only one, and at most twice as many. Tasks sort and write contiguous slices of about ``file_rows`` rows, so a large
    range consists of several non-overlapping files.
    """

    point: str
    range_rows: int = 2_000_000
    file_rows: int = 250_000
    partition: str = RANGE_COLUMN

    def __post_init__(self) -> None:
        if self.range_rows < 1:
            raise ValueError(f"A range holds at least one row: {self.range_rows}")
        if self.file_rows < 1:
            raise ValueError(f"A file holds at least one row: {self.file_rows}")

    def build(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, whose sort keys must be unique."""
        self.replace(
            self._split(
                materialize(
                    self._with_point(df).withColumn(RANGE_COLUMN, lit(_FIRST_RANGE))
                )
            )
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df`` by sort key. Its sort keys must be unique."""
        updates_df = materialize(self._routed(df))
        if updates_df.isEmpty():
            return
        unchanged_df = anti_join_keys(
            self._with_point(self._ranges_of(updates_df)),
            updates_df,
            [_SORT_KEY_COLUMN],
        )
        self.replace_partitions(self._split(unchanged_df.unionByName(updates_df)))

    def around(self, df: DataFrame) -> DataFrame:
        """Read the ranges that the keys of ``df`` fall into. All other partitions are pruned."""
        return self._ranges_of(self._routed(df))

    def manifest(self) -> DataFrame:
        """Return each range's latest version (``written_in``), min and max sort key, and row count (``rows``)."""
        manifest_dirs = (
            f"{self.location}/{version}/{_MANIFEST_FOLDER}"
            for version in self._required_versions()
        )
        entries_df = self.spark.read.schema(_MANIFEST_SCHEMA).parquet(*manifest_dirs)
        latest_entry = F.max(struct(*entries_df.drop(RANGE_COLUMN).columns)).alias(
            "entry"
        )
        return (
            entries_df.groupBy(RANGE_COLUMN)
            .agg(latest_entry)
            .select(RANGE_COLUMN, "entry.*")
        )

    def _with_point(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_SORT_KEY_COLUMN, expr(self.point))

    def _routed(self, df: DataFrame) -> DataFrame:
        lower_bounds_df = self.manifest().select(
            RANGE_COLUMN, col("first_point").alias(_SORT_KEY_COLUMN)
        )
        return floor_join(
            materialize(self._with_point(df)), lower_bounds_df, _SORT_KEY_COLUMN
        ).fillna(_FIRST_RANGE, RANGE_COLUMN)

    def _ranges_of(self, routed_df: DataFrame) -> DataFrame:
        # Safe to collect: the driver already holds the table's file listing, which is larger than this list.
        range_names = quote_all(
            name for (name,) in routed_df.select(RANGE_COLUMN).distinct().collect()
        )
        return self.read().filter(
            f"{RANGE_COLUMN} IN ({range_names})" if range_names else "false"
        )

    def _split(self, df: DataFrame) -> DataFrame:
        """Split complete, materialized ranges evenly with a single shuffle, even if one range contains all rows.

        Row counts per range and slice are computed first, so each slice can derive a row's ``_position`` in its range.
        The counts, at most one per file, are broadcast. ``_at_edge`` flags the slices in which a split starts or ends.
        """

        def split_index_sql(position: str) -> str:
            return f"(CAST({position} AS decimal(19)) * greatest(_rows DIV {self.range_rows}, 1)) DIV _rows"

        slice_id, num_slices = slices_by_size(df, _SORT_KEY_COLUMN, self.file_rows)
        sliced_df = df.withColumn(SLICE, slice_id)
        counts_df = (
            sliced_df.groupBy(SLICE, RANGE_COLUMN)
            .agg(count("*").alias("_size"))
            .selectExpr(
                "*",
                f"sum(_size) OVER (PARTITION BY {RANGE_COLUMN} ORDER BY {SLICE}) - _size AS _before",
                f"sum(_size) OVER (PARTITION BY {RANGE_COLUMN}) AS _rows",
            )
        )
        is_boundary = expr(
            f"_before = 0 OR {split_index_sql('_before - 1')} != {split_index_sql('_before + _size')}"
        )
        counts_df = materialize(
            counts_df.withColumn("_at_edge", is_boundary).drop("_size")
        )

        partitioned_df = sliced_df.join(
            broadcast(counts_df), [SLICE, RANGE_COLUMN]
        ).repartitionById(num_slices, SLICE)
        slice_row_number = row_number().over(
            Window.partitionBy(SLICE, RANGE_COLUMN, "_at_edge").orderBy(
                _SORT_KEY_COLUMN
            )
        )
        numbered_df = partitioned_df.withColumn(
            "_position", col("_before") + slice_row_number - 1
        )
        new_name_sql = f"'r' || left(sha2(concat_ws(' ', '{uuid4().hex}', {RANGE_COLUMN}, {split_index_sql('_position')}), 256), 24)"
        split_df = numbered_df.withColumn(
            RANGE_COLUMN,
            expr(
                f"if({split_index_sql('_position')} = 0, {RANGE_COLUMN}, {new_name_sql})"
            ),
        )
        return split_df.select(*df.columns, "_position", "_at_edge")

    def _store(self, df: DataFrame, version_dir: str, tag: str) -> None:
        # Spark pushes this filter below the shuffle, so the manifest only processes the sort keys of boundary slices.
        df.filter("_at_edge").groupBy(
            RANGE_COLUMN, lit(version_dir.rpartition("/")[2]).alias("written_in")
        ).agg(
            F.min(_SORT_KEY_COLUMN).alias("first_point"),
            F.max(_SORT_KEY_COLUMN).alias("last_point"),
            expr("max(_position) - min(_position) + 1 AS rows"),
        ).write.parquet(
            f"{version_dir}/{_MANIFEST_FOLDER}"
        )
        sorted_df = (
            df.drop("_position", "_at_edge")
            .sortWithinPartitions(RANGE_COLUMN, _SORT_KEY_COLUMN)
            .drop(_SORT_KEY_COLUMN)
        )
        sorted_df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            version_dir, mode="append", partitionBy=RANGE_COLUMN
        )
