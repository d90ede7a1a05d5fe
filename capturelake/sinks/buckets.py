"""Bucketed tables for joining large values without shuffling them.

Rows are bucketed by key using the same hash as Spark's shuffle, so a join shuffles only the other side. Each bucket is
a partition directory, which lets reads prune unneeded buckets. Writes are versioned as in
:mod:`capturelake.sinks.tables`, so an interrupted write is never visible to readers.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from capturelake import storage
from capturelake.functions.expression import quote
from capturelake.operators.relational import join_large_deduplicated, maybe_matching
from capturelake.session import configured, get_shuffle_partitions
from capturelake.sinks.tables import SUCCESS_MARKER_OPTIONS, Table

BUCKET_COLUMN = "bucket"

_TAG_PREFIX = "buckets"
# A bucket is skewed if its join input exceeds both this row count and this multiple of the mean rows per bucket.
_CROWD_ROWS, _CROWD_FACTOR = 20_000, 4


def is_bucketed(spark: SparkSession, location: str) -> bool:
    """Return whether a :class:`BucketedTable` was written at ``location``."""
    return bool(
        storage.list_child_names(spark, location, f"version=*-{_TAG_PREFIX}[0-9]*")
    )


@dataclass(frozen=True)
class BucketedTable(Table):
    """A table that is bucketed by and unique on ``keys``. Its ``schema`` must be a DDL string."""

    keys: tuple[str, ...] = ()

    def add(self, df: DataFrame, buckets: int = 0) -> None:
        """Insert one row for each key not yet in the table. Rows are shuffled once, after map-side deduplication.

        The first write fixes the number of ``buckets``, which defaults to the number of shuffle partitions.
        """
        buckets = (
            self.buckets()
            if self.exists()
            else buckets or get_shuffle_partitions(self.spark)
        )
        deduplicated_df = df.dropDuplicates(list(self.keys))
        if self.exists():
            deduplicated_df = deduplicated_df.join(
                self.in_buckets().select(*self.keys), list(self.keys), "left_anti"
            )
        with configured(self.spark, "spark.sql.shuffle.partitions", str(buckets)):
            self.append(
                deduplicated_df, f"{_TAG_PREFIX}{buckets}-{uuid.uuid4().hex[:8]}"
            )

    def buckets(self) -> int:
        return _parse_bucket_count(self.last_tag())

    def bucket_of_keys(self) -> str:
        """Return the SQL expression that computes a row's bucket ID from its key."""
        return self._bucket_among(self.buckets())

    def in_buckets(self) -> DataFrame:
        """Read all rows with bucketing metadata and ``BUCKET_COLUMN``. Filtering on that column prunes partitions."""
        with self._catalogued() as table_name:
            self.spark.sql(
                f"""CREATE TABLE {table_name} ({self.schema}, version string, {BUCKET_COLUMN} int) USING parquet
                    PARTITIONED BY (version, {BUCKET_COLUMN})
                    CLUSTERED BY ({", ".join(self.keys)}) INTO {self.buckets()} BUCKETS
                    LOCATION {quote(storage.qualify_location(self.spark, self.location))}"""
            )
            live_version_ids = [
                version.removeprefix("version=") for version in self.live_versions()
            ]
            return (
                self.spark.table(table_name)
                .filter(col("version").isin(live_version_ids))
                .drop("version")
            )

    def attach_to(self, df: DataFrame) -> DataFrame:
        """Left-join ``df`` with the table, reading only the buckets that its keys hash to.

        A hot key would send all its rows to one task, so the few skewed buckets are joined separately: only the
        required values are shuffled out of them, across as many tasks as the input rows need.
        """
        bucket_expr = expr(self.bucket_of_keys())
        join_keys = list(self.keys)
        bucket_sizes = dict(df.groupBy(bucket_expr).count().collect())
        skew_threshold = max(
            _CROWD_ROWS, _CROWD_FACTOR * sum(bucket_sizes.values()) / self.buckets()
        )
        regular_ids, skewed_ids = (
            [
                bucket_id
                for bucket_id, size in bucket_sizes.items()
                if (size > skew_threshold) == is_skewed
            ]
            for is_skewed in (False, True)
        )

        table_df = self.in_buckets()
        # Repartition explicitly: if the input were partitioned differently by key, Spark would shuffle the table.
        regular_df = df.filter(~bucket_expr.isin(skewed_ids)).repartition(
            self.buckets(), *join_keys
        )
        joined_df = regular_df.join(
            _filter_buckets(table_df, regular_ids).hint("merge"), join_keys, "left"
        )
        if not skewed_ids:
            return joined_df
        skewed_df = df.filter(bucket_expr.isin(skewed_ids))
        return joined_df.unionByName(
            join_large_deduplicated(
                skewed_df,
                maybe_matching(
                    _filter_buckets(table_df, skewed_ids), skewed_df, join_keys
                ),
                join_keys,
            )
        )

    def _store(self, df: DataFrame, version_dir: str, tag: str) -> None:
        buckets = _parse_bucket_count(tag)
        bucketed_df = df.repartition(buckets, *self.keys).withColumn(
            BUCKET_COLUMN, expr(self._bucket_among(buckets))
        )
        writer = (
            bucketed_df.write.options(**SUCCESS_MARKER_OPTIONS)
            .partitionBy(BUCKET_COLUMN)
            .bucketBy(buckets, *self.keys)
        )
        with self._catalogued() as table_name:
            writer.sortBy(*self.keys).saveAsTable(
                table_name,
                "parquet",
                path=storage.qualify_location(self.spark, version_dir),
            )

    def _bucket_among(self, buckets: int) -> str:
        return f"pmod(hash({', '.join(self.keys)}), {buckets})"

    @contextmanager
    def _catalogued(self) -> Iterator[str]:
        """Yield a temporary external table name, as bucketing requires the catalog. Its files remain after the drop."""
        table_name = f"capturelake_{uuid.uuid4().hex}"
        with configured(
            self.spark, "spark.sql.hive.manageFilesourcePartitions", "false"
        ):
            try:
                yield table_name
            finally:
                self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _parse_bucket_count(tag: str) -> int:
    return int(tag.removeprefix(_TAG_PREFIX).partition("-")[0])


def _filter_buckets(table_df: DataFrame, bucket_ids: list[int]) -> DataFrame:
    return table_df.filter(
        f"{BUCKET_COLUMN} IN ({', '.join(map(str, bucket_ids)) or 'NULL'})"
    ).drop(BUCKET_COLUMN)
