"""WARC files stored as a block table, bucketed by filename and block so that joins shuffle ranges, not file contents.

A block contains, in full, every valid gzip member that starts in its byte range. Only a range's first member is read,
so a single block serves any range, and a map lookup replaces revalidating the bytes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, when

from capturelake.functions.compression import TOO_LARGE, inflate_member
from capturelake.operators.relational import splittable_join, with_column_once
from capturelake.session import at_most
from capturelake.sinks.buckets import BucketedTable

NO_DATA, BAD_GZIP = "no_data", "bad_gzip"

BLOCK_BYTES = 256 * 1024
# Chunk size for sending whole files to Python workers.
PIECE_BYTES = 1024 * 1024
BLOCK_KEY_COLUMNS = ("filename", "block")
# Every file has a block 0, which records the file size; any other block is stored only if a member starts in it.
BLOCK_SCHEMA = (
    "filename string, block bigint, file_size bigint, members map<bigint, binary>"
)


def get_block_number(byte_offset: str) -> Column:
    """Return the number of the block that contains a byte offset."""
    return expr(f"bigint({byte_offset}) DIV {BLOCK_BYTES}")


@dataclass(frozen=True)
class WarcBlockStore:
    """The block table at ``location``. Reads scan only the buckets that contain the required blocks."""

    spark: SparkSession
    location: str

    @property
    def table(self) -> BucketedTable:
        return BucketedTable(
            self.spark, self.location, BLOCK_SCHEMA, keys=BLOCK_KEY_COLUMNS
        )

    def add(self, blocks: DataFrame, buckets: int = 0) -> None:
        """Insert blocks not yet stored. Workers that split the files receive about one chunk per Arrow batch."""
        with at_most(
            self.spark, "spark.sql.execution.arrow.maxBytesPerBatch", PIECE_BYTES
        ):
            self.table.add(blocks, buckets)

    def read(self, ranges: DataFrame, inflate: bool = True) -> DataFrame:
        matched = self.attach_to(ranges).filter("_is_stored")
        error = expr(f"if(member_length > length, '{BAD_GZIP}', error)")
        data = when(error.isNull(), col("data"))
        if inflate:
            # A later filter on the error would otherwise decompress every member again, in a second Python worker.
            matched = with_column_once(matched, "data", inflate_member(data)["content"])
            data = col("data")
            error = coalesce(error, when(data.isNull(), TOO_LARGE))
        return matched.select(
            "filename",
            "byte_offset",
            "member_length",
            data.alias("data"),
            error.alias("error"),
        )

    def attach_to(self, df: DataFrame) -> DataFrame:
        """Add ``_is_stored`` for each row's file, and the ``member_length`` and ``data`` at its offset or an ``error``."""
        first_blocks = (
            df.select("filename").distinct().withColumn("block", get_block_number("0"))
        )
        file_sizes = self.table.attach_to(first_blocks).selectExpr(
            "filename", "file_size AS _size"
        )
        keyed_ranges = splittable_join(df, file_sizes, ["filename"], "left").withColumn(
            "block", get_block_number("byte_offset")
        )
        # Extract the member immediately so that rows do not carry their whole block through to decompression.
        return with_column_once(
            self.table.attach_to(keyed_ranges), "data", expr("members[byte_offset]")
        ).selectExpr(
            *df.columns,
            "_size IS NOT NULL AS _is_stored",
            "data",
            "bigint(length(data)) AS member_length",
            f"CASE WHEN byte_offset >= _size THEN '{NO_DATA}' WHEN data IS NULL THEN '{BAD_GZIP}' END AS error",
        )
