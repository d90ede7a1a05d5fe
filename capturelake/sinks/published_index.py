"""A history index stored as sorted, compressed CDX files with a block directory.

A *block* is one gzip member of complete lines, so standard tools can read a file and a lookup can fetch a single block
by byte range. Files are non-overlapping and immutable: an update writes replacements for the files whose lines change,
then a new version of the ``directory`` table. That final write commits the update atomically.

Most captures round-trip through their CDX line and are indexed under the key derived from their URL. Those that lose
whitespace or fractional seconds in serialization, or are indexed under a different key, are also stored in
``exceptions``. This lets an update locate every affected capture without scanning other files.
"""

import gzip
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, bit_or, coalesce, explode, expr, lit

from capturelake import storage
from capturelake.functions.cdx_lines import (
    as_field,
    cdx_line,
    head_of,
    parse_cdx_line,
    line_head,
)
from capturelake.functions.times import parse_time_digits, time_digits
from capturelake.functions.urls import url_key
from capturelake.operators.merging import merge_history
from capturelake.operators.ordering import floor_join
from capturelake.operators.relational import (
    maybe_matching,
    splittable_join,
    with_column_once,
)
from capturelake.schemas import (
    HISTORY_COLUMNS,
    HISTORY_INDEX_SCHEMA,
    SNAPSHOT_KEY_COLUMNS,
)
from capturelake.session import materialize, get_shuffle_partitions
from capturelake.sinks.tables import Table
from capturelake.sources.index_blocks import make_block_reader

# least_time and greatest_time are the block's min and max timestamps, as 14-digit strings.
_BLOCK_DIRECTORY_SCHEMA = (
    "filename string, block_offset bigint, block_length bigint, lines int, first_key string, last_key string, "
    "first_line string, last_line string, least_time string, greatest_time string"
)
_EXCEPTIONS_SCHEMA = f"{HISTORY_INDEX_SCHEMA}, line string, head string"


@dataclass(frozen=True)
class PublishedIndex:
    """A CDX index at ``location``. New files contain about ``file_lines`` lines, in blocks of ``block_lines``."""

    spark: SparkSession
    location: str
    block_lines: int = 3_000
    file_lines: int = 3_000_000

    def __post_init__(self) -> None:
        if min(self.block_lines, self.file_lines) < 1:
            raise ValueError("A block and a file hold at least one line")

    def directory(self) -> DataFrame:
        """Return one row per block with its file, byte range, line count, and key, line and timestamp bounds."""
        return self._table.read()

    def root(self) -> str:
        """Return the root URI that executors use to access the index files."""
        return storage.get_executor_uri(self.spark, self.location)

    def lines(self, blocks_df: DataFrame) -> DataFrame:
        """Read the given blocks and return one row per ``line``, along with the columns of ``blocks_df``."""
        root_uri = self.root()

        def read_partition(entries: Iterator[dict]) -> Iterator[tuple]:
            read_block = make_block_reader(root_uri)
            return (
                (line, *entry.values())
                for entry in entries
                for line in read_block(entry)
            )

        # Each small row triggers a large read, so fix the partition count to stop Spark from coalescing by size.
        partitioned_df = blocks_df.repartition(
            get_shuffle_partitions(self.spark), "filename", "block_offset"
        )
        return storage.flat_map_rows(
            partitioned_df, read_partition, f"line string, {blocks_df.schema.toDDL()}"
        )

    def replace(self, captures: DataFrame) -> None:
        """Overwrite the index with ``captures``, which must have URL keys and be unique on URL and timestamp."""
        lines_df = materialize(_add_cdx_lines(captures))
        self._commit(
            self._written(lines_df.withColumn("filename", lit(""))),
            _find_exception_captures(lines_df),
        )

    def update(self, updates_df: DataFrame) -> None:
        """Upsert parsed index lines using :func:`merge_history`, reading only the files that could contain them."""
        directory_df = self.directory()
        updates_df = materialize(updates_df)
        exceptions_df = self.spark.read.schema(_EXCEPTIONS_SCHEMA).parquet(
            f"{self.location}/exceptions/{self._table.last_tag()}"
        )
        prefix_files_df = materialize(
            self._with_files(_get_affected_line_prefixes(updates_df, exceptions_df))
        )
        blocks_df = directory_df.join(
            prefix_files_df.select("filename").distinct(), "filename", "left_semi"
        )
        existing_lines_df = self.lines(
            blocks_df.select("filename", "block_offset", "block_length")
        ).select("line", "filename")
        existing_lines_df = materialize(existing_lines_df).withColumn(
            "head", head_of("line")
        )

        before_df = materialize(
            maybe_matching(existing_lines_df, prefix_files_df, ["head"]).join(
                prefix_files_df, "head", "left_semi"
            )
        )
        parsed_df = before_df.join(exceptions_df, "line", "left_anti").selectExpr(
            *parse_cdx_line("line")
        )
        existing_captures_df = parsed_df.union(
            exceptions_df.join(prefix_files_df, "head", "left_semi").select(
                *HISTORY_COLUMNS
            )
        )
        merged_df = merge_history(
            existing_captures_df.withColumn("loaded_at", lit(None).cast("timestamp")),
            updates_df,
        )
        after_df = materialize(_add_cdx_lines(merged_df).join(prefix_files_df, "head"))

        tagged_df = before_df.selectExpr("filename", "line", "1 AS side").union(
            after_df.selectExpr("filename", "line", "2")
        )
        diff_df = (
            tagged_df.groupBy("filename", "line")
            .agg(bit_or("side").alias("sides"))
            .filter("sides != 3")
        )
        changed_files_df = materialize(diff_df.select("filename").distinct())
        output_lines_df = existing_lines_df.join(
            prefix_files_df, "head", "left_anti"
        ).unionByName(after_df.select(existing_lines_df.columns))
        new_blocks_df = self._written(
            splittable_join(
                output_lines_df, changed_files_df, ["filename"], "left_semi"
            )
        )
        self._commit(
            directory_df.join(changed_files_df, "filename", "left_anti").unionByName(
                new_blocks_df
            ),
            exceptions_df.join(prefix_files_df, "head", "left_anti").unionByName(
                _find_exception_captures(after_df.drop("filename"))
            ),
        )

    @property
    def _table(self) -> Table:
        return Table(self.spark, f"{self.location}/directory", _BLOCK_DIRECTORY_SCHEMA)

    def _commit(self, directory_df: DataFrame, exceptions_df: DataFrame) -> None:
        tag = uuid.uuid4().hex
        exceptions_df.write.parquet(f"{self.location}/exceptions/{tag}")
        self._table.replace(directory_df, tag)

    def _with_files(self, prefixes_df: DataFrame) -> DataFrame:
        """Add each line prefix's ``filename``: the last file starting at or before it, or else the first file."""
        lower_bounds_df = (
            self.directory()
            .filter("block_offset = 0")
            .select(head_of("first_line").alias("head"), "filename")
        )
        first_filename = lower_bounds_df.agg(
            expr("coalesce(min_by(filename, head), '')")
        ).scalar()
        return floor_join(prefixes_df, lower_bounds_df, "head").withColumn(
            "filename", coalesce("filename", first_filename)
        )

    def _written(self, lines_df: DataFrame) -> DataFrame:
        """Lazily write the lines to new files and return their block directory. Source files are never merged."""
        root_uri = self.root()
        block_lines = self.block_lines
        file_lines = self.file_lines

        def write_partition(rows: Iterator[dict]) -> Iterator[tuple]:
            file_system, base_path = FileSystem.from_uri(root_uri)
            file_system.create_dir(f"{base_path}/files")
            for _, numbered_lines in groupby(
                _assign_file_numbers(rows, file_lines), lambda pair: pair[0]
            ):
                filename = f"files/{uuid.uuid4().hex}.cdx.gz"
                lines = (line for _, line in numbered_lines)
                with file_system.open_output_stream(
                    f"{base_path}/{filename}", compression=None
                ) as stream:
                    while block := list(islice(lines, block_lines)):
                        member = gzip.compress(
                            "\n".join([*block, ""]).encode(), compresslevel=6, mtime=0
                        )
                        yield filename, stream.tell(), stream.write(
                            member
                        ), *_compute_block_stats(block)

        partitioned_df = lines_df.select("line", "filename").repartitionByRange(
            head_of("line")
        )
        return storage.flat_map_rows(
            partitioned_df.sortWithinPartitions("line"),
            write_partition,
            _BLOCK_DIRECTORY_SCHEMA,
        )


def _assign_file_numbers(
    rows: Iterator[dict], file_lines: int
) -> Iterator[tuple[int, str]]:
    """Deduplicate sorted lines and yield ``(file_number, line)``. Lines with the same prefix stay in one file."""
    file_number = 0
    line_count = 0
    previous_row = {"line": "", "filename": None}
    for row in rows:
        is_full = (
            line_count >= file_lines
            and row["line"].split(" ")[:3] != previous_row["line"].split(" ")[:3]
        )
        if is_full or row["filename"] != previous_row["filename"]:
            file_number, line_count = file_number + 1, 0
        if row["line"] != previous_row["line"]:
            line_count += 1
            yield file_number, row["line"]
        previous_row = row


def _compute_block_stats(block: list[str]) -> tuple:
    bounds = (block[0], block[-1])
    timestamps = [line.split(" ", 2)[1] for line in block]
    return (
        len(block),
        *(line.partition(" ")[0] for line in bounds),
        *bounds,
        min(timestamps),
        max(timestamps),
    )


def _add_cdx_lines(captures: DataFrame) -> DataFrame:
    return with_column_once(
        captures.select(*HISTORY_COLUMNS), "line", cdx_line()
    ).withColumn("head", head_of("line"))


def _find_exception_captures(lines_df: DataFrame) -> DataFrame:
    """Return captures that fail to round-trip or have a non-canonical URL key, plus any that share their CDX line."""
    is_canonical = f"""urlkey <=> {url_key.sql("url")} AND url = make_valid_utf8({as_field.sql("url")})
                      AND captured_at <=> {parse_time_digits.sql(time_digits.sql("captured_at"))}"""
    exception_lines_df = materialize(
        lines_df.filter(f"NOT ({is_canonical})").select("line")
    )
    return maybe_matching(lines_df, exception_lines_df, ["line"]).join(
        exception_lines_df, "line", "left_semi"
    )


def _get_affected_line_prefixes(
    updates_df: DataFrame, exceptions_df: DataFrame
) -> DataFrame:
    """Return the updates' target line prefixes and possible current ones, from canonical URL keys or exceptions."""
    keyed_df = updates_df.select(
        *SNAPSHOT_KEY_COLUMNS, explode(array("urlkey", url_key("url"))).alias("urlkey")
    )
    exception_prefixes_df = exceptions_df.join(
        updates_df, list(SNAPSHOT_KEY_COLUMNS), "left_semi"
    ).select("head")
    return exception_prefixes_df.union(
        keyed_df.filter("urlkey IS NOT NULL").select(line_head())
    ).distinct()
