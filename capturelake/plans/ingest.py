"""Jobs that build and maintain stored indexes: ingestion from raw lines or WARC files, merges and compaction."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, lit, when

from capturelake import storage
from capturelake.operators.crawls import sorted_crawl_ids
from capturelake.operators.merging import (
    history_point,
    has_history_key,
    merge_crawls,
    merge_history,
)
from capturelake.operators.ordering import sort_with_salt
from capturelake.operators.relational import maybe_matching
from capturelake.operators.selection import has_time, with_calendar, with_urlkey
from capturelake.operators.warc_files import (
    describe_ranges,
    index_responses,
    unreadable_ranges,
)
from capturelake.schemas import (
    CDX_FIELDS,
    CRAWL_COLUMNS,
    HISTORY_COLUMNS,
    INDEX_ORDER,
    SNAPSHOT_KEY_COLUMNS,
    TABLE_SCHEMAS,
)
from capturelake.session import at_most, materialize
from capturelake.sinks.key_ranges import RANGE_COLUMN, RangePartitionedTable
from capturelake.sinks.published_index import PublishedIndex
from capturelake.sinks.tables import Table, overwrite_table
from capturelake.sources.catalog import read_catalog
from capturelake.sources.datasets import (
    open_crawl_index_table,
    read_table,
    repartition_small_input,
)
from capturelake.sources.index_lines import (
    parse_crawl_lines,
    parse_history_lines,
    read_crawl_files,
    read_history_files,
    skipped,
    filter_valid_lines,
)
from capturelake.sources.stores import open_stored_warcs

_MERGE_SPLIT_BYTES = 32 * 1024 * 1024


def _use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the input split size: each merge task sorts its whole split, and an index expands about 10x in memory."""
    return at_most(spark, "spark.sql.files.maxPartitionBytes", _MERGE_SPLIT_BYTES)


def _load_history_lines(
    spark: SparkSession, lines: str, text_files: bool, fields: Sequence[str]
) -> DataFrame:
    raw_df = (
        read_history_files(spark, lines, fields)
        if text_files
        else read_table(spark, lines, "history_lines")
    )
    return parse_history_lines(repartition_small_input(raw_df, "line_id"))


def _load_crawl_lines(spark: SparkSession, lines: str, text_files: bool) -> DataFrame:
    raw_df = (
        read_crawl_files(spark, lines)
        if text_files
        else read_table(spark, lines, "crawl_lines")
    )
    return parse_crawl_lines(repartition_small_input(raw_df, "line_id"))


def to_crawl_layout(captures_df: DataFrame) -> DataFrame:
    """Add ``urlkey`` and sort each partition by crawl and key, so URL pattern queries can skip most of a file."""
    return with_urlkey(captures_df).sortWithinPartitions("crawl_id", "urlkey")


def ingest_history(
    spark: SparkSession,
    lines: str,
    output: str,
    text_files: bool = False,
    fields: Sequence[str] = tuple(CDX_FIELDS),
) -> DataFrame:
    """Ingest raw history lines into the ``captures`` table, writing invalid lines to ``skipped``.

    ``lines`` is a table or, if ``text_files`` is set, a directory of CDX files with the columns given by ``fields``.
    """
    parsed_df = _load_history_lines(spark, lines, text_files, fields)
    overwrite_table(skipped(parsed_df), f"{output}/skipped")
    captures_df = with_calendar(filter_valid_lines(parsed_df)).selectExpr(
        "line_id", *HISTORY_COLUMNS, "year", "month", "received_at AS loaded_at"
    )
    return overwrite_table(
        captures_df.sortWithinPartitions("urlkey", "captured_at"), f"{output}/captures"
    )


def ingest_crawls(
    spark: SparkSession, lines: str, output: str, text_files: bool = False
) -> DataFrame:
    """Ingest raw crawl lines into the ``captures`` table, partitioned by crawl, writing invalid lines to ``skipped``.

    ``lines`` is a table or, if ``text_files`` is set, a directory with one subdirectory of JSON index files per crawl.
    """
    parsed_df = _load_crawl_lines(spark, lines, text_files)
    overwrite_table(skipped(parsed_df), f"{output}/skipped")
    captures_df = filter_valid_lines(parsed_df).select("line_id", *CRAWL_COLUMNS)
    return overwrite_table(
        to_crawl_layout(captures_df), f"{output}/captures", partition="crawl_id"
    )


def index_warc_files(
    spark: SparkSession, warcs: str, output: str, crawl_pattern: str = "^([^/]*)/"
) -> DataFrame:
    """Build the ``captures`` crawl index from a table or directory of unindexed WARC files.

    The first group of ``crawl_pattern`` extracts the crawl ID from the file name (by default, its top-level
    directory). Corrupt byte ranges are skipped and recorded in ``damaged``, and reading resumes after them.
    """
    byte_ranges_df = materialize(describe_ranges(open_stored_warcs(spark, warcs)))
    overwrite_table(unreadable_ranges(byte_ranges_df), f"{output}/damaged")
    captures_df = index_responses(byte_ranges_df, crawl_pattern)
    return overwrite_table(
        to_crawl_layout(captures_df), f"{output}/captures", partition="crawl_id"
    )


def load_catalog(spark: SparkSession, downloads: str, output: str) -> DataFrame:
    """Overwrite the ``catalog`` table with the crawls in the latest download, failing if that download is invalid."""
    return overwrite_table(read_catalog(spark, downloads), f"{output}/catalog")


def ranged_history_table(
    spark: SparkSession,
    location: str,
    range_rows: int = RangePartitionedTable.range_rows,
) -> RangePartitionedTable:
    """Open a merged history index, where ``action`` and ``merge_id`` record the last merge that changed each row."""
    schema = f"{TABLE_SCHEMAS['history_captures']}, action string, merge_id string, {RANGE_COLUMN} string"
    return RangePartitionedTable(
        spark, location, schema, point=history_point.sql(), range_rows=range_rows
    )


def range_history(
    spark: SparkSession,
    index: str,
    output: str,
    range_rows: int = RangePartitionedTable.range_rows,
) -> DataFrame:
    """Deduplicate and range-partition a history index into ``captures`` for in-place merges, and return its manifest.

    Rows missing a key, URL or timestamp are quarantined in ``set_aside``.
    """
    table = ranged_history_table(spark, f"{output}/captures", range_rows)
    with _use_small_splits(spark):
        table.build(
            _distinct_captures(spark, index, output).withColumn(
                "merge_id", lit(uuid4().hex)
            )
        )
    return table.manifest()


def merge_history_lines(
    spark: SparkSession,
    index: str,
    lines: str,
    output: str,
    text_files: bool = False,
    fields: Sequence[str] = tuple(CDX_FIELDS),
    range_rows: int = RangePartitionedTable.range_rows,
) -> DataFrame:
    """Merge history lines and the existing ``index`` into the ``captures`` table, with one row per capture.

    The table is partitioned into key ranges of about ``range_rows`` rows. To merge in place, pass ``<output>/captures``
    as the index: only the ranges covering the incoming lines are read, and only changed ranges are rewritten.
    The result reports this run's ``action`` for each capture. Rows and lines missing a key, URL or timestamp are
    quarantined in ``set_aside``.
    """
    table = ranged_history_table(spark, f"{output}/captures", range_rows)
    merge_id = lit(uuid4().hex)
    existing_df = read_table(spark, index, "history_captures")
    parsed_df = materialize(_load_history_lines(spark, lines, text_files, fields))
    incoming_df = filter_valid_lines(parsed_df).filter(has_history_key())
    index_is_target = storage.qualify_location(
        spark, index
    ) == storage.qualify_location(spark, table.location)
    in_place = index_is_target and table.is_divided_by(RANGE_COLUMN)

    _quarantine_invalid_rows(
        existing_df.limit(0) if in_place else existing_df,
        parsed_df,
        has_history_key(),
        f"{output}/set_aside",
    )
    with _use_small_splits(spark):
        if in_place:
            candidates_df = maybe_matching(
                table.around(incoming_df.select(*SNAPSHOT_KEY_COLUMNS)),
                incoming_df,
                SNAPSHOT_KEY_COLUMNS,
            )
            table.upsert(
                merge_history(candidates_df, incoming_df)
                .filter("action != 'kept'")
                .withColumn("merge_id", merge_id)
            )
        else:
            table.build(
                merge_history(existing_df, incoming_df).withColumn("merge_id", merge_id)
            )
    action = when(col("merge_id") == merge_id, col("action")).otherwise("kept")
    return table.read().select(*HISTORY_COLUMNS, action.alias("action"), "loaded_at")


def publish_history(
    spark: SparkSession,
    index: str,
    output: str,
    block_lines: int = PublishedIndex.block_lines,
    file_lines: int = PublishedIndex.file_lines,
) -> DataFrame:
    """Publish a history index as sorted CDX files and return their block index, the ``directory`` table.

    Rows are deduplicated by URL and timestamp, keeping the most recently loaded. Rows missing a key, URL or
    timestamp are quarantined in ``set_aside``.
    """
    published_index = PublishedIndex(spark, output, block_lines, file_lines)
    published_index.replace(_distinct_captures(spark, index, output))
    return published_index.directory()


def update_published_history(
    spark: SparkSession,
    lines: str,
    output: str,
    text_files: bool = False,
    fields: Sequence[str] = tuple(CDX_FIELDS),
    block_lines: int = PublishedIndex.block_lines,
    file_lines: int = PublishedIndex.file_lines,
) -> DataFrame:
    """Merge history lines into the published index at ``output``, rewriting only the files that change.

    Lines missing a key, URL or timestamp are quarantined in ``set_aside``. Returns the updated ``directory`` table.
    """
    parsed_df = materialize(_load_history_lines(spark, lines, text_files, fields))
    empty_captures_df = spark.createDataFrame(
        [], TABLE_SCHEMAS["history_captures"]
    ).limit(0)
    _quarantine_invalid_rows(
        empty_captures_df, parsed_df, has_history_key(), f"{output}/set_aside"
    )
    published_index = PublishedIndex(spark, output, block_lines, file_lines)
    published_index.update(filter_valid_lines(parsed_df).filter(has_history_key()))
    return published_index.directory()


def merge_crawl_lines(
    spark: SparkSession, index: str, lines: str, output: str, text_files: bool = False
) -> DataFrame:
    """Merge crawl lines into the ``captures`` table, which is partitioned by crawl and has one row per capture.

    The first run initializes the table from ``index``. Later runs read and write only the partitions with new lines.
    Rows and lines missing a timestamp are quarantined in ``set_aside``.
    """
    table = open_crawl_index_table(spark, f"{output}/captures", "action string")
    parsed_df = _load_crawl_lines(spark, lines, text_files)
    incoming_df = filter_valid_lines(parsed_df).filter(has_time())
    if table.exists():
        existing_df = table.read().filter(
            array_contains(sorted_crawl_ids(incoming_df), col("crawl_id"))
        )
    else:
        existing_df = read_table(spark, index, "crawl_captures")
    _quarantine_invalid_rows(
        existing_df.select(*CRAWL_COLUMNS), parsed_df, has_time(), f"{output}/set_aside"
    )
    table.replace_partitions(
        to_crawl_layout(
            merge_crawls(existing_df, incoming_df).hint("rebalance", "crawl_id")
        )
    )
    return table.read()


def compact_history(spark: SparkSession, index: str, output: str) -> DataFrame:
    """Compact a history index into ``captures`` with one key range per file, so URL pattern queries read few files."""
    captures_df = read_table(spark, index, "history_captures")
    return overwrite_table(
        sort_with_salt(captures_df, INDEX_ORDER), f"{output}/captures"
    )


def compact_crawls(spark: SparkSession, index: str, output: str) -> DataFrame:
    """Compact a crawl index into ``captures``, storing ``urlkey``, with one key range per file within each crawl."""
    captures_df = with_urlkey(read_table(spark, index, "crawl_captures"))
    return overwrite_table(
        sort_with_salt(captures_df, ["crawl_id", *INDEX_ORDER]),
        f"{output}/captures",
        partition="crawl_id",
    )


def _distinct_captures(spark: SparkSession, index: str, output: str) -> DataFrame:
    """Deduplicate a history index by merging it with an empty batch, quarantining invalid rows."""
    existing_df = read_table(spark, index, "history_captures")
    empty_lines_df = parse_history_lines(
        spark.createDataFrame([], TABLE_SCHEMAS["history_lines"]).limit(0)
    )
    _quarantine_invalid_rows(
        existing_df, empty_lines_df, has_history_key(), f"{output}/set_aside"
    )
    return merge_history(existing_df, filter_valid_lines(empty_lines_df))


def _quarantine_invalid_rows(
    existing_df: DataFrame, parsed_df: DataFrame, has_merge_key: Column, location: str
) -> None:
    """Quarantine existing rows and incoming lines that cannot be merged. Only incoming lines have a ``line_id``.

    Rows quarantined by earlier runs are retained, since the merged index no longer has them, and are not re-appended.
    """
    invalid_lines_df = parsed_df.filter(col("problem").isNotNull() | ~has_merge_key)
    invalid_df = (
        existing_df.filter(~has_merge_key)
        .unionByName(invalid_lines_df, allowMissingColumns=True)
        .fillna("unidentified", "problem")
    )
    table = Table(invalid_df.sparkSession, location, invalid_df.schema)
    table.append(invalid_df.exceptAll(table.read()) if table.exists() else invalid_df)
