"""Streaming ingestion of crawl index lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col

from capturelake import schemas
from capturelake.operators.crawls import sorted_crawl_ids
from capturelake.operators.relational import maybe_matching
from capturelake.plans.ingest import to_crawl_layout
from capturelake.session import IterationCheckpointer
from capturelake.sinks.tables import Table
from capturelake.sources.datasets import open_crawl_index_table
from capturelake.sources.index_lines import (
    parse_crawl_lines,
    skipped,
    filter_valid_lines,
)
from capturelake.streaming.runner import Pace, make_batch_tag, run_stream


def stream_crawl_lines(
    spark: SparkSession, lines: str, output: str, pace: Pace = Pace()
) -> DataFrame:
    """Append new captures to ``captures``, dropping duplicates however late they arrive; invalid lines go to ``skipped``.

    Each micro-batch is deduplicated only against stored captures from the same crawls, and only those that match its
    URLs and timestamps are shuffled.
    """
    captures = open_crawl_index_table(spark, f"{output}/captures")
    skipped_lines = Table(
        spark,
        f"{output}/skipped",
        f"{schemas.TABLE_SCHEMAS['crawl_lines']}, problem string",
    )
    checkpointer = IterationCheckpointer()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = checkpointer.advance(parse_crawl_lines(batch))
        tag = make_batch_tag(batch_id)
        skipped_lines.append(skipped(parsed), tag)
        incoming = filter_valid_lines(parsed).select(*schemas.CRAWL_COLUMNS)
        existing = captures.read_or_empty().filter(
            array_contains(sorted_crawl_ids(incoming), col("crawl_id"))
        )
        candidate_duplicates = maybe_matching(
            existing, incoming, ["crawl_id", *schemas.SNAPSHOT_KEY_COLUMNS]
        )
        new_captures = incoming.distinct().subtract(
            candidate_duplicates.select(*schemas.CRAWL_COLUMNS)
        )
        captures.append(
            to_crawl_layout(new_captures.hint("rebalance", "crawl_id")), tag
        )

    run_stream(spark, lines, "crawl_lines", output, process_batch, pace)
    return captures.read_or_empty()
