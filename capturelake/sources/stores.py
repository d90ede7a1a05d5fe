"""Factory functions that open a content store or index source for a location."""

from pyspark.sql import SparkSession

from capturelake.sinks.buckets import is_bucketed
from capturelake.sources.bodies import (
    BucketedBodyStore,
    BodyStore,
    BodyTable,
    ReplayService,
)
from capturelake.sources.datasets import read_table
from capturelake.sources.http import Client, is_http_url
from capturelake.sources.index_services import IndexService, IndexSource
from capturelake.sources.recordings import RecordedIndex, RecordedReplay, RecordedWarcs
from capturelake.sources.warc import WarcFolder, WarcService, WarcStore, WarcTable
from capturelake.sources.warc_blocks import WarcBlockStore


def open_index(
    spark: SparkSession, client: Client = Client(), recordings: str = ""
) -> IndexSource:
    """Open the ``recordings`` table of index responses if given, otherwise the live index services."""
    return (
        RecordedIndex(read_table(spark, recordings, "index_answers"))
        if recordings
        else IndexService(client)
    )


def open_bodies(
    spark: SparkSession,
    location: str,
    client: Client = Client(),
    selective: bool = True,
    recordings: str = "",
) -> BodyStore:
    """Open ``recordings`` if given, a replay service for an HTTP URL, or otherwise a table of stored bodies."""
    if recordings:
        return RecordedReplay(
            read_table(spark, recordings, "content_answers"), location, client.timeout
        )
    if is_http_url(location):
        return ReplayService(location, client)
    if is_bucketed(spark, location):
        return BucketedBodyStore(spark, location)
    return BodyTable(read_table(spark, location, "replay_bodies"), selective)


def open_stored_warcs(spark: SparkSession, location: str) -> WarcTable | WarcFolder:
    """Open the location as a table of WARC files if it ends in ``.parquet``, otherwise as a folder."""
    if location.rstrip("/").endswith(".parquet"):
        return WarcTable(read_table(spark, location, "warc_files"))
    return WarcFolder(spark, location)


def open_warcs(
    spark: SparkSession, location: str, client: Client = Client(), recordings: str = ""
) -> WarcStore:
    """Open ``recordings`` if given, a range request service for an HTTP URL, or otherwise stored blocks or files."""
    if recordings:
        return RecordedWarcs(
            read_table(spark, recordings, "content_answers"), location, client.timeout
        )
    if is_http_url(location):
        return WarcService(location, client)
    return (
        WarcBlockStore(spark, location)
        if is_bucketed(spark, location)
        else open_stored_warcs(spark, location)
    )
