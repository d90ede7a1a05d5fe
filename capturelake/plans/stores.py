"""Build bucketed content stores: bodies keyed by URL and timestamp, WARC files by block, and both by digest.

Content is shuffled once, at build time. Later reads never shuffle it, and looking up a few captures reads only a few
buckets. Subsequent runs are incremental and add only missing content. Choose ``buckets`` so that each holds a few
hundred megabytes; the default is one per shuffle partition.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct

from capturelake.functions.digests import is_known_digest
from capturelake.functions.requests import REPLAY_SERVICE, WARC_SERVICE
from capturelake.operators.content import size_and_sha256
from capturelake.operators.relational import splittable_join
from capturelake.operators.shared_content import (
    CONTENT_REFERENCE_COLUMNS,
    content_references,
    available_content,
    plan_downloads,
)
from capturelake.session import materialize
from capturelake.sinks.buckets import BucketedTable
from capturelake.sinks.tables import overwrite_table
from capturelake.sources.bodies import BucketedBodyStore
from capturelake.sources.datasets import read_table
from capturelake.sources.stores import open_stored_warcs, open_warcs
from capturelake.sources.warc_blocks import WarcBlockStore


def store_bodies(
    spark: SparkSession, bodies: str, output: str, buckets: int = 0
) -> DataFrame:
    """Add a table of replay bodies to the ``bodies`` store, which any job that fetches snapshots can use instead."""
    table = BucketedBodyStore(spark, f"{output}/bodies").table
    table.add(read_table(spark, bodies, "replay_bodies"), buckets)
    return table.read()


def store_warc_blocks(
    spark: SparkSession, warcs: str, output: str, buckets: int = 0
) -> DataFrame:
    """Add a table or folder of WARC files to the ``blocks`` store, which any job that reads records can use instead."""
    store = WarcBlockStore(spark, f"{output}/blocks")
    store.add(open_stored_warcs(spark, warcs).blocks(), buckets)
    return store.table.read()


def content_store(spark: SparkSession, location: str) -> BucketedTable:
    """Return the store written by :func:`store_shared_content`. Its ``attach_to`` joins ``body`` to rows by ``digest``."""
    return BucketedTable(
        spark, location, "digest string, body binary", keys=("digest",)
    )


def store_shared_content(
    spark: SparkSession,
    history_index: str,
    bodies: str,
    crawl_index: str,
    warcs: str,
    output: str,
    buckets: int = 0,
    replay_service: str = REPLAY_SERVICE,
    warc_service: str = WARC_SERVICE,
) -> DataFrame:
    """Add the bodies from both archives to the ``content`` store, deduplicated by their computed digest.

    Writes one request to ``downloads`` for each indexed digest missing from the store, and writes captures with no
    indexed digest to ``unknown``. For every other capture, the result reports whether its content is ``stored``, the
    content's size and hash, and whether the capture was selected for ``download``.
    """
    crawls_df = read_table(spark, crawl_index, "crawl_captures")
    store = content_store(spark, f"{output}/content")
    store.add(
        available_content(
            read_table(spark, bodies, "replay_bodies"),
            crawls_df,
            open_warcs(spark, warcs),
        ),
        buckets,
    )
    references_df = materialize(
        content_references(
            read_table(spark, history_index, "history_captures"), crawls_df
        )
    )
    overwrite_table(
        references_df.filter(~is_known_digest("digest")).select(
            *CONTENT_REFERENCE_COLUMNS, "source.*"
        ),
        f"{output}/unknown",
    )
    downloads_df = overwrite_table(
        plan_downloads(references_df, store.read(), replay_service, warc_service),
        f"{output}/downloads",
    )

    stored_df = store.read().withColumns(size_and_sha256("body")).drop("body")
    status_df = stored_df.unionByName(
        downloads_df.select(
            "digest", struct(*CONTENT_REFERENCE_COLUMNS).alias("chosen")
        ),
        allowMissingColumns=True,
    )
    return splittable_join(
        references_df.filter(is_known_digest("digest")), status_df, ["digest"], "left"
    ).select(
        *CONTENT_REFERENCE_COLUMNS,
        isnotnull("body_size").alias("stored"),
        "body_size",
        "body_sha256",
        col("chosen").eqNullSafe(struct(*CONTENT_REFERENCE_COLUMNS)).alias("download"),
    )
