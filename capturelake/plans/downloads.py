"""Bulk downloads of content, from stored copies or from the archives' services.

Fetched captures are stored with ``body_size`` and ``body_sha256``, so that they can be verified without reading bodies.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, pmod, xxhash64

from capturelake.functions.requests import REPLAY_SERVICE
from capturelake.operators.content import (
    attach_records,
    attach_snapshots,
    size_and_sha256,
)
from capturelake.operators.downloads import remaining_downloads
from capturelake.schemas import SNAPSHOT_KEY_COLUMNS, TABLE_SCHEMAS
from capturelake.session import materialize
from capturelake.sinks.tables import Table, overwrite_table
from capturelake.sources.bodies import ReplayService
from capturelake.sources.datasets import read_table
from capturelake.sources.http import Client
from capturelake.sources.stores import open_bodies, open_warcs


def _publish_with_failures(
    fetched: DataFrame, index_columns: list[str], output: str
) -> DataFrame:
    """Write the captures and a separate index of failures, derived from the written table to avoid fetching twice."""
    stored = overwrite_table(fetched, f"{output}/captures")
    overwrite_table(
        stored.filter("response.error IS NOT NULL").select(
            *index_columns, "response.error"
        ),
        f"{output}/failed",
    )
    return stored


def fetch_snapshots(
    spark: SparkSession,
    index: str,
    bodies: str,
    output: str,
    client: Client = Client(),
    recordings: str = "",
) -> DataFrame:
    """Write every history capture with its ``response`` to ``captures``, and copy the failures to ``failed``.

    ``bodies`` is a table, a bucketed store, or the URL of a replay service, whose responses may be read from
    ``recordings``. Pass ``<output>/failed`` as the index to retry the failures.
    """
    captures = read_table(spark, index, "history_captures")
    store = open_bodies(spark, bodies, client, selective=False, recordings=recordings)
    fetched = attach_snapshots(captures, store, **size_and_sha256("body"))
    return _publish_with_failures(fetched, captures.columns, output)


def fetch_records(
    spark: SparkSession,
    index: str,
    warcs: str,
    output: str,
    client: Client = Client(),
    recordings: str = "",
) -> DataFrame:
    """Write every crawl capture with its ``warc`` and ``response`` to ``captures``, and copy failures to ``failed``.

    ``warcs`` is a table or directory of files, a block store, or the URL of a service that supports range requests,
    whose responses may be read from ``recordings``.
    """
    captures = read_table(spark, index, "crawl_captures")
    store = open_warcs(spark, warcs, client, recordings)
    record_size = length("record").cast("bigint")
    fetched = attach_records(
        captures, store, record_size=record_size, **size_and_sha256("response.body")
    )
    return _publish_with_failures(fetched, captures.columns, output)


def plan_remaining_downloads(
    spark: SparkSession,
    index: str,
    bodies: str,
    attempts: str,
    output: str,
    service: str = REPLAY_SERVICE,
) -> DataFrame:
    """Write an interrupted job's pending downloads to ``manifest``. Only the key columns of ``bodies`` are read."""
    remaining = remaining_downloads(
        read_table(spark, index, "history_captures"),
        read_table(spark, bodies, "replay_bodies"),
        read_table(spark, attempts, "fetch_attempts"),
        service,
    )
    return overwrite_table(remaining, f"{output}/manifest")


def mirror_bodies(
    spark: SparkSession,
    index: str,
    service: str,
    output: str,
    wave_size: int = 100_000,
    client: Client = Client(),
) -> DataFrame:
    """Download the bodies of all successful captures into ``replay_bodies``, logging attempts in ``fetch_attempts``.

    Downloads run in batches of about ``wave_size`` pages, each committed before the next begins. Losing an executor
    therefore repeats only part of one batch, and a rerun skips bodies that are already stored or permanently failed.
    """
    bodies, attempt_log = (
        Table(spark, f"{output}/{name}", TABLE_SCHEMAS[name])
        for name in ("replay_bodies", "fetch_attempts")
    )
    captures = read_table(spark, index, "history_captures")
    remaining = remaining_downloads(
        captures, bodies.read_or_empty(), attempt_log.read_or_empty()
    ).select(*SNAPSHOT_KEY_COLUMNS)
    # A hash scaled to [0, 1) spreads sites across batches. Sorting by it lets each batch skip the others' data.
    hash_fraction = pmod(xxhash64(*SNAPSHOT_KEY_COLUMNS), 2**52) / 2**52
    queue = materialize(remaining.withColumn("turn", hash_fraction).orderBy("turn"))

    num_batches = math.ceil(queue.count() / wave_size)
    for batch in range(num_batches):
        batch_keys = queue.filter(
            (col("turn") >= batch / num_batches)
            & (col("turn") < (batch + 1) / num_batches)
        ).drop("turn")
        fetched = materialize(ReplayService(service, client).fetch(batch_keys))
        bodies.append(
            fetched.filter("error IS NULL").select(*SNAPSHOT_KEY_COLUMNS, "body")
        )
        attempt_log.append(_attempt_log_rows(fetched))
    return bodies.read_or_empty()


def _attempt_log_rows(fetched: DataFrame) -> DataFrame:
    attempts = fetched.selectExpr(
        "xxhash64(url, captured_at, attempts) AS fetch_id",
        *SNAPSHOT_KEY_COLUMNS,
        "posexplode(attempts) AS (number, made)",
    )
    return attempts.selectExpr(
        "fetch_id", "number + 1 AS attempt", *SNAPSHOT_KEY_COLUMNS, "made.*"
    )
