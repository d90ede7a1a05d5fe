"""Sources of history capture bodies: a plain table, a bucketed store or a replay service."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from capturelake.functions.requests import REPLAY_SERVICE, replay_url
from capturelake.operators.relational import maybe_matching
from capturelake.schemas import SNAPSHOT_KEY_COLUMNS, TABLE_SCHEMAS
from capturelake.sinks.buckets import BucketedTable
from capturelake.sources.http import Attempt, Client

_DOWNLOAD_SCHEMA = (
    "url string, captured_at timestamp, body binary, error string, "
    "attempts array<struct<started_at: timestamp, elapsed_ms: int, failure: string>>"
)


class BodyStore(Protocol):
    """Interface for fetching the bodies of history captures."""

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Return the raw ``body`` or an ``error`` for distinct (``url``, ``captured_at``) keys, omitting unknown keys.

        The result may contain duplicate rows and keys that were not requested.
        """


@dataclass(frozen=True)
class BodyTable:
    """A table of ``url``, ``captured_at`` and ``body``, which may contain duplicate rows.

    The table is prefiltered by the requested keys during the scan. Set ``selective`` to false when nearly every body
    is requested, since the filter would cost more than it saves.
    """

    bodies: DataFrame
    selective: bool = True

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        candidates_df = (
            maybe_matching(self.bodies, keys_df, SNAPSHOT_KEY_COLUMNS)
            if self.selective
            else self.bodies
        )
        return candidates_df.selectExpr(
            *SNAPSHOT_KEY_COLUMNS, "body", "string(NULL) AS error"
        )


@dataclass(frozen=True)
class BucketedBodyStore:
    """Raw bodies bucketed by snapshot key. Lookups shuffle captures, not bodies, and read only matching buckets."""

    spark: SparkSession
    location: str

    @property
    def table(self) -> BucketedTable:
        return BucketedTable(
            self.spark,
            self.location,
            TABLE_SCHEMAS["replay_bodies"],
            keys=SNAPSHOT_KEY_COLUMNS,
        )

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        return self.attach_to(keys_df).filter("_is_stored").drop("_is_stored")

    def attach_to(self, df: DataFrame) -> DataFrame:
        """Look up each row's snapshot key and add ``body``, an ``_is_stored`` flag and an always-null ``error``."""
        return self.table.attach_to(df).selectExpr(
            "*", "string(NULL) AS error", "body IS NOT NULL AS _is_stored"
        )


@dataclass(frozen=True)
class ReplayService:
    """A service that replays a capture at ``<service>/<time>id_/<url>``."""

    service: str = REPLAY_SERVICE
    client: Client = Client()

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Download the bodies, including each download's ``attempts`` and their count in ``tries``."""

        def download_body(row: dict) -> Iterator[tuple]:
            attempts: list[Attempt] = []
            yield row["url"], row["captured_at"], *self.client.download(
                row["request"], log=attempts.append
            ), attempts

        requests_df = keys_df.withColumn(
            "request", replay_url(*SNAPSHOT_KEY_COLUMNS, self.service)
        )
        return self.client.for_each(
            requests_df, download_body, _DOWNLOAD_SCHEMA
        ).withColumn("tries", size("attempts"))
