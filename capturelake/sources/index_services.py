"""Send manifest requests to index services and parse the responses into captures tagged by lookup."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from capturelake.functions.requests import requested_fields
from capturelake.operators.relational import splittable_join
from capturelake.session import materialize_with_metrics
from capturelake.sources.http import Client
from capturelake.sources.index_lines import parse_crawl_lines, parse_history_lines
from capturelake.sources.transport import FetchError

# Each page has one row per line, plus a summary row with no ``raw_line`` that holds its ``lines`` count or ``error``.
RESPONSE_LINES_SCHEMA = (
    "request_url string, line_no bigint, raw_line binary, lines bigint, error string"
)


class IndexSource(Protocol):
    """Interface for fetching responses to index requests."""

    def pages(self, runs_df: DataFrame) -> DataFrame:
        """Fetch each run's ``request_urls`` in order, until one fails or returns fewer than ``page_size`` lines.

        Rows follow :data:`RESPONSE_LINES_SCHEMA`, plus ``first_url``, which identifies the run, and ``ahead``, the page
        offset from that URL. Line numbers start at 1 and include blank lines. A failed page has no lines. Responses
        are materialized before they are returned, so downstream steps do not repeat the requests.
        """


@dataclass(frozen=True)
class IndexService:
    """An index source that fetches request URLs over HTTP. Responses are streamed by line, so they can be any size."""

    client: Client = Client()

    def pages(self, runs_df: DataFrame) -> DataFrame:
        def fetch_pages(run: dict) -> Iterator[tuple]:
            for page_offset, url in enumerate(run["request_urls"]):
                page_key = (run["first_url"], page_offset, url)
                line_count = 0
                try:
                    for line_count, line in enumerate(
                        _split_lines(self.client.stream(url)), 1
                    ):
                        yield *page_key, line_count, line, None, None
                except FetchError as error:
                    yield *page_key, None, None, None, str(error)
                    return
                yield *page_key, None, None, line_count, None
                if line_count < run["page_size"]:
                    return

        responses_df = self.client.for_each(
            runs_df,
            fetch_pages,
            f"first_url string, ahead int, {RESPONSE_LINES_SCHEMA}",
        )
        responses_df, (failure_count,) = materialize_with_metrics(
            responses_df, "count(error)"
        )
        if not failure_count:
            return responses_df
        failed_df = responses_df.filter("error IS NOT NULL")
        return splittable_join(
            responses_df, failed_df, ["first_url", "ahead"], "left_anti"
        ).unionByName(failed_df)


def _split_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    buffer: list[bytes] = []
    for chunk in chunks:
        *complete_lines, remainder = chunk.split(b"\n")
        if complete_lines:
            complete_lines[0], buffer = b"".join([*buffer, complete_lines[0]]), []
            yield from complete_lines
        buffer.append(remainder)
    if any(buffer):
        yield b"".join(buffer)


def fetch_response_lines(manifest_df: DataFrame, source: IndexSource) -> DataFrame:
    """Join each manifest row to its response lines or ``error``. Requests are deduplicated and sent eagerly."""
    runs_df = manifest_df.selectExpr(
        "request_url AS first_url",
        "array(request_url) AS request_urls",
        "0 AS page_size",
    )
    lines_df = (
        source.pages(runs_df.distinct())
        .filter("lines IS NULL")
        .select("request_url", "line_no", "raw_line", "error")
    )
    return splittable_join(manifest_df, lines_df, ["request_url"])


def unanswered(responses_df: DataFrame) -> DataFrame:
    """Return the manifest rows from :func:`fetch_response_lines` whose request failed, with the ``error``."""
    return responses_df.filter("error IS NOT NULL").drop("line_no", "raw_line")


def parse_history_responses(responses_df: DataFrame) -> DataFrame:
    """Parse history index response lines. Fields that were not requested are null."""
    lines_df = responses_df.filter(isnull("error"))
    return parse_history_lines(
        lines_df.withColumn("field_names", requested_fields("request_url"))
    )


def parse_crawl_responses(responses_df: DataFrame) -> DataFrame:
    """Parse crawl index response lines. Fields that were not requested default to ``''`` or 0."""
    return parse_crawl_lines(responses_df.filter(isnull("error")))
