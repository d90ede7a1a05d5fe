"""HTTP client for calling archive services from Spark tasks, with retries, throttling and streaming responses."""

import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from itertools import islice
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from capturelake.sources.transport import (
    ByteRange,
    FetchError,
    KeepAliveTransport,
    HostRateLimiter,
    Transport,
)
from capturelake.storage import iter_bounded_arrays, flat_map_rows

# Retry policy: the backoff before each of the five attempts, the total timeout across attempts, the substrings
# that mark the first failure as retryable, and the terminal error messages.
RETRY_DELAYS_MS = (0, 100, 200, 400, 800)
DEFAULT_TIMEOUT_SECONDS = 180
TRANSIENT_ERROR_MARKERS = (
    "503",
    "504",
    "Service Unavailable",
    "Gateway Timeout",
    "connection",
    "timeout",
)
MISSING_SNAPSHOT_KEY_ERROR = "Missing timestamp or URL"
TIMEOUT_ERROR = "Timeout after %ds (limit: %ds)"
RETRIES_EXHAUSTED_ERROR = f"Failed after {len(RETRY_DELAYS_MS)} retries: %s"

DOWNLOAD_SCHEMA = "content binary, error string"
# Number of rows a thread reads from one response before returning them as a batch.
_ROWS_PER_BATCH = 1_000


class Attempt(NamedTuple):
    """A single request attempt, as recorded in the download log."""

    started_at: datetime
    elapsed_ms: int
    failure: str | None


class DownloadResult(NamedTuple):
    """The outcome of a download. Exactly one of ``content`` and ``error`` is set."""

    content: bytes | None
    error: str | None


def is_http_url(location: str) -> bool:
    """Return whether a location is an HTTP(S) URL rather than a storage path."""
    return location.startswith(("http://", "https://"))


@dataclass(frozen=True)
class Client:
    """An HTTP client whose concurrency and rate limits are independent of cluster size.

    At most ``tasks * threads`` requests are in flight. If set, ``rate`` limits requests per second to each host,
    including retries, and is split evenly across tasks.
    """

    timeout: int = DEFAULT_TIMEOUT_SECONDS
    tasks: int = 8
    threads: int = 4
    rate: float | None = None
    transport: Transport = field(default_factory=KeepAliveTransport)
    clock: Callable[[], float] = time.monotonic
    sleep: Callable[[float], None] = time.sleep
    buckets: HostRateLimiter = field(default_factory=HostRateLimiter, repr=False)

    def __post_init__(self) -> None:
        if (
            min(self.tasks, self.threads) < 1
            or self.rate is not None
            and self.rate <= 0
        ):
            raise ValueError("Tasks, threads and any rate must be positive")

    def download(
        self,
        url: str,
        byte_range: ByteRange | None = None,
        log: Callable[[Attempt], None] = lambda attempt: None,
    ) -> DownloadResult:
        """Download a URL with retries, reporting each attempt to ``log``. Failures are returned, not raised."""
        chunks: list[bytes] = []
        try:
            for chunk in self._attempts(url, byte_range, log):
                if chunk is None:
                    chunks.clear()
                else:
                    chunks.append(chunk)
        except FetchError as error:
            return DownloadResult(None, str(error))
        return DownloadResult(b"".join(chunks), None)

    def stream(self, url: str) -> Iterator[bytes]:
        """Stream a response of any size in chunks, with retries. Failures are raised, possibly mid-stream.

        A retry skips the bytes already yielded and verifies by checksum that they have not changed.
        """
        bytes_yielded = yielded_crc = bytes_read = read_crc = 0
        for chunk in self._attempts(url, None, lambda attempt: None):
            if chunk is None:
                bytes_read = read_crc = 0
                continue
            overlap = chunk[: bytes_yielded - bytes_read]
            new_data = chunk[bytes_yielded - bytes_read :]
            bytes_read = bytes_read + len(overlap)
            read_crc = crc32(overlap, read_crc)
            if new_data and read_crc != yielded_crc:
                break
            if new_data:
                bytes_yielded, yielded_crc = bytes_read, read_crc = bytes_read + len(
                    new_data
                ), crc32(new_data, read_crc)
                yield new_data
        if (bytes_read, read_crc) != (bytes_yielded, yielded_crc):
            raise FetchError("The answer changed between two attempts")

    def _attempts(
        self, url: str, byte_range: ByteRange | None, log: Callable[[Attempt], None]
    ) -> Iterator[bytes | None]:
        """Yield a None sentinel and then the chunks of each attempt, until one succeeds or the retry policy stops."""
        deadline = self.clock() + self.timeout
        failures: list[str] = []
        while (seconds_left := deadline - self.clock()) > 0:
            self.sleep(RETRY_DELAYS_MS[len(failures)] / 1000)
            if self.rate:
                self.sleep(
                    throttle_delay := self.buckets.take(
                        url, self.rate / self.tasks, self.clock
                    )
                )
                deadline += throttle_delay
            started_at = datetime.now(UTC)
            start = self.clock()
            failure = None
            yield None
            try:
                response = self.transport(url, byte_range, seconds_left)
                yield from [response] if isinstance(response, bytes) else response
            except FetchError as error:
                failure = str(error) or "Refused"
            log(Attempt(started_at, int(1000 * (self.clock() - start)), failure))
            if failure is None:
                return
            failures.append(failure)
            if terminal_error := _get_terminal_error(failures):
                raise FetchError(terminal_error)
        raise FetchError(TIMEOUT_ERROR % (self.timeout - seconds_left, self.timeout))

    def require(self, url: str) -> bytes:
        """Return the content from :meth:`download`, raising :class:`FetchError` on failure."""
        content, error = self.download(url)
        if error:
            raise FetchError(f"The request {url} failed: {error}")
        return content

    def for_each(
        self,
        requests_df: DataFrame,
        handler: Callable[[dict], Iterator[tuple]],
        schema: str,
    ) -> DataFrame:
        """Flat-map ``requests_df`` with ``handler``, a generator function that makes the requests for one row.

        Threads consume the generators in batches, so a task's memory use does not grow with response size.
        """

        def read_batch(results: Iterator[tuple]) -> tuple[Iterator[tuple], list[tuple]]:
            return results, list(islice(results, _ROWS_PER_BATCH))

        def process_partition(rows: Iterator[dict]) -> Iterator[tuple]:
            pending = map(handler, rows)
            with ThreadPoolExecutor(self.threads) as pool:
                in_flight = {
                    pool.submit(read_batch, results)
                    for results in islice(pending, self.threads)
                }
                while in_flight:
                    done, in_flight = wait(in_flight, return_when=FIRST_COMPLETED)
                    for results, batch in map(Future.result, done):
                        if next_results := (
                            results
                            if len(batch) == _ROWS_PER_BATCH
                            else next(pending, None)
                        ):
                            in_flight.add(pool.submit(read_batch, next_results))
                        yield from batch

        return flat_map_rows(
            requests_df.repartition(self.tasks, *requests_df.columns),
            process_partition,
            schema,
        )

    def _in_threads(self, func: Callable, items: Iterable) -> Iterator:
        """Map ``func`` over ``items`` in a thread pool, yielding results in input order with bounded buffering."""
        in_flight: deque[Future] = deque()
        with ThreadPoolExecutor(self.threads) as pool:
            for item in items:
                in_flight.append(pool.submit(func, item))
                if len(in_flight) > 2 * self.threads:
                    yield in_flight.popleft().result()
            for future in in_flight:
                yield future.result()

    def as_udf(self) -> Callable[..., Column]:
        """Wrap :meth:`download` in a UDF that takes a URL, offset, length and timeout. Null URLs are not requested."""
        result_schema = StructType.fromDDL(DOWNLOAD_SCHEMA)

        def download_one(
            request: tuple[str | None, int | None, int | None, int],
        ) -> DownloadResult:
            url, offset, length, timeout = request
            if not url:
                return DownloadResult(None, None)
            return replace(self, timeout=timeout).download(
                url, None if offset is None else (offset, length)
            )

        @arrow_udf(result_schema)
        def download_all(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for columns in batches:
                requests = zip(*(column.to_pylist() for column in columns))
                yield from iter_bounded_arrays(
                    self._in_threads(download_one, requests), result_schema
                )

        # Spark would evaluate a deterministic UDF twice: once for a filter and again for the projection.
        return download_all.asNondeterministic()


def _get_terminal_error(failures: list[str]) -> str | None:
    """Return the error that ends a download after these failures, or None if it should be retried."""
    if not any(marker in failures[0] for marker in TRANSIENT_ERROR_MARKERS):
        return failures[0]
    return (
        RETRIES_EXHAUSTED_ERROR % failures[-1]
        if len(failures) == len(RETRY_DELAYS_MS)
        else None
    )
