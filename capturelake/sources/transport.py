"""HTTP transport with keep-alive connection pooling and per-host rate limiting."""

import http.client
import socket
import time
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from string import punctuation
from threading import Lock, Timer
from urllib.parse import quote, urljoin, urlsplit
from urllib.request import getproxies, proxy_bypass

ByteRange = tuple[int, int]
# Takes a URL, an optional (offset, length) and a timeout in seconds. Returns the body, whole or in chunks, or raises
# FetchError, possibly mid-stream.
Transport = Callable[[str, ByteRange | None, float], bytes | Iterable[bytes]]

_CONNECTION_CLASSES = {
    "http": http.client.HTTPConnection,
    "https": http.client.HTTPSConnection,
}
_REDIRECTS = (301, 302, 303, 307, 308)
_MOST_REDIRECTS = 10
_BLOCK_BYTES = 256 * 1024


class FetchError(Exception):
    """Raised when a request, or a single attempt at it, fails."""


def open_connection(scheme: str, host: str) -> http.client.HTTPConnection:
    """Create a lazily opened connection, using the proxy configured in the environment, if any."""
    proxy = getproxies().get(scheme)
    if not proxy or proxy_bypass(host):
        return _CONNECTION_CLASSES[scheme](host)
    connection = _CONNECTION_CLASSES[scheme](urlsplit(proxy).netloc or proxy)
    connection.set_tunnel(host)
    return connection


class KeepAliveTransport:
    """The default transport. It never decodes content and rejects full-file responses to range requests.

    A connection returns to its host's pool once the response is fully read. One that is still busy at the deadline is
    shut down, which unblocks the waiting thread and ensures that no request keeps running after a timeout.
    """

    def __init__(
        self,
        connection_factory: Callable[
            [str, str], http.client.HTTPConnection
        ] = open_connection,
    ):
        self._connect = connection_factory
        self._idle = defaultdict(deque)

    def __reduce__(self) -> tuple:
        return type(self), (self._connect,)

    def __call__(
        self, url: str, byte_range: ByteRange | None, seconds: float
    ) -> Iterator[bytes]:
        deadline = time.monotonic() + seconds
        try:
            yield from self._follow(url, byte_range, deadline)
        except (OSError, ValueError, http.client.HTTPException) as error:
            if isinstance(error, TimeoutError) or time.monotonic() >= deadline:
                raise FetchError("read timeout") from error
            is_malformed = isinstance(
                error, ValueError | http.client.InvalidURL
            ) and not isinstance(error, OSError)
            raise FetchError(
                "Invalid URL" if is_malformed else f"connection failed: {error}"
            ) from error

    def _follow(
        self, url: str, byte_range: ByteRange | None, deadline: float
    ) -> Iterator[bytes]:
        headers = {"User-Agent": "capturelake"}
        if byte_range:
            headers["Range"] = f"bytes={byte_range[0]}-{sum(byte_range) - 1}"
        for _ in range(_MOST_REDIRECTS):
            with self._answer(url, headers, deadline) as response:
                if response.status < 300:
                    if (
                        byte_range
                        and response.status != http.HTTPStatus.PARTIAL_CONTENT
                    ):
                        raise FetchError("The service ignored the byte range")
                    yield from iter(lambda: response.read1(_BLOCK_BYTES), b"")
                    if response.length:
                        raise http.client.IncompleteRead(b"", response.length)
                    response.close()
                    return
                response.read(_BLOCK_BYTES)
            if response.status not in _REDIRECTS or not response.getheader("Location"):
                raise FetchError(f"HTTP {response.status} {response.reason}")
            url = urljoin(url, response.getheader("Location"))
        raise FetchError("Too many redirects")

    @contextmanager
    def _answer(
        self, url: str, headers: dict[str, str], deadline: float
    ) -> Iterator[http.client.HTTPResponse]:
        scheme, host, path, query, _ = urlsplit(quote(url, safe=punctuation))
        if scheme not in _CONNECTION_CLASSES or not host:
            raise ValueError(url)
        idle_connections = self._idle[scheme, host]
        try:
            connection = idle_connections.pop()
        except IndexError:
            connection = self._connect(scheme, host)

        sockets: list[socket.socket] = []

        def send_request() -> http.client.HTTPResponse:
            connection.timeout = max(deadline - time.monotonic(), 0.001)
            connection.request(
                "GET", f"{path or '/'}{'?' * bool(query)}{query}", headers=headers
            )
            connection.sock.settimeout(connection.timeout)
            sockets.append(connection.sock)
            return connection.getresponse()

        deadline_timer = Timer(
            deadline - time.monotonic(), _shutdown_sockets, [sockets]
        )
        is_reusable = False
        deadline_timer.start()
        try:
            was_open = connection.sock is not None
            try:
                response = send_request()
            except ConnectionError:
                if not was_open:
                    raise
                # The server closed the idle connection, so reconnect instead of failing the request.
                connection.close()
                response = send_request()
            yield response
            if time.monotonic() >= deadline:
                raise TimeoutError
            is_reusable = response.isclosed()
        finally:
            deadline_timer.cancel()
            if is_reusable:
                idle_connections.append(connection)
            else:
                _shutdown_sockets(sockets)
                connection.close()


def _shutdown_sockets(sockets: list[socket.socket]) -> None:
    for sock in sockets:
        with suppress(OSError):
            sock.shutdown(socket.SHUT_RDWR)


class HostRateLimiter:
    """A per-host token bucket rate limiter, shared by a task's threads. A capacity of one token prevents bursts.

    Buckets start empty, including after deserialization in a task, so consecutive tasks also respect the rate limit.
    """

    def __init__(self) -> None:
        self._lock, self._levels = Lock(), {}

    def __reduce__(self) -> tuple:
        return type(self), ()

    def take(
        self, url: str, requests_per_second: float, clock: Callable[[], float]
    ) -> float:
        """Reserve a token for the URL's host and return the seconds to wait until it is available."""
        host = url.partition("://")[2].partition("/")[0].partition("?")[0].lower()
        with self._lock:
            now = clock()
            tokens, last_refill = self._levels.get(host, (0.0, now))
            tokens = min(tokens + (now - last_refill) * requests_per_second, 1) - 1
            self._levels[host] = tokens, now
        return max(-tokens / requests_per_second, 0)
