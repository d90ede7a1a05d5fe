"""Tests for the HTTP transport (using in-memory sockets), rate limiting, and response streaming."""

import http.client
import io
import time
from threading import Event

import pytest

from capturelake.sources.http import Client
from capturelake.sources.transport import (
    FetchError,
    KeepAliveTransport,
    open_connection,
)

STALL = object()


def build_http_response(status: str, body: bytes = b"", *headers: str) -> bytes:
    return (
        "\r\n".join(
            [f"HTTP/1.1 {status}", f"Content-Length: {len(body)}", *headers, "", ""]
        ).encode()
        + body
    )


class FakeSocket(io.RawIOBase):
    """Scripted socket. Each read delivers the next chunk, raises an exception, or blocks until shutdown."""

    def __init__(self, script):
        self.script = iter(script)
        self.sent = b""
        self.was_shut = Event()

    def readinto(self, buffer) -> int:
        chunk = b"" if self.was_shut.is_set() else next(self.script, b"")
        if isinstance(chunk, Exception):
            raise chunk
        if chunk is STALL:
            assert self.was_shut.wait(20)
            return 0
        buffer[: len(chunk)] = chunk
        return len(chunk)

    def sendall(self, data: bytes) -> None:
        self.sent += data

    def shutdown(self, how: int) -> None:
        self.was_shut.set()

    def makefile(self, mode: str) -> io.BufferedReader:
        return io.BufferedReader(self)

    def readable(self) -> bool:
        return True

    def settimeout(self, seconds: float) -> None:
        pass

    def close(self) -> None:
        pass


def over(*sockets: FakeSocket):
    """Return a download function whose transport uses the next given socket for each new connection."""
    remaining_sockets = iter(sockets)

    class Connection(http.client.HTTPConnection):
        def connect(self):
            self.sock = next(remaining_sockets)

    transport = KeepAliveTransport(lambda scheme, host: Connection(host))
    return lambda url="https://data.test/f", byte_range=None, seconds=5: b"".join(
        transport(url, byte_range, seconds)
    )


def test_range_requests_require_partial_content_response():
    sock = FakeSocket(
        [
            build_http_response("206 Partial Content", b"abc"),
            build_http_response("200 OK", b"abc"),
        ]
    )
    get = over(sock)
    assert get("https://data.test/a b/é%20?x=[1]", (10, 3)) == b"abc"
    assert (
        sock.sent.startswith(b"GET /a%20b/%C3%A9%20?x=[1] HTTP/1.1")
        and b"Range: bytes=10-12\r\n" in sock.sent
    )
    with pytest.raises(FetchError, match="ignored the byte range"):
        get(byte_range=(10, 3))
    assert sock.was_shut.is_set()


def test_reuses_connection_per_host_across_successes_errors_and_redirects():
    redirects = [
        build_http_response("302 Found", b"", "Location: /g"),
        build_http_response("301 Moved", b"see", "Location: https://other.test/h"),
    ]
    first_sock = FakeSocket(
        [
            build_http_response("200 OK", b"1"),
            build_http_response("404 Not Found", b"no"),
            *redirects,
        ]
    )
    other_host_sock = FakeSocket([build_http_response("200 OK", b"2")])
    get = over(
        first_sock, other_host_sock, FakeSocket([build_http_response("200 OK", b"3")])
    )
    assert get() == b"1"
    with pytest.raises(FetchError, match="HTTP 404 Not Found"):
        get()
    assert (
        get() == b"2"
        and first_sock.sent.count(b"GET") == 4
        and b"GET /h HTTP/1.1\r\nHost: other.test" in other_host_sock.sent
    )
    assert get() == b"3", "a connection that the service has closed is opened anew"


def stream_slow_bytes():
    yield b"HTTP/1.1 200 OK\r\n\r\n"
    while True:
        time.sleep(0.01)
        yield b"x"


@pytest.mark.parametrize(
    "script",
    [[STALL], [build_http_response("200 OK", b"abc")[:-1], STALL], stream_slow_bytes()],
)
def test_stalled_or_slow_request_times_out_at_deadline(script):
    sock, start = FakeSocket(script), time.monotonic()
    with pytest.raises(FetchError, match="read timeout"):
        over(sock)(seconds=0.3)
    assert sock.was_shut.is_set() and time.monotonic() - start < 10


@pytest.mark.parametrize(
    ("script", "message"),
    [
        (
            [build_http_response("503 Service Unavailable")],
            "HTTP 503 Service Unavailable",
        ),
        ([OSError("no route")], "connection failed"),
        ([build_http_response("200 OK", b"abc")[:-1]], "connection failed"),
        ([TimeoutError()], "read timeout"),
        (
            [build_http_response("302 Found", b"", "Location: /f")] * 10,
            "Too many redirects",
        ),
        (
            [build_http_response("302 Found", b"", "Location: file:///etc/hosts")],
            "Invalid URL",
        ),
    ],
)
def test_transport_errors_use_messages_expected_by_retry_policy(script, message):
    with pytest.raises(FetchError, match=message):
        over(FakeSocket(script))()


def test_uses_proxy_settings_from_environment(monkeypatch):
    monkeypatch.setenv("https_proxy", "http://proxy.test:3128")
    monkeypatch.setenv("no_proxy", "near.test")
    assert [
        open_connection("https", host).host for host in ("far.test", "near.test")
    ] == ["proxy.test", "near.test"]


def test_rate_limit_applies_per_host_and_includes_retries():
    delays, request_log = [], []

    def transport(url, byte_range, seconds):
        request_log.append((url[8], sum(delays)))
        if len(request_log) == 2:
            raise FetchError("HTTP 503")
        return b""

    client = Client(
        tasks=4,
        rate=2,
        transport=transport,
        clock=lambda: sum(delays),
        sleep=delays.append,
    )
    for host in "aaba":
        client.download(f"https://{host}.test/{len(request_log)}")
    delays.append(1000)
    for _ in range(2):
        client.download("https://a.test?again")
    assert [(host, round(sent_at, 6)) for host, sent_at in request_log] == list(
        zip("aaabaaa", [2, 4, 6, 8, 8, 1008, 1010])
    )


@pytest.mark.parametrize(
    ("second", "is_sound"), [(b"abcdefgh", True), (b"abXdefgh", False), (b"abc", False)]
)
def test_interrupted_stream_resumes_unless_response_changed(second, is_sound):
    def stream_until_reset():
        yield from (b"abc", b"de")
        raise FetchError("connection reset")

    attempts = iter([stream_until_reset(), [second[:2], second[2:6], second[6:]]])
    stream = Client(
        transport=lambda *request: next(attempts), sleep=lambda seconds: None
    ).stream("https://a.test")
    if is_sound:
        assert b"".join(stream) == second
    else:
        with pytest.raises(FetchError, match="changed between two attempts"):
            list(stream)
