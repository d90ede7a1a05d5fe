import base64
import codecs
import hashlib
import re
import zlib
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cache
from html.parser import HTMLParser

codecs.register_error(
    "question_marks", lambda error: ("?" * (error.end - error.start), error.end)
)


def repaired(raw: bytes) -> str:
    return raw.decode("utf-8", "question_marks")


def is_digits(text: str) -> bool:
    return text.isascii() and text.isdigit()


def parse_time(text: str | None) -> datetime | None:
    if text is None or len(text) != 14 or not is_digits(text):
        return None
    try:
        return datetime(
            int(text[:4]), *(int(text[i : i + 2]) for i in range(4, 14, 2)), tzinfo=UTC
        )
    except ValueError:
        return None


def parse_number(value, bits: int) -> int | None:
    if value in (None, "", "-"):
        return 0
    return (
        int(value) if is_digits(str(value)) and int(value) < 2 ** (bits - 1) else None
    )


@cache
def url_key(url: str) -> str | None:
    rest, scheme = url.lower().partition("#")[0], ""
    if re.match("[a-z][a-z0-9+.-]*://", rest):
        scheme, _, rest = rest.partition("://")
    rest, _, query = rest.partition("?")
    authority, slash, path = rest.partition("/")
    host, port = authority.rpartition("@")[2], ""
    if ":" in host and is_digits(host.rpartition(":")[2]):
        host, _, port = host.rpartition(":")
    host = re.sub(r"^www[0-9]*\.", "", host)
    if not host:
        return None
    key = ",".join(reversed(host.split(".")))
    key += "" if port in ("", "443" if scheme == "https" else "80") else f":{port}"
    key += ")" + ((slash + path).removesuffix("/") or "/")
    return key + ("?" + "&".join(sorted(query.split("&"))) if query else "")


def extract_site(key: str) -> str:
    return key.partition(")")[0]


def make_key_matcher(pattern: str):
    """Return a predicate that checks whether a URL key matches the URL pattern."""
    key = url_key(
        pattern[2:] if pattern.startswith("*.") else pattern.removesuffix("*")
    )
    if key is None:
        return lambda candidate: False
    if pattern.startswith("*."):
        prefixes = tuple(extract_site(key) + delimiter for delimiter in "),:")
        return lambda candidate: candidate.startswith(prefixes)
    if pattern.endswith("/*") and not key.endswith("/"):
        return lambda candidate: candidate == key or candidate.startswith(key + "/")
    return (
        (lambda candidate: candidate.startswith(key))
        if pattern.endswith("*")
        else key.__eq__
    )


def inflated(data: bytes, wbits: int = 31) -> tuple[bytes, int] | None:
    decompressor = zlib.decompressobj(wbits)
    try:
        content = decompressor.decompress(data)
    except zlib.error:
        return None
    return (
        (content, len(data) - len(decompressor.unused_data))
        if decompressor.eof
        else None
    )


def decode_body(body: bytes) -> tuple[str, bytes]:
    encoding = {
        b"\x1f\x8b": "gzip",
        b"\x78\x01": "zlib",
        b"\x78\x9c": "zlib",
        b"\x78\xda": "zlib",
    }.get(body[:2])
    if encoding is None:
        return "plain", body
    decompressed = inflated(body, 31 if encoding == "gzip" else 15)
    return (encoding, decompressed[0]) if decompressed else ("broken", body)


def digest_of(body: bytes) -> str:
    return base64.b32encode(hashlib.sha1(body).digest()).decode()


def summary(content: bytes | None) -> tuple:
    return (
        (None, None)
        if content is None
        else (len(content), hashlib.sha256(content).hexdigest())
    )


def _parse_header_block(data: bytes) -> tuple[str, dict[str, str], bytes]:
    separator = b"\r\n\r\n" if b"\r\n\r\n" in data else b"\n\n"
    header_bytes, found, payload = data.partition(separator)
    start_line, *lines = re.split("\r?\n", repaired(header_bytes if found else b""))
    headers: dict[str, str] = {}
    for name, colon, value in (line.partition(": ") for line in lines):
        if colon:
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return start_line, headers, payload


def parse_record(record: bytes) -> dict:
    warc_line, warc_headers, payload = _parse_header_block(record)
    status_line, http_headers, body = _parse_header_block(payload)
    if is_digits(warc_headers.get("Content-Length", "")):
        body = payload[len(payload) - len(body) : int(warc_headers["Content-Length"])]
    tokens = (
        status_line.split(" ")
        if status_line.startswith("HTTP/") and " " in status_line
        else ["", ""]
    )
    return {
        "record": record,
        "warc_version": warc_line[5:] if warc_line.startswith("WARC/") else "",
        "warc": warc_headers,
        "http_version": tokens[0][5:],
        "http_status": (
            int(tokens[1]) if len(tokens[1]) == 3 and is_digits(tokens[1]) else 0
        ),
        "http": http_headers,
        "body": body,
    }


@dataclass
class Element:
    tag: str
    attributes: dict[str, str]
    ancestors: list["Element"]
    pieces: list[str] = field(default_factory=list)

    def fits(self, tag: str | None = None, **attributes: str) -> bool:
        return tag in (None, self.tag) and all(
            self.attributes.get(name) == value for name, value in attributes.items()
        )


class Document(HTMLParser):
    """HTML parser that collects all elements of a page in document order."""

    def __init__(self, html: str):
        super().__init__()
        self.elements: list[Element] = []
        self.open: list[Element] = []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.elements.append(Element(tag, dict(reversed(attrs)), list(self.open)))
        if tag not in ("br", "meta", "img", "link", "hr", "input"):
            self.open.append(self.elements[-1])

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.open) if element.tag == tag
        ]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        if not any(element.tag in ("script", "style") for element in self.open[-1:]):
            for element in self.open:
                element.pieces.append(data)

    def text(self, selector: dict, inside: dict | None = None) -> str | None:
        for element in self.elements:
            if element.fits(**selector) and (
                not inside
                or any(ancestor.fits(**inside) for ancestor in element.ancestors)
            ):
                return "".join(element.pieces).strip(" \t\n\v\f\r")
        return None
