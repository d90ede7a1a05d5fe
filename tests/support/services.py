"""A stub transport with canned responses, so tests run without network access."""

import sys
from dataclasses import dataclass
from pathlib import Path

from pyspark import cloudpickle

from capturelake.sources.transport import ByteRange, FetchError

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class StubTransport:
    """Serves responses from ``answers``, keyed by URL prefix, and appends every request to the ``log`` file."""

    answers: dict[str, bytes]
    log: Path

    def __call__(self, url: str, byte_range: ByteRange | None, seconds: float) -> bytes:
        with self.log.open("a") as log:
            log.write(url + "\n")
        for prefix, content in self.answers.items():
            if url.startswith(prefix):
                return (
                    content[byte_range[0] : sum(byte_range)] if byte_range else content
                )
        raise FetchError("HTTP 404 Not Found")

    def requests(self) -> list[str]:
        return self.log.read_text().splitlines() if self.log.exists() else []
