"""Read the blocks of a published index, stopping early once a lookup is satisfied.

Spark passes the blocks of a key range to its tasks in order, and filters, collapses and limits their lines itself.
Each task only counts matching rows to detect when the lookup is guaranteed to be satisfied, then skips its remaining
blocks.
"""

import gzip
import heapq
import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from capturelake.functions.guarded_patterns import (
    SECONDS_PER_TEXT,
    make_timeout_matcher,
)
from capturelake.schemas import CDX_FIELDS

_FIELD_POSITIONS = {
    name: position
    for position, names in enumerate(CDX_FIELDS.items())
    for name in names
}
# The value that replaces a ``-`` placeholder in each field of a line.
_FIELD_DEFAULTS = ("-", "-", "-", None, "0", None, "0")
_TIMESTAMP_POSITION = _FIELD_POSITIONS["timestamp"]


def make_block_reader(root_uri: str) -> Callable[[dict], list[str]]:
    """Return a function that reads a block's lines given its row in the block directory."""
    file_system, base_path = FileSystem.from_uri(root_uri)

    def read_block_lines(block: dict) -> list[str]:
        with file_system.open_input_file(f"{base_path}/{block['filename']}") as file:
            return (
                gzip.decompress(
                    file.read_at(block["block_length"], block["block_offset"])
                )
                .decode()
                .split("\n")[:-1]
            )

    return read_block_lines


def make_block_lookup_udf(root_uri: str) -> Callable[..., Column]:
    """Build a UDF that returns the lines for a block directory row, or none if earlier blocks satisfy the lookup.

    The lookup is a JSON object with ``prefixes``, ``least_time``, ``greatest_time``, ``filters``, ``collapses``,
    ``latest`` and ``depth``. Blocks must arrive in line order, or by descending ``greatest_time`` for a ``latest``
    lookup without collapses.
    """

    @arrow_udf("array<string>")
    def read_blocks(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        read_block_lines = make_block_reader(root_uri)
        counter = None
        for blocks, lookups in batches:
            for block in blocks.to_pylist():
                counter = counter or _LookupRowCounter(json.loads(lookups[0].as_py()))
                lines = (
                    [] if counter.is_answered_before(block) else read_block_lines(block)
                )
                counter.add(lines)
                yield pa.array([lines], pa.list_(pa.string()))

    # The UDF's result depends on earlier rows, so Spark must not re-evaluate it or optimize away the preceding sort.
    return read_blocks.asNondeterministic()


class _LookupRowCounter:
    """Tracks a lower bound on the number of lookup result rows in the lines read so far."""

    def __init__(self, lookup: dict):
        self._lookup = lookup
        self._matches = make_timeout_matcher(SECONDS_PER_TEXT)
        self._collapses = [
            (_FIELD_POSITIONS[collapse["field"]], collapse["length"])
            for collapse in lookup.get("collapses", ())
        ]
        # Require one extra row per collapse: a task's first row may duplicate the previous task's last row.
        self._needed = lookup.get("depth", float("inf")) + len(self._collapses)
        self._found = 0
        self._last_values = {}
        self._newest = []

    def is_answered_before(self, block: dict) -> bool:
        if self._found < self._needed:
            return False
        is_older = not self._collapses and all(
            block["greatest_time"] < timestamp for timestamp in self._newest[:1]
        )
        return is_older or not self._lookup.get("latest")

    def add(self, lines: list[str]) -> None:
        prefixes = tuple(self._lookup["prefixes"])
        for line in lines if self._needed < float("inf") else ():
            fields = [
                default if field == "-" else field
                for field, default in zip(line.split(" "), _FIELD_DEFAULTS)
            ]
            if (
                line.startswith(prefixes)
                and self._is_selected(fields)
                and self._survives(fields)
            ):
                self._found += 1
                if self._lookup.get("latest"):
                    (
                        heapq.heappush
                        if self._found <= self._needed
                        else heapq.heappushpop
                    )(self._newest, fields[_TIMESTAMP_POSITION])

    def _is_selected(self, fields: list[str | None]) -> bool:
        if (
            not self._lookup.get("least_time", "")
            <= fields[_TIMESTAMP_POSITION]
            <= self._lookup.get("greatest_time", "~")
        ):
            return False
        for predicate in self._lookup.get("filters", ()):
            value = fields[_FIELD_POSITIONS[predicate["field"]]]
            operand = predicate["operand"]
            is_match = value is not None and (
                self._matches(operand, value)
                if "regex" in predicate["op"]
                else value == operand
            )
            if is_match is None:
                self._needed = float("inf")
            if value is None or is_match != (predicate["op"] in ("eq", "regex")):
                return False
        return True

    def _survives(self, fields: list[str | None]) -> bool:
        for collapse_index, (position, prefix_length) in enumerate(self._collapses):
            collapse_key = [fields[position] and fields[position][:prefix_length]]
            if self._last_values.get(collapse_index) == collapse_key:
                return False
            self._last_values[collapse_index] = collapse_key
        return True
