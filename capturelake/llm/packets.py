"""Group small records by key, batching them into binary packets because Spark's row overhead exceeds the record size.

A *record* is a row of unsigned 64-bit integers. The leading bits of its key determine its group, and there are enough
groups for each to fit in one task. Each shuffle resolves at most 14 of those bits and takes the rest from the sender.
This keeps packets from shrinking to single records as the corpus grows: one shuffle handles 8 billion records, and two
handle over 100 trillion. Records are combined map-side before every shuffle, so a group receives a hot key only once
per sender.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from capturelake.llm.batches import run_bounds

PACKET_SCHEMA = "group bigint, packet binary"

_MIN_PACKET_RECORDS = 256

RecordFunction = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class GroupSizes:
    """Shuffle sizing limits: the approximate maximum ``records`` per task and the fan-out per sender."""

    records: int = 2**19
    fan_out_bits: int = 14

    def steps(self, total_records: int, cores: int) -> tuple[int, ...]:
        """Return the cumulative number of group id bits resolved after each shuffle of ``total_records`` records.

        Plans at least one group per core, unless that would make the packets too small.
        """
        parallelism = min(cores, math.isqrt(total_records // _MIN_PACKET_RECORDS))
        bits = (max(-(-total_records // self.records), parallelism, 2) - 1).bit_length()
        num_shuffles = -(-bits // self.fan_out_bits)
        return tuple(bits * step // num_shuffles for step in range(1, num_shuffles + 1))


@dataclass(frozen=True)
class Grouping:
    """Groups records of ``width`` integers by a uniformly distributed ``key``.

    ``combine`` must aggregate the records and sort them by that key.
    """

    width: int
    key: RecordFunction
    combine: RecordFunction
    steps: tuple[int, ...]

    def packets(
        self, records: np.ndarray, sender_id: int, step: int = 0
    ) -> pa.RecordBatch:
        """Combine the records and serialize them as :data:`PACKET_SCHEMA` rows.

        The low bits of ``sender_id`` should differ between calls.
        """
        records, unresolved_bits = (
            self.combine(records),
            self.steps[-1] - self.steps[step],
        )
        prefixes = (self.key(records) >> np.uint64(64 - self.steps[step])).astype(
            np.int64
        )
        bounds = run_bounds(prefixes) if len(records) else np.zeros(1, np.int64)
        # Transpose into byte planes so that bytes shared by a packet's records compress well.
        packets = (
            records[start:stop].view(np.uint8).T.tobytes()
            for start, stop in pairwise(bounds)
        )
        group_ids = (
            prefixes[bounds[:-1]] << unresolved_bits | sender_id % 2**unresolved_bits
        )
        return pa.record_batch(
            {"group": group_ids, "packet": pa.array(packets, pa.binary())}
        )

    def apply(
        self,
        packets: DataFrame,
        finalize: Callable[[np.ndarray, int], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Run the shuffles, then call ``finalize`` with each group's combined records and group id."""
        for step in range(1, len(self.steps)):
            packets = self._per_group(
                packets, partial(self.packets, step=step), PACKET_SCHEMA
            )
        return self._per_group(
            packets,
            lambda records, group_id: finalize(self.combine(records), group_id),
            schema,
        )

    def _per_group(
        self,
        packets: DataFrame,
        convert: Callable[[np.ndarray, int], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        def process_group(group: pa.Table) -> pa.Table:
            planes = [
                np.frombuffer(packet.as_buffer(), np.uint8)
                for packet in group["packet"]
            ]
            merged = np.concatenate(
                [part.reshape(8 * self.width, -1) for part in planes], axis=1
            )
            return pa.table(
                convert(merged.T.copy().view(np.uint64), group["group"][0].as_py())
            )

        return packets.groupBy("group").applyInArrow(process_group, schema)
