"""Aggregate counts of 64-bit keys across a corpus and return the global counts to each block.

Each block range-partitions its sorted keys and sends each range, with its local counts, to a *reducer* (the ``desk``
column), which sums the counts and responds to every *requester* (the ``asker`` column). Keys are shuffled as one array
per requester and reducer, so a hot key costs one entry per requester. Keys are delta-encoded, and deltas and counts are
packed to the smallest byte width that fits.

A reducer serves a *band*, a bounded group of requesters. With several bands, reducers forward their partial sums to the
next tier in the same way, as in a tree aggregation. This keeps each reducer's group bounded and the arrays long,
regardless of corpus size or key skew. The tier layout never affects the counts.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from capturelake.llm.batches import (
    sizes_to_bounds,
    pack_integers,
    run_bounds,
    unpack_integers,
)
from capturelake.session import materialize

REQUEST_SCHEMA = "asker bigint, desk bigint, size bigint, first_key bigint, gaps binary, counts binary"

_RESPONSE_SCHEMA = (
    "asker bigint, desk bigint, size bigint, counts binary, distinct_seen bigint"
)
_KEYS_PER_REDUCER = 500_000


class Tier(NamedTuple):
    """One level of the aggregation tree, with one reducer per key range in each band."""

    bands: int
    ranges: int

    def questions(
        self, requester_id: int, band_key: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Build the request rows for sorted, distinct keys. ``band_key`` determines the band."""
        range_ids = (keys >> np.uint64(32)).astype(np.int64) * self.ranges >> 32
        bounds = run_bounds(range_ids)
        starts = bounds[:-1]
        deltas = np.diff(keys, prepend=keys[0])
        deltas[starts] = 0
        return pa.record_batch(
            {
                "asker": np.full(len(starts), requester_id),
                "desk": band_key % self.bands * self.ranges + range_ids[starts],
                "size": np.diff(bounds),
                "first_key": keys[starts].view(np.int64),
                "gaps": pack_integers(deltas, bounds),
                "counts": pack_integers(counts, bounds),
            }
        )


def plan_tiers(blocks: int, keys: int, fan_in: int, least_desks: int) -> list[Tier]:
    """Plan aggregation tiers ending in a single band, with at most about ``fan_in`` requesters per reducer."""
    if fan_in < 2:
        raise ValueError(f"A desk serves at least two askers: {fan_in}")
    num_bands = max(-(-blocks // fan_in), 1)
    num_reducers = max(keys // _KEYS_PER_REDUCER, least_desks)
    upper_tiers = (
        plan_tiers(num_bands, keys, fan_in, least_desks) if num_bands > 1 else []
    )
    return [Tier(num_bands, -(-num_reducers // num_bands)), *upper_tiers]


def resolve_count_requests(requests_df: DataFrame, tiers: Sequence[Tier]) -> DataFrame:
    """Return each first-tier request's ``asker``, ``desk`` and ``size`` with the global ``counts`` of its keys.

    Summing ``distinct_seen`` over all rows gives the number of keys with a nonzero global count.
    """

    def respond(requests: pa.Table) -> pa.Table:
        _, inverse, totals = _sum_counts_by_key(requests)
        return _build_responses(requests, totals[inverse], np.count_nonzero(totals))

    def forward_requests(requests: pa.Table) -> pa.Table:
        keys, _, partial_sums = _sum_counts_by_key(requests)
        reducer_id = requests["desk"][0].as_py()
        return pa.table(
            tiers[1].questions(
                reducer_id, reducer_id // tiers[0].ranges, keys, partial_sums
            )
        )

    def relay_responses(requests: pa.Table, totals: pa.Table) -> pa.Table:
        _, inverse, _ = _sum_counts_by_key(requests)
        return _build_responses(
            requests,
            counts_in_key_order(totals)[inverse],
            totals["distinct_seen"].to_numpy().sum(),
        )

    by_reducer = requests_df.groupBy("desk")
    if len(tiers) == 1:
        return materialize(by_reducer.applyInArrow(respond, _RESPONSE_SCHEMA))
    totals_df = resolve_count_requests(
        by_reducer.applyInArrow(forward_requests, REQUEST_SCHEMA), tiers[1:]
    )
    return materialize(
        by_reducer.cogroup(totals_df.groupBy("asker")).applyInArrow(
            relay_responses, _RESPONSE_SCHEMA
        )
    )


def counts_in_key_order(responses: pa.Table) -> np.ndarray:
    """Decode a single requester's responses into one count per key, in key order."""
    return _decode_counts(responses.sort_by("desk"))


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the inverse indices that map each input hash to them.

    Sorting values is much faster than argsort, so each index is packed into the low bits of its hash. Only hashes with
    equal high bits can end up out of order, and a merge sort fixes those in about one pass.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    sorted_keys = keys[order]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        order = order[np.argsort(sorted_keys, kind="stable")]
        sorted_keys = keys[order]
    is_first = np.ones(len(keys), bool)
    inverse = np.empty(len(keys), np.int32)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_keys[is_first], inverse


def _decode_keys(requests: pa.Table) -> np.ndarray:
    """Decode delta-encoded keys. The cumulative sum may overflow, but rebasing on each first key cancels that out."""
    sizes = requests["size"].to_numpy()
    sums = np.cumsum(unpack_integers(requests["gaps"].combine_chunks(), sizes))
    return sums + np.repeat(
        requests["first_key"].to_numpy().view(np.uint64)
        - sums[sizes_to_bounds(sizes)[:-1]],
        sizes,
    )


def _decode_counts(table: pa.Table) -> np.ndarray:
    return unpack_integers(
        table["counts"].combine_chunks(), table["size"].to_numpy()
    ).view(np.int64)


def _sum_counts_by_key(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a reducer's distinct keys, the inverse index of each requested key, and the summed count per key."""
    keys, inverse = distinct_keys(_decode_keys(requests))
    return (
        keys,
        inverse,
        np.bincount(inverse, _decode_counts(requests)).astype(np.int64),
    )


def _build_responses(
    requests: pa.Table, counts: np.ndarray, distinct_seen: int
) -> pa.Table:
    return pa.table(
        {
            "asker": requests["asker"],
            "desk": requests["desk"],
            "size": requests["size"],
            "counts": pack_integers(
                counts, sizes_to_bounds(requests["size"].to_numpy())
            ),
            "distinct_seen": np.pad([distinct_seen], (0, len(requests) - 1)),
        }
    )
