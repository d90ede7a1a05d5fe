"""Near-duplicate detection: cluster documents whose SimHash fingerprints are close, directly or transitively.

Only distinct fingerprints are searched, so exact duplicates add no search cost. Fingerprints are bucketed by Golay
key, which produces no false negatives, and candidates are verified by Hamming distance within each bucket. Hot keys
are split into tiles across tasks. Each task emits one edge per fingerprint instead of all matching pairs, and
connected components merges the results.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, pmod, xxhash64
from xxhash import xxh64_intdigest

from capturelake.llm.batches import map_texts, run_bounds
from capturelake.llm.corpus import wrap_in_struct
from capturelake.llm.golay import MAX_DISTANCE, GolayHasher
from capturelake.operators.graphs import connected_components
from capturelake.operators.relational import splittable_join
from capturelake.session import materialize, get_shuffle_partitions

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 60_000
# Target number of fingerprints sampled per full tile when detecting hot keys.
_SAMPLED_PER_TILE = 32


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash as a bigint, setting each bit that is set in the XXH64 of more than half of the shingles.

    ASCII letters are lowercased first. Text shorter than ``shingle_words`` is one shingle; null or blank text yields 0.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle holds at least one word: {shingle_words}")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        buffer = b"".join(
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return pa.array(np.frombuffer(buffer, np.int64))

    return map_texts(text, lambda: fingerprint_batch, "bigint")


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null and blank texts are clustered like any other text, and duplicate rows are preserved. ``component_id`` is null
    only if every id in the component is null.
    """
    members = _with_components(documents, shingle_words, max_distance)
    return members.selectExpr(
        "identity.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the row with the smallest id per :func:`find_near_duplicates` component, dropping exact copies too."""
    members = _with_components(documents, shingle_words, max_distance)
    row_counts = members.groupBy("identity", expr("identity = first AS stays")).count()
    duplicates = materialize(
        row_counts.filter("NOT stays OR count > 1").select("identity", "stays")
    )

    rows = wrap_in_struct(documents).select("row", _row_key("row.doc_id", "row.text"))
    deduped = rows.join(duplicates, "identity", "left_anti")
    if not duplicates.filter("stays").isEmpty():
        deduped = deduped.unionByName(
            rows.join(
                duplicates.filter("stays"), "identity", "left_semi"
            ).dropDuplicates(["identity"])
        )
    return deduped.select("row.*")


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, tile_size: int = 1024
) -> DataFrame:
    """Return each distinct ``fingerprint`` within Hamming distance ``max_distance`` of another, with its ``component``.

    A component is labelled by its smallest fingerprint. Each task compares about twice ``tile_size`` fingerprints of
    one key at a time; the tile size does not affect the result.
    """
    if not (0 <= max_distance <= MAX_DISTANCE and tile_size > 0):
        raise ValueError(
            f"The distance must be from 0 to {MAX_DISTANCE} bits, and the tile size positive"
        )
    tiles = _assign_tiles(fingerprints.select("fingerprint").dropna(), tile_size)
    partitioned = tiles.repartition("key", "tile").sortWithinPartitions("key", "tile")
    edges = partitioned.mapInArrow(
        partial(_verify_candidates, max_distance), "source bigint, target bigint"
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bit_counts, total = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        total += len(batch)
    return np.packbits(2 * bit_counts > total).tobytes()


def _row_key(doc_id: str, text: str) -> Column:
    """Build a non-null key that only duplicate rows share. It sorts by id, nulls last."""
    return expr(
        f"struct(isnull({doc_id}) AS unnamed, {doc_id} AS doc_id, xxhash64({text}) AS text_hash) AS identity"
    )


def _with_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``identity`` and ``fingerprint``, with the smallest identity in its component as ``first``."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    members = materialize(documents.select(_row_key("doc_id", "text"), fingerprint))
    groups = members.groupBy("fingerprint").agg(
        F.min("identity").alias("first"), count("*").alias("size")
    )
    linked = groups.join(
        link_fingerprints(members, max_distance), "fingerprint", "left"
    )
    duplicates = linked.filter("size > 1 OR component IS NOT NULL")
    duplicates = materialize(
        duplicates.selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )

    representatives = duplicates.groupBy("component").agg(F.min("first").alias("first"))
    labelled = splittable_join(duplicates.drop("first"), representatives, ["component"])
    return splittable_join(members, labelled, ["fingerprint"], "left").selectExpr(
        "identity", "fingerprint", "coalesce(first, identity) AS first"
    )


def _assign_tiles(fingerprints: DataFrame, tile_size: int) -> DataFrame:
    """Return ``key``, ``tile`` and ``fingerprint`` rows such that any two fingerprints with the same key share a tile.

    The fingerprints of a hot key are hash-partitioned into parts, with one tile for each pair of parts.
    """
    hasher = GolayHasher()

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, row_indices = hasher.keys(batch["fingerprint"].to_numpy())
            yield pa.record_batch(
                {"key": keys, "fingerprint": batch["fingerprint"].take(row_indices)}
            )

    def explode_keys(df: DataFrame) -> DataFrame:
        # The row count grows about 50x here, so the small input partitions must not be coalesced.
        partitioned = df.distinct().repartition(
            get_shuffle_partitions(df.sparkSession), xxhash64("fingerprint")
        )
        return partitioned.mapInArrow(add_keys, "key bigint, fingerprint bigint")

    sample_modulus = max(tile_size // _SAMPLED_PER_TILE, 1)
    sampled = (
        explode_keys(
            fingerprints.filter(
                f"pmod(xxhash64('sample', fingerprint), {sample_modulus}) = 0"
            )
        )
        .groupBy("key")
        .count()
    )
    hot_keys = materialize(
        sampled.selectExpr(
            "key", f"ceil(count * {sample_modulus / tile_size}D) AS parts"
        ).filter("parts > 2")
    )

    with_parts = splittable_join(explode_keys(fingerprints), hot_keys, ["key"], "left")
    other_parts = "filter(sequence(0, parts - 1), other -> other != part)"
    tiles = f"transform({other_parts}, other -> least(part, other) * parts + greatest(part, other))"
    return with_parts.withColumn(
        "part", pmod(xxhash64("fingerprint"), col("parts"))
    ).selectExpr("key", f"explode(coalesce({tiles}, array(0L))) AS tile", "fingerprint")


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the verified edges of each tile, buffering a batch's last tile because it may continue in the next."""
    pending = np.empty((3, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack(
            [
                pending,
                [batch[name].to_numpy() for name in ("key", "tile", "fingerprint")],
            ]
        )
        bounds = run_bounds(rows[0], rows[1])[:-1]
        yield _find_spanning_edges(rows[2, : bounds[-1]], bounds, max_distance)
        pending = rows[:, bounds[-1] :]
    yield _find_spanning_edges(
        pending[2], np.array([0, pending.shape[1]]), max_distance
    )


def _find_spanning_edges(
    fingerprints: np.ndarray, bounds: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs within each tile and link each fingerprint to the smallest one in its local component."""
    sizes = np.diff(bounds)
    fingerprints = fingerprints[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    tile_ends = np.repeat(np.cumsum(sizes), sizes)
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(distinct))
    rows = np.arange(len(fingerprints))
    for offset in range(1, sizes.max(initial=0)):
        rows = rows[rows + offset < tile_ends[rows]]
        matches = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        roots = _union_sets(roots, nodes[matches], nodes[matches + offset])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"source": distinct[non_roots], "target": distinct[roots[non_roots]]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each node pair (union-find), where ``roots`` maps each node to the smallest node in its set."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
