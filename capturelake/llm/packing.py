"""Pack tokenized pieces into as few training sequences as possible.

A single packing plan is computed from the corpus's length histogram, which has at most one row per possible length.
Pieces are then ranked within each length, and each rank maps to a slot in the plan.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    from_json,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from capturelake.llm.corpus import wrap_in_struct
from capturelake.llm.linear_grouping import Layout, plan_layouts
from capturelake.session import materialize

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "sequences",
    "first_sequence",
    "first_offset",
)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    groups: int = 512,
    small_fraction: float = 1 / 3,
    salt_size: int = 1_000,
    copies: int = 1,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, replacing any existing columns with those names.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length raises an
    error. Sequences are filled contiguously from offset 0, and duplicate rows each get their own position. If a piece
    has at most ``copies`` rows, they go to different sequences, so a model cannot copy one from another. Increasing
    ``groups`` reduces rounding but slows planning. Frequent lengths are salted into buckets of about ``salt_size``
    pieces for ranking.
    """
    if not (min(groups, salt_size, copies) > 0 and 0 < small_fraction < 1):
        raise ValueError(
            "Groups, salt size and copies must be positive, and the small share between 0 and 1"
        )
    rows = materialize(
        wrap_in_struct(pieces.drop("sequence_id", "offset")).selectExpr(
            "row", "bigint(row.length) AS length"
        )
    )
    histogram = dict(
        rows.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    # Safe to broadcast: like the layouts, the slot table's size is bounded by capacity and groups.
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(
            plan_layouts(histogram, capacity, groups, small_fraction, copies)
        )
    )
    candidates = _with_rank(rows, histogram, salt_size).join(broadcast(slots), "length")
    # Copies of a piece have consecutive ranks, and a layout assigns ranks to its sequences round-robin.
    return candidates.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) % sequences AS sequence_id",
        "first_offset + (rank - first_rank) DIV sequences * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``token_ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "doc_id", "token_ids"))).alias(
            "pieces"
        )
    )
    return grouped.selectExpr(
        "sequence_id",
        "aggregate(pieces.token_ids, binary(''), (joined, ids) -> concat(joined, ids)) AS token_ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _build_slot_table(layouts: list[Layout]) -> pa.Table:
    """Build one row per layout slot, with the range of per-length piece ranks assigned to it."""
    rows, next_rank, first_sequence = [], {}, 0
    for slots, num_sequences in layouts:
        offset = 0
        for length, count in slots:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + count * num_sequences
            rows.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    num_sequences,
                    first_sequence,
                    offset,
                )
            )
            offset += length * count
        first_sequence += num_sequences
    return pa.Table.from_struct_array(
        pa.array(rows, pa.struct([(name, pa.int64()) for name in _SLOT_COLUMNS]))
    )


def _with_rank(df: DataFrame, histogram: dict[int, int], salt_size: int) -> DataFrame:
    """Add a zero-based ``rank`` per length: the position within a salt bucket plus the row count of all lower salts."""
    salt_counts = [
        -(-histogram.get(length, 1) // salt_size)
        for length in range(max(histogram, default=0) + 1)
    ]
    num_salts = from_json(lit(str(salt_counts)), "array<bigint>")[col("length")]
    salted = df.withColumn("salt", pmod(xxhash64("row.doc_id", "row.piece"), num_salts))

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", (running_total - col("count")).alias("shift"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("row.doc_id", "row.piece")
    )
    return salted.join(offsets, ["length", "salt"]).select(
        "row", "length", (col("shift") + row_number - 1).alias("rank")
    )
