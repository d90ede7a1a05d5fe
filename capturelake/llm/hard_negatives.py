"""Hard negative mining for contrastive training: find rows of other labels that score almost as high as a positive.

The search is exact. Vectors are quantised to integers, anchors and candidates are hash-partitioned by id into blocks of
bounded size, and the anchor blocks are cross-joined with the candidate blocks. Each block pair is multiplied tile by
tile with Strassen's algorithm, and the scores feed top-k heaps. Tasks emit only the heap entries, which are then merged
per anchor. The first pass finds the positives, whose scores define the ranges the second pass searches for negatives.

Block sizes are unaffected by label skew or duplicate vectors. The cost is O(anchors * candidates).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from capturelake.llm.score_heaps import ScoreHeaps
from capturelake.llm.strassen import inner_products
from capturelake.operators.relational import top_n_per_key
from capturelake.session import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

_TRIPLET_COLUMNS = (
    "anchor_id",
    "positive_id",
    "positive_score",
    "negative_id",
    "negative_score",
)
_SCORE_LIMITS = np.iinfo(np.int64)


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining.

    Each vector component ``x`` is quantised to ``floor(scale * x)``. An anchor gets up to ``positives`` positives, each
    with up to ``negatives`` negatives scoring between ``low_percent`` and ``high_percent`` of the positive's score.
    ``block_values`` is the approximate maximum number of components per block, and ``tile`` is the number of anchors
    and candidates multiplied at once. These last two settings do not affect the result.
    """

    scale: int = 256
    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    block_values: int = 2**21
    tile: tuple[int, int] = (256, 512)

    def __post_init__(self) -> None:
        if (
            min(
                self.scale,
                self.positives,
                self.negatives,
                self.block_values,
                *self.tile,
            )
            < 1
        ):
            raise ValueError("The scale, the counts and the sizes must be positive")
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError(
                "The window must lie between 0 and 100 percent of a positive's score"
            )


class _Block(NamedTuple):
    """A block of rows as NumPy arrays. The anchors and candidates of a block pair share one label encoding."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def rows(self, start: int, stop: int) -> "_Block":
        return _Block(*(values[start:stop] for values in self))


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return (anchor, positive, negative) triplets with their ids, the negative's 1-based ``rank`` and both scores.

    The input needs an integer ``vec_id``, an ``embedding`` and a ``label``; only ``is_anchor`` uses other columns.
    Scores are integer inner products with the anchor, ranked in descending order with ties broken by the smaller id.
    Positives are the top rows with the anchor's label, excluding the anchor itself. Negatives are the top rows with
    other labels within the positive's score range. A positive with no negatives, e.g. one scoring below 0, is dropped.

    Rows with a null id, label or vector, or with a null or non-finite component, are ignored. Shorter vectors,
    including empty ones, are zero-padded. Rows are deduplicated by id, keeping the minimum by label (as a string) and
    then by vector. Empty input gives empty output. Raises ``ValueError`` if scores could overflow 64 bits.
    """
    squared_norm = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    metric_exprs = (
        "count(1)",
        "count_if(is_anchor)",
        "max(size(vector))",
        f"max({squared_norm})",
    )
    quantised, metrics = materialize_with_metrics(
        _quantise_embeddings(embeddings, is_anchor, config.scale), *metric_exprs
    )
    row_count, anchor_count, dimensions, max_score = (value or 0 for value in metrics)
    if max_score >= 2**62:
        raise ValueError(
            f"Scores of up to {max_score:.3g} do not fit 64 bits; scale the vectors down"
        )

    block_rows = max(config.block_values // max(dimensions, 64), 1)
    anchor_blocks = max(-(-anchor_count // block_rows), 1)
    cores = embeddings.sparkSession.sparkContext.defaultParallelism
    grid = anchor_blocks, max(-(-row_count // block_rows), -(-cores // anchor_blocks))
    anchors = quantised.filter("is_anchor").drop("is_anchor")
    candidates = quantised.drop("is_anchor")

    block_positives = _search_block_pairs(
        anchors,
        candidates,
        grid,
        lambda *blocks: _find_positives(*blocks, config),
        _TRIPLET_COLUMNS[:3],
    )
    top_positives = top_n_per_key(
        block_positives,
        ["anchor_id"],
        ["-positive_score", "positive_id"],
        config.positives,
        "place",
    )
    positives = top_positives.groupBy(col("anchor_id").alias("vec_id")).agg(
        collect_list(struct("positive_id", "positive_score")).alias("positives")
    )
    anchors_with_positives = materialize(anchors.join(positives, "vec_id"))
    block_negatives = _search_block_pairs(
        anchors_with_positives,
        candidates,
        grid,
        lambda *blocks: _find_negatives(*blocks, config),
        _TRIPLET_COLUMNS,
    )
    ranked = top_n_per_key(
        block_negatives,
        _TRIPLET_COLUMNS[:2],
        ["-negative_score", "negative_id"],
        config.negatives,
        "rank",
    )
    return ranked.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    is_finite = "forall(embedding, x -> abs(double(x)) < double('infinity'))"
    valid = embeddings.filter(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite}"
    )
    vector = expr(f"transform(embedding, x -> floor({scale} * double(x))) AS vector")
    row = struct(
        col("label").cast("string"),
        vector,
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    keyed = valid.select(col("vec_id").cast("bigint"), row.alias("row"))
    deduplicated = (
        keyed.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")
    )
    return deduplicated.toDF("vec_id", "label", "vector", "is_anchor")


def _search_block_pairs(
    anchors: DataFrame,
    candidates: DataFrame,
    grid: tuple[int, int],
    search: Callable[[pa.Table, pa.Table], Iterator[np.ndarray]],
    output_columns: tuple[str, ...],
) -> DataFrame:
    """Apply ``search`` to every pair of anchor and candidate blocks and return its results as ``output_columns``."""
    # Block pairs are small but compute-heavy, so fix the partition count to stop Spark from coalescing by size.
    num_partitions = min(
        grid[0] * grid[1], 16 * get_shuffle_partitions(anchors.sparkSession)
    )

    def partition_by_pair(df: DataFrame, axis: int) -> DataFrame:
        block_ids = [
            explode(sequence(lit(0).cast("bigint"), lit(count - 1))) for count in grid
        ]
        block_ids[axis] = pmod(xxhash64("vec_id"), grid[axis])
        replicated = df.select(
            "*", block_ids[0].alias("down"), block_ids[1].alias("across")
        )
        # Both sides may derive from the same DataFrame, so re-alias the columns to avoid ambiguous references.
        aliased_columns = (col(name).alias(name) for name in df.columns)
        return replicated.select(
            *aliased_columns, expr(f"down * {grid[1]} + across AS pair")
        ).repartition(num_partitions, "pair")

    def search_pair(left: pa.Table, right: pa.Table) -> pa.Table:
        results = [
            np.empty((len(output_columns), 0), np.int64),
            *(search(left, right) if len(left) and len(right) else ()),
        ]
        return pa.table(
            list(np.concatenate(results, axis=1)), names=list(output_columns)
        )

    schema = ", ".join(f"{name} bigint" for name in output_columns)
    return (
        partition_by_pair(anchors, 0)
        .groupBy("pair")
        .cogroup(partition_by_pair(candidates, 1).groupBy("pair"))
        .applyInArrow(search_pair, schema)
    )


def _as_blocks(*tables: pa.Table) -> list[_Block]:
    labels = pc.unique(
        pa.concat_arrays([table["label"].combine_chunks() for table in tables])
    ).sort()
    dimensions = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() for table in tables
    )

    def as_block(table: pa.Table) -> _Block:
        label_codes = pc.index_in(table["label"], labels).to_numpy()
        return _Block(
            table["vec_id"].to_numpy(),
            label_codes,
            _to_padded_matrix(table["vector"], dimensions),
        )

    return list(map(as_block, tables))


def _to_padded_matrix(
    lists: pa.ChunkedArray, width: int, field: str | None = None
) -> np.ndarray:
    """Convert lists of integers, or one field of lists of structs, to a zero-padded matrix with one row per list."""
    values = pc.list_flatten(lists)
    matrix = np.zeros((len(lists), width), np.int64)
    has_value = np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]
    matrix[has_value] = (pc.struct_field(values, field) if field else values).to_numpy()
    return matrix


def _iter_score_tiles(
    anchors: _Block, candidates: _Block, width: int
) -> Iterator[tuple[int, _Block, np.ndarray]]:
    """Yield the offset, rows and scores of each consecutive tile of ``width`` candidates."""
    for offset in range(0, len(candidates.ids), width):
        tile = candidates.rows(offset, offset + width)
        yield offset, tile, inner_products(anchors.vectors, tile.vectors)


def _find_positives(
    left: pa.Table, right: pa.Table, config: MiningConfig
) -> Iterator[np.ndarray]:
    """Yield each anchor's top positives. Sorting by label limits each anchor tile to candidates in its label range."""
    sort_keys, (height, width) = [
        ("label", "ascending"),
        ("vec_id", "ascending"),
    ], config.tile
    all_anchors, all_candidates = _as_blocks(
        left.sort_by(sort_keys), right.sort_by(sort_keys)
    )
    for start in range(0, len(left), height):
        anchors = all_anchors.rows(start, start + height)
        candidates = all_candidates.rows(
            *np.searchsorted(all_candidates.labels, anchors.labels[[0, -1]] + [0, 1])
        )
        heaps = ScoreHeaps(
            *(
                np.full(len(anchors.ids), bound)
                for bound in (_SCORE_LIMITS.min, _SCORE_LIMITS.max)
            ),
            config.positives,
        )
        for offset, tile, scores in _iter_score_tiles(anchors, candidates, width):
            heaps.offer(
                scores,
                (anchors.labels[:, None] == tile.labels)
                & (anchors.ids[:, None] != tile.ids),
                offset,
            )
        anchor_idx, scores, candidate_idx = heaps.entries()
        yield np.stack([anchors.ids[anchor_idx], candidates.ids[candidate_idx], scores])


def _find_negatives(
    left: pa.Table, right: pa.Table, config: MiningConfig
) -> Iterator[np.ndarray]:
    """Yield the top negatives, using one heap per (anchor, positive). An anchor's heaps share each score tile."""
    (all_anchors, candidates), (height, width) = (
        _as_blocks(left, right.sort_by("vec_id")),
        config.tile,
    )
    for start in range(0, len(left), height):
        anchors, positives = (
            all_anchors.rows(start, start + height),
            left["positives"][start : start + height],
        )
        positive_ids, positive_scores = (
            _to_padded_matrix(positives, config.positives, field).T
            for field in _TRIPLET_COLUMNS[1:3]
        )
        is_missing = (
            np.arange(config.positives)[:, None]
            >= pc.list_value_length(positives).to_numpy()
        )
        lower_bounds = np.where(
            is_missing,
            _SCORE_LIMITS.max,
            -_percent_of(-positive_scores, config.low_percent),
        )
        heaps_by_positive = [
            ScoreHeaps(*bounds, config.negatives)
            for bounds in zip(
                lower_bounds, _percent_of(positive_scores, config.high_percent)
            )
        ]
        for offset, tile, scores in _iter_score_tiles(anchors, candidates, width):
            labels_differ = anchors.labels[:, None] != tile.labels
            for heaps in heaps_by_positive:
                heaps.offer(scores, labels_differ, offset)
        for positive_idx, heaps in enumerate(heaps_by_positive):
            anchor_idx, scores, candidate_idx = heaps.entries()
            triplets = (
                anchors.ids[anchor_idx],
                positive_ids[positive_idx, anchor_idx],
                positive_scores[positive_idx, anchor_idx],
                candidates.ids[candidate_idx],
                scores,
            )
            yield np.stack(triplets)


def _percent_of(scores: np.ndarray, percent: int) -> np.ndarray:
    """Return ``percent`` percent of each score, rounded down, without intermediate overflow."""
    quotient, remainder = np.divmod(scores, 100)
    return quotient * percent + remainder * percent // 100
