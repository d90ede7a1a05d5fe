"""Mixing sources to target weights with built-in functions alone.

Every document has a fixed pseudo-random draw. A source is taken whole as often as its target allows, and once more up
to a threshold on the draw. The threshold comes from a histogram of words by draw: only the bucket in which the budget
runs out is divided further, until one document is left in it. No document is sorted, and the mixes are nested: a
larger target takes all that a smaller one takes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    create_map,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    try_element_at,
    when,
    xxhash64,
)

from capturelake.llm.corpus import wrap_in_struct, group_key, word_count
from capturelake.operators.ordering import with_row_number
from capturelake.operators.relational import splittable_join
from capturelake.session import materialize

_DRAW_BITS, _BUCKET_BITS = 60, 12


@dataclass(frozen=True)
class MixConfig:
    """What to take: ``budget`` times the words of the corpus, shared among the sources by ``weight``.

    ``weight`` is an expression over a source's name ``source``, its words ``source_size`` and its ``source_rank`` by
    name, counted from 1 with null last. A null or negative weight counts as 0. No source is taken more than
    ``max_passes`` times; what it cannot give is shared again among the others.
    """

    weight: Column
    budget: float = 1.0
    max_passes: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_passes < 1:
            raise ValueError(
                "The budget cannot be negative, and at least one pass must be allowed"
            )

    def draw(self, doc_id: str, text: str) -> Column:
        """The text takes part, so that documents without an id, or with the same one, are still drawn apart."""
        return shiftrightunsigned(
            xxhash64(lit(self.seed), doc_id, text), 64 - _DRAW_BITS
        )


def named_weights(weights: Mapping[str, float]) -> Column:
    """Weights by source name. Other sources are left out."""
    return try_element_at(
        create_map(*(lit(part) for item in weights.items() for part in item)),
        col("source"),
    )


def rotating_weights(weights: Sequence[float]) -> Column:
    """Weights that are handed to the sources in turn, in the order of their names."""
    return get(
        lit([float(weight) for weight in weights]),
        ((col("source_rank") - 1) % len(weights)).cast("int"),
    )


def allocate_mix(documents: DataFrame, mix: MixConfig) -> DataFrame:
    """Per row: ``doc_id``, its ``size`` in words, its source's ``source_size`` and ``target``, and its ``copies``.

    The words taken from a source miss its target by half a document at most. A null text has size 0, a null source is
    a source of its own, and a source without words gives no copies. Rows that are equal in both id and text
    count as one document there: they share their draw, and so get equally many copies.
    """
    sizes = _compute_document_sizes(documents, mix)
    planned = splittable_join(sizes, _compute_quotas(sizes, mix), ["key"])
    return planned.select(
        "doc_id", "size", "source_size", "target", _copy_count().alias("copies")
    )


def mix_sources(documents: DataFrame, mix: MixConfig) -> DataFrame:
    """Each row as often as :func:`allocate_mix` says; copies keep their id. This is a filter on the scan."""
    draw = mix.draw("row.doc_id", "row.text")
    rows = wrap_in_struct(documents).select(
        "row", group_key("row.source").alias("key"), draw.alias("draw")
    )
    planned = splittable_join(
        rows, _compute_quotas(_compute_document_sizes(documents, mix), mix), ["key"]
    )
    return planned.select(
        "row", explode(array_repeat(lit(True), _copy_count()))
    ).select("row.*")


def _compute_document_sizes(documents: DataFrame, mix: MixConfig) -> DataFrame:
    return materialize(
        documents.select(
            "doc_id",
            col("source").cast("string"),
            group_key("source").alias("key"),
            mix.draw("doc_id", "text").alias("draw"),
            word_count("text").alias("size"),
        )
    )


def _copy_count() -> Column:
    return expr("int(passes + if(draw < threshold, 1, 0))")


def _compute_quotas(sizes: DataFrame, mix: MixConfig) -> DataFrame:
    """Per source: its target, as whole ``passes`` and the ``threshold`` of a last, partial one."""
    targets = _compute_targets(sizes, mix).withColumn(
        "passes", expr("floor(target / greatest(source_size, 1))")
    )
    remainders = targets.selectExpr(
        "key", "bigint(round(target - passes * source_size)) AS wanted"
    )
    return materialize(
        targets.join(_compute_thresholds(sizes, remainders), "key", "left")
    )


def _compute_targets(sizes: DataFrame, mix: MixConfig) -> DataFrame:
    """Raise the words per unit of weight until the sources below their ceiling take up the rest of the budget."""
    totals = materialize(
        sizes.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    )
    weight = greatest(mix.weight.cast("double"), lit(0.0))
    sources = materialize(
        with_row_number(totals, ["source"], "source_rank").select(
            "key", "source_size", weight.alias("weight")
        )
    )
    ceiling = col("source_size") * mix.max_passes
    rate = 0.0
    while True:
        is_full = ceiling <= col("weight") * rate
        words, settled, open_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_full, ceiling).otherwise(0)),
            F.sum(when(~is_full, col("weight"))),
        ).first()
        raised = (mix.budget * words - settled) / open_weight if open_weight else rate
        if raised <= rate:
            return sources.select(
                "key",
                "source_size",
                least(ceiling, col("weight") * rate).alias("target"),
            )
        rate = raised


def _compute_thresholds(sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """Per source with words still ``wanted``, the draw below which its documents come nearest to that many."""
    searches = remainders.filter("wanted > 0").selectExpr(
        "key", "wanted", "0L AS low", f"{1 << _DRAW_BITS} AS high"
    )
    found = []
    for shift in reversed(range(0, _DRAW_BITS, _BUCKET_BITS)):
        undecided = splittable_join(sizes, searches, ["key"]).filter(
            "draw BETWEEN low AND high"
        )
        if found:
            undecided = materialize(undecided.select("key", "draw", "size", "wanted"))
            sizes = undecided.drop("wanted")
        boundaries = materialize(_find_boundary_buckets(undecided, shift))
        found.append(
            boundaries.filter("low = high").selectExpr(
                "key", "low + int(2 * wanted >= size) AS threshold"
            )
        )
        searches = boundaries.filter("low < high").drop("size")
        if searches.isEmpty():
            break
    return reduce(DataFrame.unionByName, found)


def _find_boundary_buckets(undecided: DataFrame, shift: int) -> DataFrame:
    """Per source, the bucket in which the ``wanted`` words are reached, and how many of them are left for it."""
    histogram = undecided.groupBy("key", "wanted", shiftright("draw", shift)).agg(
        F.sum("size").alias("size"),
        F.min("draw").alias("low"),
        F.max("draw").alias("high"),
    )
    before = F.sum("size").over(Window.partitionBy("key").orderBy("low")) - col("size")
    left = histogram.select(
        "key", (col("wanted") - before).alias("wanted"), "size", "low", "high"
    )
    return left.filter("wanted BETWEEN 1 AND size")
