"""Rejecting documents whose statistics are far from what is usual for their language and source.

"Usual" is a minimum-covariance-determinant estimate, which junk cannot pull towards itself. Every document takes part
in it. A group that fits one block is estimated in one task. A larger one is dealt into blocks, and each step of the
same search surveys them all, so the size of a block changes no estimate.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expr,
    pmod,
    struct,
    when,
    xxhash64,
    zip_with,
)

from capturelake.llm import robust_covariance
from capturelake.llm.corpus import wrap_in_struct, group_key
from capturelake.llm.robust_covariance import (
    Ellipsoid,
    chi_square_quantile,
    minimum_covariance_determinant,
)
from capturelake.llm.text_statistics import text_statistics
from capturelake.operators.relational import splittable_join, with_column_once
from capturelake.session import materialize, materialize_with_metrics
from capturelake.storage import flat_map_rows

_WORDS = "(stats.n_words + 1)"
_CHARS = "(stats.word_chars + 1)"
_LINES = "(stats.n_lines + 2)"
# The coordinates of a document, each with what it is counted over. Its transform gives it a standard error of one half
# over the root of that count, and the error in a text of the corpus's typical size is its unit.
_FEATURES = (
    (f"ln({_CHARS} / {_WORDS}) / 2", _CHARS),
    (f"asin(sqrt(stats.n_symbols / {_CHARS}))", _CHARS),
    (f"asin(sqrt(stats.n_capitals / {_CHARS}))", _CHARS),
    (f"asin(sqrt(stats.n_letterless / {_WORDS}))", _WORDS),
    (f"asin(sqrt(stats.n_echoes / {_WORDS}))", _WORDS),
    (f"asin(sqrt(stats.n_dup_lines / {_LINES}))", _LINES),
    (f"asin(sqrt(stats.n_repeat_words / {_WORDS}))", _LINES),
)
_DIMENSIONS = len(_FEATURES)
# The groups that have estimates, from the widest.
_SCOPES = ((), ("row.lang",), ("row.lang", "row.source"))
# The surveys of so many large groups come to the driver at once, a quarter of a megabyte each.
_MAX_CONCURRENT_SEARCHES = 128


@dataclass(frozen=True)
class QualityRules:
    """When a document is rejected.

    It fails the base rule with fewer than ``min_words`` words, or with more than ``max_repeat_percent`` of them in
    repeated runs. Otherwise it is an outlier if it lies outside the ellipsoid that holds the share ``confidence`` of
    its group's estimated distribution. Estimates hold as long as the share ``coverage`` of a group is sound. That of
    a source leans on its language's, and that on the whole corpus's, the more the fewer different documents it has: by
    half at ``trusted_size``, and hardly at all from twice as many. A task holds about ``block_size`` documents at most.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    confidence: float = 0.9999
    coverage: float = 0.75
    trusted_size: int = 20
    block_size: int = 20_000

    def __post_init__(self) -> None:
        if not (
            0.5 <= self.coverage < 1
            and 0 < self.confidence < 1
            and min(self.trusted_size, self.block_size) > 0
        ):
            raise ValueError(
                "Coverage must lie in [0.5, 1) and confidence in (0, 1), and the sizes must be positive"
            )

    def base_failed(self) -> Column:
        words = col("stats.n_words")
        repeated = col("stats.n_repeat_words")
        return (words < self.min_words) | (
            100 * repeated > self.max_repeat_percent * words
        )


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Per row: ``doc_id``, the counts of ``text_statistics``, ``base_failed``, the Mahalanobis ``distance``, ``kept``.

    Null and blank texts have no words and fail the base rule; whatever fails it has a null distance. A null language
    or source is a group like any other. Repeated rows get the same verdict, and documents with equal statistics count
    once in the estimates, so that a mass of copies does not become the norm. A text that is shorter than is typical is
    measured less exactly, and its distance is lowered to match.
    """
    measured = _compute_statistics(documents)
    judged = _with_quality_flags(measured, *_compute_baselines(measured, rules), rules)
    return judged.select(
        "row.doc_id",
        "stats.*",
        rules.base_failed().alias("base_failed"),
        "distance",
        "kept",
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that :func:`judge_quality` keeps. Texts are measured a second time, so that none is shuffled."""
    norms = _compute_baselines(_compute_statistics(documents), rules)
    measured = with_column_once(
        wrap_in_struct(documents), "stats", text_statistics("row.text")
    )
    return _with_quality_flags(measured, *norms, rules).filter("kept").select("row.*")


def _compute_statistics(documents: DataFrame) -> DataFrame:
    row = expr("struct(doc_id, string(lang) AS lang, string(source) AS source) AS row")
    return materialize(documents.select(row, text_statistics("text").alias("stats")))


def _point(typical: dict[str, float]) -> Column:
    return array(
        *(
            expr(f"{transform} * {2 * typical[count] ** 0.5}D")
            for transform, count in _FEATURES
        )
    )


def _compute_baselines(
    measured: DataFrame, rules: QualityRules
) -> tuple[dict[str, float], DataFrame]:
    """The typical counts of a text, and for the ``scope`` of each source its ``centre`` and ``inverse`` scatter."""
    counts = (_WORDS, _CHARS, _LINES)
    scopes = array(*(group_key(*columns) for columns in _SCOPES))
    distinct = (
        measured.filter(~rules.base_failed())
        .select(scopes.alias("scopes"), "stats")
        .distinct()
    )
    distinct, means = materialize_with_metrics(
        distinct, *(f"nvl(round(exp(avg(ln({count})))), 1)" for count in counts)
    )
    typical = dict(zip(counts, means))
    fits = _fit_scopes(
        distinct.select(
            explode("scopes").alias("scope"), _point(typical).alias("point")
        ),
        rules,
    )

    sources = distinct.select("scopes").distinct()
    for level in range(len(_SCOPES)):
        of_level = fits.select("scope", struct("count", "fit").alias(f"level_{level}"))
        sources = splittable_join(
            sources.withColumn("scope", col("scopes")[level]), of_level, ["scope"]
        )

    def blend(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            centre, scatter = _blend_estimates(
                [row[f"level_{level}"] for level in range(len(_SCOPES))],
                rules.trusted_size,
            )
            yield row["scope"], centre.tolist(), np.linalg.inv(scatter).ravel().tolist()

    norms = flat_map_rows(
        sources, blend, "scope string, centre array<double>, inverse array<double>"
    )
    return typical, materialize(norms)


def _fit_scopes(points: DataFrame, rules: QualityRules) -> DataFrame:
    """The ``count`` and the ``fit`` of each ``scope``. A block of a large group first gives its points instead."""

    def fit_or_pack(block: pa.Table) -> pa.Table:
        matrix = (
            block["point"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, _DIMENSIONS)
        )
        is_whole = block["count"][0].as_py() <= rules.block_size
        data = (
            np.vstack(minimum_covariance_determinant(matrix, rules.coverage))
            if is_whole
            else matrix
        )
        return block.select(["scope", "count"])[:1].append_column(
            "fit", [[data.tobytes()]]
        )

    sized = splittable_join(
        points, materialize(points.groupBy("scope").count()), ["scope"]
    )
    dealt = sized.withColumn(
        "block", pmod(xxhash64("point"), ceil(col("count") / rules.block_size))
    )
    schema = "scope string, count bigint, fit binary"
    blocks = materialize(
        dealt.groupBy("scope", "block").applyInArrow(fit_or_pack, schema)
    )
    fits, parts = (
        blocks.filter((col("count") <= rules.block_size) == is_whole)
        for is_whole in (True, False)
    )

    large = parts.select("scope", "count").distinct().coalesce(1).toLocalIterator()
    while counts := dict(islice(large, _MAX_CONCURRENT_SEARCHES)):
        found = _run_distributed_searches(
            parts.selectExpr("scope", "fit AS points"), list(counts), rules.coverage
        )
        columns = [
            list(counts),
            list(counts.values()),
            [np.vstack(fit).tobytes() for fit in found],
        ]
        fits = fits.union(
            points.sparkSession.createDataFrame(pa.table(columns, names=fits.columns))
        )
    return fits


def _run_distributed_searches(
    parts: DataFrame, scopes: list[str], coverage: float
) -> list[Ellipsoid]:
    """Run the searches of some large groups side by side, with one job for each step."""
    searches = [robust_covariance.search(coverage, _DIMENSIONS) for _ in scopes]
    states = list(map(next, searches))
    while wanted := {
        scopes[n]: (n, state)
        for n, state in enumerate(states)
        if not isinstance(state, Ellipsoid)
    }:

        def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for scope, points in (
                row for batch in batches for row in zip(*batch.columns)
            ):
                number, ellipsoids = wanted[scope.as_py()]
                moments = robust_covariance.compute_shell_moments(
                    _decode_feature_matrix(points.as_py()), ellipsoids
                ).ravel()
                cells = np.flatnonzero(moments)
                yield pa.record_batch(
                    {
                        "number": np.full_like(cells, number),
                        "cell": cells,
                        "sum": moments[cells],
                    }
                )

        surveyed = parts.filter(col("scope").isin(*wanted)).mapInArrow(
            survey, "number long, cell long, sum double"
        )
        numbers, cells, sums = map(
            np.asarray, surveyed.groupBy("number", "cell").sum("sum").toArrow().columns
        )
        for number, ellipsoids in wanted.values():
            moments = np.zeros(robust_covariance.shell_moments_shape(ellipsoids))
            moments.flat[cells[numbers == number]] = sums[numbers == number]
            states[number] = searches[number].send(moments)
    return states


def _decode_feature_matrix(data: bytes) -> np.ndarray:
    return np.frombuffer(data).reshape(-1, _DIMENSIONS)


def _blend_estimates(levels: list[dict], trusted_size: int) -> Ellipsoid:
    """From the widest group on, the moments of a mixture of each estimate with the blend of those before it."""
    centre, scatter = np.split(_decode_feature_matrix(levels[0]["fit"]), [1])
    for level in levels[1:]:
        own_centre, own_scatter = np.split(_decode_feature_matrix(level["fit"]), [1])
        weight = 1 - 0.5 ** (level["count"] / trusted_size) ** 2
        shift = own_centre - centre
        scatter = weight * own_scatter + (1 - weight) * (
            scatter + weight * shift.T @ shift
        )
        centre = centre + weight * shift
    return Ellipsoid(centre[0], scatter)


def _with_quality_flags(
    measured: DataFrame,
    typical: dict[str, float],
    norms: DataFrame,
    rules: QualityRules,
) -> DataFrame:
    estimated = splittable_join(
        measured.withColumn("scope", group_key(*_SCOPES[-1])), norms, ["scope"], "left"
    )
    placed = with_column_once(
        estimated,
        "away",
        zip_with(_point(typical), "centre", lambda own, mean: own - mean),
    )
    axes = range(_DIMENSIONS)
    squared = " + ".join(
        f"away[{i}] * away[{j}] * inverse[{i * _DIMENSIONS + j}]"
        for i in axes
        for j in axes
    )
    exactness = f"least({_WORDS} / {typical[_WORDS]}D, 1)"
    distance = when(
        ~rules.base_failed(), expr(f"round(sqrt(({squared}) * {exactness}), 6)")
    )
    limit = chi_square_quantile(rules.confidence, _DIMENSIONS) ** 0.5
    return placed.withColumn("distance", distance).withColumn(
        "kept", (col("distance") <= limit).eqNullSafe(True)
    )
