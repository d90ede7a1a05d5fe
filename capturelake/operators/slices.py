"""Range-partition a table into contiguous slices of similar size, one per task.

``repartitionByRange`` partitions the same way but does not expose its boundaries. Here the slice ID is a column, so a
window can run per slice without a second shuffle, and another table can be co-partitioned with the matching slices.
"""

import json
import math
from base64 import b64encode
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capturelake.operators.relational import partitioning_sample
from capturelake.session import get_shuffle_partitions

SLICE = "_slice"

# Marker bytes of the sort key encoding, in ascending order: value terminator, value prefix, null and upper sentinel.
_END = "X'00'"
_VALUE = "X'01'"
_NULL = "X'02'"
_BEYOND = "binary('~')"


@dataclass(frozen=True)
class Slices:
    """A range partitioning by ``order``. The boundaries in ``cuts`` affect load balance, never the result."""

    order: Sequence[str]
    cuts: Sequence[bytes]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order: Sequence[str],
        prepare_sample: Callable[[DataFrame], DataFrame] = lambda sample: sample,
        row_count: int | None = None,
    ) -> "Slices":
        """Sample ``df`` to compute boundaries for one slice per shuffle partition.

        ``prepare_sample`` can compute an expensive sort column on the sample only. If it also filters, ``row_count``
        is an upper bound on the number of rows it would keep from the full table.
        """
        sample = prepare_sample(partitioning_sample(df, row_count))
        return cls(
            order,
            _quantile_boundaries(
                sample,
                _row_sort_key(sample, order),
                get_shuffle_partitions(df.sparkSession),
            ),
        )

    def distribute(self, df: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column and repartition by it."""
        return self._placed(
            df, _row_sort_key(df, self.order), self._cuts_before("_point")
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate rows that have only the first sort column to every slice whose range can contain that value."""
        first = self._cuts_before("_point")
        last = self._cuts_before(f"_point || {_BEYOND}")
        return self._placed(
            df,
            _sortable_bytes(df, self.order[:1]),
            f"explode(sequence({first}, {last}))",
        )

    def _placed(self, df: DataFrame, key_sql: str, slice_id_sql: str) -> DataFrame:
        sliced = df.withColumn("_point", F.expr(key_sql)).withColumn(
            SLICE, F.expr(slice_id_sql)
        )
        return sliced.drop("_point").repartitionById(len(self.cuts) + 1, SLICE)

    def _cuts_before(self, key_sql: str) -> str:
        """Build SQL that counts the boundaries less than ``key_sql`` using binary search."""
        boundaries = f"from_json('{json.dumps([b64encode(bound).decode() for bound in self.cuts])}', 'array<binary>')"
        strides = ", ".join(
            str(1 << bit) for bit in reversed(range(len(self.cuts).bit_length() or 1))
        )
        step = f"(passed, stride) -> if(get({boundaries}, passed + stride - 1) < {key_sql}, passed + stride, passed)"
        # If the result were nullable, joining on it would make Spark evaluate it again for a not-null filter.
        return f"coalesce(aggregate(array({strides}), 0, {step}), 0)"


def slices_by_size(df: DataFrame, key: str, rows_per_slice: int) -> tuple[Column, int]:
    """Return the slice ID column and the slice count, for slices of about ``rows_per_slice`` rows.

    ``key`` must be a unique, non-null string. The slice ID depends only on it, so it is stable across evaluations.
    """
    row_count = df.count()
    key_bytes = f"binary({key})"
    n_slices = math.ceil(row_count / rows_per_slice)
    boundaries = (
        _quantile_boundaries(
            partitioning_sample(df.select(key), row_count, n_slices),
            key_bytes,
            n_slices,
        )
        if n_slices > 1
        else []
    )
    # The single-element array binds the bytes to a variable, so they are computed once rather than at each search step.
    slice_id_sql = f"transform(array({key_bytes}), point -> {Slices([key], boundaries)._cuts_before('point')})[0]"
    return F.expr(f"coalesce({slice_id_sql}, 0)"), len(boundaries) + 1


def _quantile_boundaries(sample: DataFrame, key_sql: str, n_slices: int) -> list[bytes]:
    sort_keys = sorted(
        bytes(value) for (value,) in sample.selectExpr(key_sql).collect()
    )
    return sorted(
        {
            sort_keys[len(sort_keys) * i // n_slices]
            for i in range(1, n_slices)
            if sort_keys
        }
    )


def _row_sort_key(df: DataFrame, order: Sequence[str]) -> str:
    """Build a sort key salted with the input partition ID, so that duplicate rows can span multiple slices."""
    return _sortable_bytes(df, [*order, "spark_partition_id()"])


def _sortable_bytes(df: DataFrame, order: Sequence[str]) -> str:
    """Build an order-preserving binary key. Inside a lambda, Spark compares bytes much faster than a struct."""
    parts = []
    for expr, (_, dtype) in zip(order, df.selectExpr(*order).dtypes):
        if dtype == "string":
            # Escape embedded zero bytes so that they sort after the value terminator.
            encoded = rf"if(contains(binary({expr}), {_END}), regexp_replace({expr}, '\\x00', '$0~'), {expr})"
        elif dtype == "binary":
            encoded = f"hex({expr})"
        elif dtype in ("timestamp", "bigint", "int", "smallint", "tinyint", "boolean"):
            as_bigint = (
                f"unix_micros({expr})" if dtype == "timestamp" else f"bigint({expr})"
            )
            encoded = f"lpad(hex({as_bigint} ^ {-(2**63)}), 16, '0')"
        else:
            raise TypeError(
                f"Cannot slice by {expr}: {dtype} is neither text, bytes, a whole number nor a timestamp"
            )
        parts.append(f"coalesce(concat({_VALUE}, binary({encoded}), {_END}), {_NULL})")
    return f"concat({', '.join(parts)})"
