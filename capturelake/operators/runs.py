"""Remove consecutive duplicates from a sequence that is too large for a single task.

Several values can be deduplicated in turn, each pass operating on the output of the previous one. Regardless of the
number of passes, there are two phases:

1. Each slice runs all passes locally. The first row to reach a pass has no predecessor in its slice and remains
   unresolved. It and the last row to reach that pass are the slice's *edge rows*.
2. The edge rows of all slices, at most two per slice and pass, are compared in order to resolve the remaining rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, expr, lit, row_number, shiftright, struct, when

from capturelake.operators.relational import ascending
from capturelake.operators.slices import SLICE

IS_EDGE = "_is_edge"
# Increases monotonically along a sequence, across all of its slices.
POSITION = "_place"

_RESOLVED_GROUP_BITS = 12


@dataclass(frozen=True)
class Runs:
    """Runs of consecutive equal ``values`` in ``order``, partitioned by the ``within`` columns.

    During processing, ``_passed`` counts the passes that are known to have kept a row, and ``_dropped`` marks a row
    that the next pass removed.
    """

    values: Sequence[Column]
    order: Sequence[str]
    within: Sequence[str] = ()

    def first_rows(self, sliced_df: DataFrame) -> DataFrame:
        """Keep the first row of every run, using null-safe equality. ``SLICE`` must follow the sort order."""
        return self.across_slices(self.inside_slices(sliced_df))

    def inside_slices(self, df: DataFrame) -> DataFrame:
        """Deduplicate within each slice (phase 1). Remaining rows are final unless flagged ``IS_EDGE``."""
        window = Window.partitionBy(*self.within, SLICE).orderBy(
            *ascending(*self.order)
        )
        df = df.withColumn(
            POSITION,
            expr(f"shiftleft(bigint({SLICE}), 32)") + row_number().over(window),
        )
        df = df.withColumns(
            {"_passed": lit(0), "_dropped": lit(False), IS_EDGE: lit(False)}
        )
        for pass_index, value in enumerate(self.values):
            df = _with_neighbours(
                df, window, value, f"_passed >= {pass_index}", "lag", "lead"
            )
            is_edge = expr(
                f"{IS_EDGE} OR _value IS NOT NULL AND (_lag IS NULL OR _lead IS NULL)"
            )
            df = df.withColumns(
                {
                    IS_EDGE: is_edge,
                    **_pass_state_updates(
                        f"_passed = {pass_index} AND _lag IS NOT NULL"
                    ),
                }
            )
            df = df.filter(f"{IS_EDGE} OR NOT _dropped")
        return df.drop("_value", "_lag", "_lead")

    def across_slices(self, df: DataFrame) -> DataFrame:
        """Resolve each sequence's edge rows in one window partition (phase 2). Other rows pass through in small groups."""
        window = Window.partitionBy(*self.within, "_group").orderBy(POSITION)
        df = df.withColumn(
            "_group", when(~col(IS_EDGE), shiftright(POSITION, _RESOLVED_GROUP_BITS))
        )
        for pass_index, value in enumerate(self.values):
            df = _with_neighbours(
                df, window, value, f"{IS_EDGE} AND _passed >= {pass_index}", "lag"
            )
            df = df.withColumns(
                _pass_state_updates(f"_passed = {pass_index} AND NOT _dropped")
            )
        return df.filter("NOT _dropped").drop(
            IS_EDGE, "_group", "_passed", "_dropped", "_value", "_lag"
        )


def _with_neighbours(
    df: DataFrame, window: WindowSpec, value: Column, condition: str, *offset_funcs: str
) -> DataFrame:
    """Set ``_value`` on rows matching ``condition`` and add its lag or lead, skipping rows that do not match."""
    df = df.withColumn("_value", when(expr(condition), struct(value.alias("value"))))
    return df.withColumns(
        {
            f"_{func}": expr(f"{func}(_value) IGNORE NULLS").over(window)
            for func in offset_funcs
        }
    )


def _pass_state_updates(is_resolvable: str) -> dict[str, Column]:
    return {
        "_dropped": expr(f"_dropped OR {is_resolvable} AND _value <=> _lag"),
        "_passed": expr(f"_passed + int({is_resolvable} AND NOT _value <=> _lag)"),
    }
