"""Aligned time spans that turn a range join between timestamps and intervals into an equi-join.

A span is ``4 ** n`` microseconds long and starts at a multiple of its length. A timestamp falls in one span of each
length, and any interval is the union of a few disjoint spans. A timestamp is therefore in an interval if and only if
they share a span, in which case they share exactly one.
"""

from capturelake.functions.expression import sql_expression

_LENGTH_BITS = range(0, 64, 2)
_ALL_LENGTHS = f"array({', '.join(map(str, _LENGTH_BITS))})"
# An interval has at most three spans of each length at either end.
MAX_SPANS = 6 * len(_LENGTH_BITS)


@sql_expression
def enclosing_spans(time: str) -> str:
    """Return the spans containing a timestamp, as structs of ``bits`` (log2 length) and ``start``; null for null input."""
    spans = (
        f"struct({bits} AS bits, unix_micros({time}) & shiftleft(-1L, {bits}) AS start)"
        for bits in _LENGTH_BITS
    )
    return f"if({time} IS NULL, NULL, array({', '.join(spans)}))"


@sql_expression
def covering_spans(from_ts: str, to_ts: str) -> str:
    """Split an inclusive interval into maximal spans. A null bound is unbounded; a reversed interval has no spans."""
    lower = f"coalesce(unix_micros({from_ts}), {-(2**63)}L)"
    upper = f"coalesce(unix_micros({to_ts}), {2**63 - 1}L)"

    def is_within_bounds(mask: str) -> str:
        return f"{lower} <= (span.start & {mask}) AND (span.start | ~{mask}) <= {upper}"

    # A maximal span is a quarter of a parent span that extends beyond the interval, and so contains one of its bounds.
    child_spans = ", ".join(
        f"struct(bits AS bits, {bound} & shiftleft(-4L, bits) | shiftleft({quarter}L, bits) AS start)"
        for bound in (lower, upper)
        for quarter in range(4)
    )
    is_maximal = f"span.bits = {_LENGTH_BITS[-1]} OR NOT ({is_within_bounds('shiftleft(-4L, span.bits)')})"
    candidates = f"flatten(transform({_ALL_LENGTHS}, bits -> array_distinct(array({child_spans}))))"
    return f"filter({candidates}, span -> {is_within_bounds('shiftleft(-1L, span.bits)')} AND ({is_maximal}))"
