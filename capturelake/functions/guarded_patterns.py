"""Match user-supplied regular expressions with a timeout.

Java's regex engine cannot be interrupted, and a pattern such as ``(.*a){20}b`` causes catastrophic backtracking.
Structurally safe patterns run in the JVM. The rest are *risky* and are translated for an engine that supports timeouts.
"""

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from capturelake.functions.expression import quote, sql_expression
from capturelake.functions.filters import (
    MAX_INLINED_FILTERS,
    field_text,
    is_regex_filter,
    passes_filter,
    passes_filters,
)

SECONDS_PER_TEXT = 1.0

# Matches a quantified group or syntax that could hide one: quoting, backreferences, \R and the comments flag.
_BACKTRACKING_RISK_PATTERN = quote(r"\)[*+{]|\\[QRk1-9]|\(\?[A-Za-z]*x")
# Complexity weight of a repetition quantifier, and the maximum total for a safe pattern, both in two-way branches.
_REPEAT_CHOICES, _MOST_CHOICES = 6, 24

_LINE_TERMINATORS = r"\n\r\x85  "
_END_OF_INPUT_LOOKAHEAD = r"(?=(?:\r\n|(?<!\r)\n|[\r\x85  ])?\Z)"
_JAVA_TO_PYTHON_TOKENS = {
    ".": f"[^{_LINE_TERMINATORS}]",
    "$": _END_OF_INPUT_LOOKAHEAD,
    r"\Z": _END_OF_INPUT_LOOKAHEAD,
    r"\z": r"\Z",
}
_PLAIN_ESCAPE = (
    r"\\(?:[dDsSwWtnrf]|x[0-9A-Fa-f]{2}|u[0-9A-Ca-c][0-9A-Fa-f]{3}|[^A-Za-z0-9])"
)
# The subset of Java regex syntax that behaves the same in both engines once the tokens above are translated.
_SUPPORTED_TOKEN = re.compile(
    rf"""\\Q(?P<quoted>.*?)(?:\\E|\Z) | {_PLAIN_ESCAPE} | \\[AzZ] | \\[1-9](?![0-9])
       | \[\^?+(?:{_PLAIN_ESCAPE}|&(?!&)|[^\[\]\\&])+\]
       | \((?:\?(?:[:=!>]|<[=!]|i:)|(?!\?)) | \A\(\?i\) | [^\\\[(]""",
    re.VERBOSE | re.DOTALL,
)


@sql_expression
def is_risky_filter(entry: str) -> str:
    """Check whether a filter's regex could take more than low-degree polynomial time in the input length."""
    repeats, branches = (
        f"regexp_count({entry}.operand, '{char_class}')"
        for char_class in ("[*+{]", "[?|]")
    )
    is_complex = f"{_REPEAT_CHOICES} * {repeats} + {branches} > {_MOST_CHOICES}"
    return f"{is_regex_filter.sql(entry)} AND ({repeats} > 0 AND {entry}.operand RLIKE {_BACKTRACKING_RISK_PATTERN} OR {is_complex})"


def respelled(pattern: str) -> "regex.Pattern | None":
    """Translate a Java regex and compile it with the ``regex`` module. Returns None if it uses unsupported syntax."""
    tokens = list(_SUPPORTED_TOKEN.finditer(pattern))
    if sum(len(token[0]) for token in tokens) < len(pattern):
        return None
    translated = (
        (
            regex.escape(token["quoted"])
            if token.lastgroup
            else _JAVA_TO_PYTHON_TOKENS.get(token[0], token[0])
        )
        for token in tokens
    )
    try:
        return regex.compile("".join(translated), regex.ASCII)
    except regex.error:
        return None


def make_timeout_matcher(timeout_seconds: float) -> Callable[[str, str], bool | None]:
    """Create a full-match function with a timeout. It returns None from the first time a pattern cannot be evaluated."""
    cache: dict[str, regex.Pattern | None] = {}

    def matches(pattern: str, text: str) -> bool | None:
        if pattern not in cache:
            cache[pattern] = respelled(pattern)
        try:
            return (
                cache[pattern]
                and cache[pattern].fullmatch(text, timeout=timeout_seconds) is not None
            )
        except (TimeoutError, MemoryError):
            cache[pattern] = None
            return None

    return matches


def passes_guarded_filters(
    entries: str, timeout_seconds: float = SECONDS_PER_TEXT
) -> Column:
    """Check whether a row passes an array of regex filters. Returns null if any cannot be evaluated within the timeout."""
    return make_regex_filter_udf(timeout_seconds)(_build_regex_checks(entries))


@sql_expression
def passes_in_time(entries: str, guard: str) -> str:
    """Check whether a row passes all filters, sending risky ones to ``guard``, a registered :func:`make_regex_filter_udf`.

    The query fails if a filter cannot be evaluated. For a short literal array with no risky filters, constant folding
    removes the UDF branch at planning time, so no rows are sent to Python.
    """
    is_risky = is_risky_filter.sql("f")
    inlined_checks = (
        is_risky_filter.sql(f"get({entries}, {index})")
        for index in range(MAX_INLINED_FILTERS)
    )
    may_be_risky = (
        f"{' OR '.join(inlined_checks)} OR size({entries}) > {MAX_INLINED_FILTERS}"
    )
    risky = f"filter({entries}, f -> {is_risky})"
    passes_risky = f"coalesce({guard}({_build_regex_checks.sql(risky)}), raise_error('Unsafe filters: ' || to_json({risky})))"
    passes_safe = f"forall({entries}, f -> if({is_risky}, true, {passes_filter.sql('f', anchored=False)}))"
    passes_all = passes_filters.sql(entries, MAX_INLINED_FILTERS, anchored=False)
    return f"if({may_be_risky}, {passes_safe} AND {passes_risky}, {passes_all})"


@sql_expression
def _build_regex_checks(entries: str) -> str:
    check = f"struct(f.operand AS pattern, {field_text.sql('f')} AS text, f.op = 'regex' AS keeps)"
    return f"transform({entries}, f -> {check})"


def make_regex_filter_udf(
    timeout_seconds: float = SECONDS_PER_TEXT,
) -> Callable[..., Column]:
    """Create a UDF checking that each ``pattern``/``text`` match equals ``keeps``; null if any cannot be evaluated."""

    @arrow_udf("boolean")
    def passes_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matches = make_timeout_matcher(timeout_seconds)

        def evaluate_checks(checks: list[dict]) -> bool | None:
            if any(check["text"] is None for check in checks):
                return False
            results = [matches(check["pattern"], check["text"]) for check in checks]
            return (
                None
                if None in results
                else results == [check["keeps"] for check in checks]
            )

        return (
            pa.array(
                [evaluate_checks(checks or []) for checks in batch.to_pylist()],
                pa.bool_(),
            )
            for batch in batches
        )

    return passes_all
