"""Detect personal data (PII) in text using only built-in Spark functions, without a shuffle.

A regular expression finds candidate spans, a validator checks them, and context words adjust their confidence score.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from capturelake.functions.expression import quote

_CONTEXT_CHARACTERS = 40
_SUPPORT, _DOUBT = 0.3, 0.2
# Context words that suggest a number is not personal data.
_NEGATIVE_CONTEXT_WORDS = (
    "version",
    "release",
    "build",
    "order",
    "invoice",
    "serial",
    "tracking",
    "isbn",
    "sku",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    ``pattern`` is a Java regular expression that must not match the empty string. ``confirmed`` is a SQL predicate that
    validates the matched text, ``found``. A valid span has the base ``score``, boosted if a ``context`` word is nearby.
    ``marks`` is a prefilter: every match must contain one of these characters, and texts without any are skipped.
    """

    kind: str
    pattern: str
    confirmed: str
    score: float
    context: Sequence[str]
    marks: str = "0123456789"


_DIGITS = "regexp_replace(found, '[^0-9]', '')"
_MOD_97 = """aggregate(
    regexp_extract_all(substr(found, 5) || substr(found, 1, 4), '[0-9A-Z]', 0),
    0,
    (rest, symbol) -> (rest * if(symbol < 'A', 10, 100) + int(conv(symbol, 36, 10))) % 97
)"""
_PHONE_WORDS = ("phone", "telephone", "tel", "mobile", "call", "fax")

# The possessive quantifiers and lookbehinds in the first three patterns do not change what matches. They keep matching
# linear and the Java stack shallow on very long runs. Only the last two kinds need context to reach the default
# threshold.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
        0.9,
        ("email", "e-mail", "mail", "contact", "write"),
        marks="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "forall(split(found, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
        0.7,
        ("ip", "address", "host", "client", "login"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        f"length({_DIGITS}) >= 14 AND length({_DIGITS}) <= 19 AND luhn_check({_DIGITS})",
        0.8,
        ("card", "credit", "debit", "visa", "mastercard", "amex", "payment"),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"length({_DIGITS}) >= 10 AND length({_DIGITS}) <= 15",
        0.7,
        _PHONE_WORDS,
        marks="+",
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<!\w{2})[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?(?<![A-Z]{3}))\b",
        f"length(replace(found, ' ')) >= 15 AND {_MOD_97} = 1",
        0.9,
        ("iban", "account", "bank", "transfer"),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "found NOT RLIKE '^(000|666|9)|-00-|0000$'",
        0.3,
        ("ssn", "social security", "taxpayer"),
    ),
    Recognizer(
        "local_phone",
        r"(?=[0-9(])(?<![\w+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        f"{_DIGITS} >= '2'",
        0.3,
        _PHONE_WORDS,
    ),
)


def find_personal_data(
    text: str, recognizers: Sequence[Recognizer] = RECOGNIZERS, min_score: float = 0.5
) -> Column:
    """Return the PII spans in column ``text``: ``kind``, ``start`` and exclusive ``end`` in code points, and ``score``.

    Matches of the same kind do not overlap, and substrings of a match that fails validation are not retried. Spans are
    sorted by start offset, then by recognizer order. Null or empty text has no spans.
    """
    if not recognizers:
        raise ValueError("At least one recognizer is needed")
    marks_pattern = _character_class(
        "".join(recognizer.marks for recognizer in recognizers)
    )
    marks = (
        f"array_join(regexp_extract_all({text}, {quote(marks_pattern + '+')}, 0), '')"
    )
    span_arrays = ", ".join(
        _find_spans(text, rank, recognizer)
        for rank, recognizer in enumerate(recognizers)
    )
    validated = _let(
        "marks",
        marks,
        f"flatten(filter(array({span_arrays}), spans -> spans IS NOT NULL))",
    )
    accepted = (
        f"sort_array(filter({validated}, span -> span.score >= {float(min_score)}D))"
    )
    fields = ", ".join(
        f"span.{name} AS {name}" for name in ("kind", "start", "end", "score")
    )
    return expr(f"transform({accepted}, span -> struct({fields}))")


def _character_class(characters: str) -> str:
    return (
        "["
        + "".join(rf"\x{{{ord(character):x}}}" for character in sorted(set(characters)))
        + "]"
    )


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` so it is evaluated once for all uses in ``body``, including those inside lambdas."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _find_spans(text: str, rank: int, recognizer: Recognizer) -> str:
    """Build the SQL expression that finds one recognizer's spans.

    Spark does not return match offsets, so they are derived from the cumulative lengths of the matches and gaps.
    """
    pattern = quote(recognizer.pattern)
    end_offsets = _prefix_sums(
        "transform(matches, (found, i) -> bigint(length(gaps[i]) + length(found)))",
        "size(matches)",
    )
    span = f"""struct(
        stop - length(found) AS start, {rank} AS rank, {quote(recognizer.kind)} AS kind, stop AS end,
        {_score_match(recognizer)} AS score
    )"""
    validated = _let("found", "matches[i]", f"if({recognizer.confirmed}, {span}, NULL)")
    spans = _let(
        "gaps",
        f"split({text}, {pattern})",
        f"transform({end_offsets}, (stop, i) -> {validated})",
    )
    search_expr = _let(
        "matches",
        f"regexp_extract_all({text}, {pattern}, 0)",
        f"if(size(matches) > 0, {spans}, NULL)",
    )
    return f"if(marks RLIKE {quote(_character_class(recognizer.marks))}, {search_expr}, NULL)"


def _prefix_sums(values: str, size: str) -> str:
    """Build a SQL prefix sum that doubles its stride each pass, as appending to an array would take quadratic time."""
    return f"""aggregate(
        sequence(0, int(log2({size}))),
        {values},
        (sums, pass) -> transform(sums, (total, at) -> total + coalesce(get(sums, at - shiftleft(1, pass)), 0))
    )"""


def _score_match(recognizer: Recognizer) -> str:
    """Build the SQL expression that scores a match. Its context window stops at adjacent matches of the same kind."""
    context = f"substr(gaps[i], -{_CONTEXT_CHARACTERS}) || ' ' || substr(gaps[i + 1], 1, {_CONTEXT_CHARACTERS})"

    def contains_any(words: Sequence[str]) -> str:
        pattern = r"(?iU)\b(?:" + "|".join(rf"\Q{word}\E" for word in words) + r")\b"
        return f"int(nearby RLIKE {quote(pattern)})" if words else "0"

    adjustment = f"{_SUPPORT} * {contains_any(recognizer.context)} - {_DOUBT} * {contains_any(_NEGATIVE_CONTEXT_WORDS)}"
    return _let(
        "nearby", context, f"double(least({recognizer.score} + {adjustment}, 1))"
    )
