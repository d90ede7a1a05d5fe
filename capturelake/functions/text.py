"""SQL expressions that decode and parse text and numbers from raw archive responses."""

from capturelake.functions.expression import quote, sql_expression

# The well-formed UTF-8 byte sequences (RFC 3629, section 4).
_VALID_UTF8 = "|".join(
    (
        r"[\x00-\x7F]++",
        r"[\xC2-\xDF][\x80-\xBF]",
        r"\xE0[\xA0-\xBF][\x80-\xBF]",
        r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}",
        r"\xED[\x80-\x9F][\x80-\xBF]",
        r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
        r"[\xF1-\xF3][\x80-\xBF]{3}",
        r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
    )
)
_UP_TO_INVALID_BYTE = rf"\G((?:{_VALID_UTF8})*+)[\x80-\xFF]"
_DIGITS = r"\A[0-9]+\z"
_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'damage')"


@sql_expression
def repair_utf8(raw: str) -> str:
    """Decode bytes as UTF-8, replacing each invalid byte with one ``?`` to preserve byte offsets.

    The regex runs only on invalid values, which are decoded as Latin-1 so that each byte is one character.
    """
    sanitized = f"regexp_replace(decode({raw}, 'ISO-8859-1'), {quote(_UP_TO_INVALID_BYTE)}, '$1?')"
    return f"string(if(is_valid_utf8(string({raw})), {raw}, encode({sanitized}, 'ISO-8859-1')))"


@sql_expression
def repaired_byte_count(raw: str, repaired: str) -> str:
    """Count the bytes replaced by :func:`repair_utf8`, excluding question marks already in the input."""
    return f"length(replace(decode({raw}, 'ISO-8859-1'), '?')) - octet_length(replace({repaired}, '?'))"


@sql_expression
def strict_json(text: str, sql_type: str) -> str:
    """Parse JSON as ``sql_type``; return null unless the text is exactly one well-formed value of that type."""
    # Spark ignores trailing content and skips some malformed fields. To detect both, parse the document as the first
    # element of a two-element array, wrapped in an object whose schema has a corrupt record column.
    wrapped = f"""concat('{{"pair": [', {text}, ', null]}}')"""
    parsed = f"from_json({wrapped}, 'pair array<{sql_type}>, damage string', {_JSON_OPTIONS})"
    is_valid = (
        "read -> read.damage IS NULL AND size(read.pair) = 2 AND read.pair[1] IS NULL"
    )
    return f"get(get(filter(array({parsed}), {is_valid}), 0).pair, 0)"


@sql_expression
def plain_number(text: str, sql_type: str) -> str:
    """Cast a string of ASCII digits to ``sql_type``; return null on overflow or any other input."""
    return f"if({text} RLIKE {quote(_DIGITS)}, try_cast({text} AS {sql_type}), NULL)"


@sql_expression
def index_number(text: str, sql_type: str) -> str:
    """Parse a numeric index field; return 0 if it is missing and null if it is malformed."""
    return (
        f"if(coalesce({text}, '') IN ('', '-'), 0, {plain_number.sql(text, sql_type)})"
    )


@sql_expression
def counter_value(text: str) -> str:
    """Parse a count such as ``1,204``, ``4.1k`` or ``2M`` as an integer, rounding half up; return null if invalid."""
    # Digits beyond the seventh decimal place cannot change the result, even for millions.
    counter_pattern = quote(
        r"(?i)\A([0-9]{1,12}(?:\.[0-9]{1,7}|(?![0-9])))[0-9]*[km]?\z"
    )
    cleaned = f"replace({text}, ',')"
    number = (
        f"try_cast(regexp_extract({cleaned}, {counter_pattern}, 1) AS decimal(19, 7))"
    )
    scale = f"CASE WHEN right({cleaned}, 1) IN ('k', 'K') THEN 1000 WHEN right({cleaned}, 1) IN ('m', 'M') THEN 1000000"
    return f"bigint(round({number} * {scale} ELSE 1 END))"
