"""Lookup filters: structs of ``field``, ``op`` and ``operand``, matched against the field's full string value."""

from capturelake.functions.expression import quote, sql_expression

FILTER_FIELDS = ("url", "urlkey", "mimetype", "statuscode")

# Maximum number of filters in an array that are inlined as separate expressions.
MAX_INLINED_FILTERS = 4


@sql_expression
def is_regex_filter(entry: str) -> str:
    """Check whether the filter's operand is a regular expression."""
    return f"{entry}.op IN ('regex', 'not_regex')"


@sql_expression
def field_text(entry: str, fields: tuple[str, ...] = FILTER_FIELDS) -> str:
    """Return the column that a filter refers to, cast to string."""
    return f"CASE {entry}.field {' '.join(f'WHEN {quote(name)} THEN string({name})' for name in fields)} END"


@sql_expression
def passes_filter(
    entry: str, anchored: bool = True, fields: tuple[str, ...] = FILTER_FIELDS
) -> str:
    """Check whether a row passes a valid filter. A null filter accepts every row; otherwise a null value never passes.

    ``anchored`` indicates that regular expressions are already anchored to match the entire string.
    """
    value = field_text.sql(entry, fields)
    prefix = quote(r"\A(?:")
    suffix = quote(r")\z")
    regex = (
        f"{entry}.operand"
        if anchored
        else f"concat({prefix}, {entry}.operand, {suffix})"
    )
    is_match = f"if({is_regex_filter.sql(entry)}, regexp_instr({value}, {regex}) > 0, {value} = {entry}.operand)"
    return f"{entry} IS NULL OR ({entry}.op IN ('eq', 'regex')) = {is_match}"


@sql_expression
def passes_filters(entries: str, most: int | None = None, anchored: bool = True) -> str:
    """Check whether a row passes every filter in an array. ``most`` is the maximum array size, if known.

    The leading filters are inlined, because a higher-order function over the array would prevent code generation.
    """
    num_inlined = (
        MAX_INLINED_FILTERS if most is None else min(most, MAX_INLINED_FILTERS)
    )
    predicates = [
        passes_filter.sql(f"get({entries}, {index})", anchored)
        for index in range(num_inlined)
    ]
    if num_inlined != most:
        passes_all = f"forall({entries}, f -> {passes_filter.sql('f', anchored)})"
        predicates.append(f"if(size({entries}) > {num_inlined}, {passes_all}, true)")
    return " AND ".join(predicates) or "true"
