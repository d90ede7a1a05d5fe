"""Validate lookups before any index is read. Invalid lookups are flagged and never block the others."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from capturelake.functions.expression import quote, quote_all, sql_expression
from capturelake.functions.filters import FILTER_FIELDS
from capturelake.functions.patterns import valid_regex
from capturelake.functions.urls import names_a_url
from capturelake.operators.thinning import COLLAPSE_SYNTAX

# The fields that a lookup may request from each archive.
_SHARED_FIELD_NAMES = (
    "url",
    "timestamp",
    "mimetype",
    "statuscode",
    "digest",
    "length",
    "response",
)
HISTORY_FIELD_NAMES = (*_SHARED_FIELD_NAMES, "urlkey", "year", "month")
CRAWL_FIELD_NAMES = (*_SHARED_FIELD_NAMES, "filename", "offset", "crawl_id", "warc")


@sql_expression
def is_valid_collapse(entry: str) -> str:
    """Check whether ``entry`` is a CDX field with an optional positive prefix length."""
    pattern = quote(rf"\A{COLLAPSE_SYNTAX}\z")
    return f"{entry} RLIKE {pattern}"


@sql_expression
def is_valid_filter(entry: str) -> str:
    """Check whether a filter has a known field and operator, and a valid operand for that operator."""
    return f"""{entry}.field IN ({quote_all(FILTER_FIELDS)}) AND CASE
        WHEN {entry}.op IN ('eq', 'ne') THEN {entry}.operand
        WHEN {entry}.op IN ('regex', 'not_regex') THEN {valid_regex.sql(f"{entry}.operand")} END IS NOT NULL"""


def any_entry_fails(entries: str, predicate: str) -> str:
    """Return SQL that checks whether ``predicate`` is false or null for at least one ``entry`` of an array."""
    return f"exists({entries}, entry -> ({predicate}) IS NOT TRUE)"


def _common_validation_rules(
    field_names: Sequence[str], min_limit_sql: str
) -> dict[str, str]:
    return {
        "no_url": f"NOT {names_a_url.sql('url_pattern')}",
        "bad_limit": f"{min_limit_sql} < 0",
        "bad_field": any_entry_fails(
            "field_names", f"entry IN ({quote_all(field_names)})"
        ),
        "bad_filter": any_entry_fails("filters", is_valid_filter.sql("entry")),
    }


def _with_first_problem(lookups: DataFrame, rules: dict[str, str]) -> DataFrame:
    cases = " ".join(
        f"WHEN {condition} THEN '{problem}'" for problem, condition in rules.items()
    )
    return lookups.withColumn("problem", expr(f"CASE {cases} END"))


def check_history_lookups(lookups: DataFrame) -> DataFrame:
    """Add a ``problem`` column with each history lookup's first validation error, or null if it is valid."""
    rules = _common_validation_rules(
        HISTORY_FIELD_NAMES, "least(max_results, skip_rows)"
    )
    rules["bad_collapse"] = any_entry_fails("collapses", is_valid_collapse.sql("entry"))
    return _with_first_problem(lookups, rules)


def check_crawl_lookups(lookups: DataFrame) -> DataFrame:
    """Add a ``problem`` column with each crawl lookup's first validation error, or null if it is valid."""
    return _with_first_problem(
        lookups, _common_validation_rules(CRAWL_FIELD_NAMES, "max_results")
    )


def filter_valid_lookups(validated: DataFrame) -> DataFrame:
    """Return the lookups that passed validation."""
    return validated.filter("problem IS NULL").drop("problem")


def refused(validated: DataFrame) -> DataFrame:
    """Return the lookups that failed validation."""
    return validated.filter("problem IS NOT NULL")
