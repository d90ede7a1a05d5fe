"""Parameters of the SQL table functions: declaration, validation and conversion to lookup columns.

Spark implicitly casts arguments to their declared type, so ``true`` would be accepted as a limit of 1, and
``404.0`` as a string that matches no status. Scalars and array elements are therefore declared as variants,
which preserve the argument's original type.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from capturelake.functions.expression import quote, quote_all
from capturelake.functions.requests import DEFAULT_MAX_RESULTS
from capturelake.functions.urls import names_a_url
from capturelake.operators.validation import (
    CRAWL_FIELD_NAMES,
    HISTORY_FIELD_NAMES,
    is_valid_collapse,
    is_valid_filter,
    any_entry_fails,
)
from capturelake.sources.http import DEFAULT_TIMEOUT_SECONDS

# Accepted argument types for each target type.
_ACCEPTED_TYPES = {
    "BIGINT": ("BIGINT",),
    "BOOLEAN": ("BOOLEAN",),
    "STRING": ("STRING",),
    "TIMESTAMP": ("TIMESTAMP", "TIMESTAMP_NTZ", "DATE", "STRING"),
}
# Parameter name -> (type, default). A default of None marks a required parameter.
_SCALAR_PARAMETERS = {
    "url_pattern": ("STRING", None),
    "max_results": ("BIGINT", DEFAULT_MAX_RESULTS),
    "debug": ("BOOLEAN", "false"),
    "timeout": ("BIGINT", DEFAULT_TIMEOUT_SECONDS),
    "from_ts": ("TIMESTAMP", "NULL"),
    "to_ts": ("TIMESTAMP", "NULL"),
    "status": ("BIGINT", "NULL"),
    "media_type": ("STRING", "NULL"),
    "collapse": ("STRING", "NULL"),
    "latest": ("BOOLEAN", "false"),
    "skip_rows": ("BIGINT", 0),
}
_ARRAY_PARAMETERS = {
    "crawl_ids": "STRING",
    "filters": "STRUCT<field: STRING, op: STRING, operand: STRING>",
    "field_names": "STRING",
    "collapses": "STRING",
}


def argument(name: str) -> str:
    """Return a SQL expression that casts a scalar or array argument to its target type."""
    return f"try_cast({name} AS {_SCALAR_PARAMETERS[name][0] if name in _SCALAR_PARAMETERS else f'ARRAY<{_ARRAY_PARAMETERS[name]}>'})"


def _parameter_declaration(name: str) -> str:
    if name in _ARRAY_PARAMETERS:
        return f"{name} ARRAY<{_ARRAY_PARAMETERS[name].replace('STRING', 'VARIANT')}> DEFAULT NULL"
    default = _SCALAR_PARAMETERS[name][1]
    return (
        f"{name} VARIANT"
        if default is None
        else f"{name} VARIANT DEFAULT CAST({default} AS VARIANT)"
    )


def _prepend_shorthands(array_name: str, **shorthands: str) -> str:
    shorthand_exprs = (
        f"if({name} IS NULL, array(), array({entry}))"
        for name, entry in shorthands.items()
    )
    return f"concat({', '.join(shorthand_exprs)}, coalesce({argument(array_name)}, array()))"


# Array arguments with the entries from their scalar shorthands prepended.
FILTERS = _prepend_shorthands(
    "filters",
    status="struct('statuscode' AS field, 'eq' AS op, string(status) AS operand)",
    media_type="struct('mimetype' AS field, 'eq' AS op, string(media_type) AS operand)",
)
COLLAPSES = _prepend_shorthands("collapses", collapse="string(collapse)")


@dataclass(frozen=True)
class Signature:
    """Signature of a SQL table function: all parameters except those listed in ``unused``."""

    unused: tuple[str, ...]
    field_names: tuple[str, ...]

    @classmethod
    def of_history(cls) -> "Signature":
        return cls(("crawl_ids",), HISTORY_FIELD_NAMES)

    @classmethod
    def of_crawls(cls) -> "Signature":
        return cls(("collapse", "collapses", "latest", "skip_rows"), CRAWL_FIELD_NAMES)

    def declaration(self) -> str:
        return ", ".join(
            map(
                _parameter_declaration,
                self._used([*_SCALAR_PARAMETERS, *_ARRAY_PARAMETERS]),
            )
        )

    def lookup(self) -> str:
        """Return the SELECT list that maps the arguments to the lookup columns used to build a request."""
        scalar_names = self._used(
            ["url_pattern", "max_results", "from_ts", "to_ts", "latest", "skip_rows"]
        )
        select_exprs = [f"{argument(name)} AS {name}" for name in scalar_names]
        field_names = (
            f"nvl({argument('field_names')}, array({quote_all(self.field_names)}))"
        )
        select_exprs += [f"{field_names} AS field_names", f"{FILTERS} AS filters"]
        return ", ".join(
            select_exprs
            + [f"{COLLAPSES} AS {name}" for name in self._used(["collapses"])]
        )

    def checked(self, query: str, num_columns: int) -> str:
        """Wrap ``query``, which has ``num_columns`` columns, so that it raises an error on invalid arguments.

        Spark evaluates filters on literal rows during plan optimization, so the error is raised before any job runs.
        """
        when_clauses = " ".join(
            f"WHEN {condition} THEN raise_error({message})"
            for condition, message in self._refusals().items()
        )
        validation_query = f"SELECT {', '.join(['NULL'] * num_columns)} FROM VALUES (0) WHERE CASE {when_clauses} ELSE col1 = 1 END"
        return f"({query}) UNION ALL {validation_query}"

    def _used(self, names: Iterable[str]) -> list[str]:
        return [name for name in names if name not in self.unused]

    def _refusals(self) -> dict[str, str]:
        validation_rules = {}
        for name in self._used(_SCALAR_PARAMETERS):
            has_wrong_type = f"schema_of_variant({name}) NOT IN ({quote_all(_ACCEPTED_TYPES[_SCALAR_PARAMETERS[name][0]])})"
            message = f"'{name} must be of type {_SCALAR_PARAMETERS[name][0]}, not ' || to_json({name})"
            validation_rules[
                f"{has_wrong_type} OR {name} IS NOT NULL AND {argument(name)} IS NULL"
            ] = message
        for name in self._used(_ARRAY_PARAMETERS):
            array_expr = (
                "filters.field || filters.op || filters.operand"
                if name == "filters"
                else name
            )
            has_wrong_type = (
                f"exists({array_expr}, entry -> schema_of_variant(entry) != 'STRING')"
            )
            validation_rules[has_wrong_type] = (
                f"'{name} must hold values of type STRING, not ' || to_json({name})"
            )
        for name in self._used(["max_results", "timeout", "skip_rows"]):
            validation_rules[f"{argument(name)} < 0"] = quote(
                f"{name} cannot be negative"
            )
        error_messages = {
            f"NOT {names_a_url.sql(argument('url_pattern'))}": "A URL pattern is required",
            "debug IS NULL OR timeout IS NULL": "debug and timeout cannot be null",
            any_entry_fails(
                argument("field_names"), f"entry IN ({quote_all(self.field_names)})"
            ): (f"field_names must be among {', '.join(self.field_names)}"),
            any_entry_fails(argument("filters"), is_valid_filter.sql("entry")): (
                "A filter must be (url, urlkey, mimetype or statuscode; eq, ne, regex or not_regex; a valid operand)"
            ),
        }
        if self._used(["collapses"]):
            is_malformed = any_entry_fails(COLLAPSES, is_valid_collapse.sql("entry"))
            error_messages[is_malformed] = "A collapse must be field or field:N"
        return validation_rules | {
            condition: quote(message) for condition, message in error_messages.items()
        }
