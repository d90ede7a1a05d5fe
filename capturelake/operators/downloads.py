"""Derive download outcomes and pending downloads from a bulk download log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from capturelake.functions.expression import quote, sql_expression
from capturelake.functions.requests import REPLAY_SERVICE, replay_url
from capturelake.operators.content import HAS_ADDRESS
from capturelake.operators.selection import is_success
from capturelake.schemas import SNAPSHOT_KEY_COLUMNS
from capturelake.sources.http import (
    DEFAULT_TIMEOUT_SECONDS,
    RETRIES_EXHAUSTED_ERROR,
    MISSING_SNAPSHOT_KEY_ERROR,
    TIMEOUT_ERROR,
    TRANSIENT_ERROR_MARKERS,
    RETRY_DELAYS_MS,
)

UNFINISHED = "Unfinished"


@sql_expression
def is_refusal(failure: str) -> str:
    """Return whether a first-attempt failure is non-retryable."""
    return f"NOT ({' OR '.join(f'contains({failure}, {quote(marker)})' for marker in TRANSIENT_ERROR_MARKERS)})"


def download_outcomes(
    attempts: DataFrame, timeout: int = DEFAULT_TIMEOUT_SECONDS
) -> DataFrame:
    """Compute each logged download's ``attempts``, ``spent_ms`` and ``error`` (null on success) under the retry policy."""
    return evaluate_retry_policy(attempts, ["fetch_id"], timeout, HAS_ADDRESS)


def evaluate_retry_policy(
    attempts: DataFrame,
    keys: Sequence[str],
    timeout: int,
    has_snapshot_key: str = "true",
) -> DataFrame:
    """Compute :func:`download_outcomes` for any log whose downloads are identified by the ``keys`` columns.

    The log is aggregated into one fixed-width row per download, regardless of duplicate entries.
    """
    attempt_numbers = range(1, len(RETRY_DELAYS_MS) + 1)
    downloads = attempts.groupBy(*keys).agg(
        expr(f"min_by({has_snapshot_key}, attempt) AS has_address"),
        *(
            expr(
                f"max(bigint(coalesce(elapsed_ms, 0))) FILTER (WHERE attempt = {n}) AS elapsed_{n}"
            )
            for n in attempt_numbers
        ),
        *(
            expr(f"max(failure) FILTER (WHERE attempt = {n}) AS failure_{n}")
            for n in attempt_numbers
        ),
    )

    def total_ms_sql(num_attempts: int) -> str:
        return " + ".join(
            [
                f"{sum(RETRY_DELAYS_MS[:num_attempts])}L",
                *(f"elapsed_{n}" for n in attempt_numbers[:num_attempts]),
            ]
        )

    def outcome_sql(num_attempts: int, error: str) -> str:
        return f"struct({num_attempts} AS attempts, {total_ms_sql(num_attempts)} AS spent_ms, string({error}) AS error)"

    # Map each terminal condition to its outcome, in the order a download would encounter them.
    outcomes = {"NOT has_address": outcome_sql(0, quote(MISSING_SNAPSHOT_KEY_ERROR))}
    for n in attempt_numbers:
        seconds = f"floor(({total_ms_sql(n - 1)}) / 1000)"
        outcomes[f"{seconds} >= {timeout:d}"] = outcome_sql(
            n - 1, f"printf({quote(TIMEOUT_ERROR)}, {seconds}, {timeout})"
        )
        outcomes[f"elapsed_{n} IS NULL"] = outcome_sql(n - 1, quote(UNFINISHED))
        outcomes[f"failure_{n} IS NULL"] = outcome_sql(n, "NULL")
        if n == 1:
            outcomes[is_refusal.sql("failure_1")] = outcome_sql(1, "failure_1")
    retries_exhausted = outcome_sql(
        attempt_numbers[-1],
        f"printf({quote(RETRIES_EXHAUSTED_ERROR)}, failure_{attempt_numbers[-1]})",
    )
    cases = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in outcomes.items()
    )
    return downloads.selectExpr(
        *keys, f"CASE {cases} ELSE {retries_exhausted} END AS ending"
    ).select(*keys, "ending.*")


def remaining_downloads(
    captures: DataFrame,
    bodies: DataFrame,
    attempts: DataFrame,
    service: str = REPLAY_SERVICE,
) -> DataFrame:
    """Return the snapshot key, replay URL and prior attempt count of each pending download.

    A download is pending if its capture was successful and it has neither a stored body nor a non-retryable failure.
    """
    keys = list(SNAPSHOT_KEY_COLUMNS)
    non_retryable_sql = (
        f"(attempt = 1 AND {is_refusal.sql('failure')}) IS TRUE AS refused"
    )
    distinct_attempts = attempts.selectExpr(
        *keys, "fetch_id", "attempt", non_retryable_sql
    ).distinct()
    # A single aggregation over the union replaces three deduplications and two joins.
    combined = (
        captures.filter(is_success())
        .selectExpr(*keys, "true AS wanted", "false AS settled", "0 AS tries")
        .unionByName(
            bodies.selectExpr(*keys, "false AS wanted", "true AS settled", "0 AS tries")
        )
        .unionByName(
            distinct_attempts.selectExpr(
                *keys, "false AS wanted", "refused AS settled", "1 AS tries"
            )
        )
    )
    snapshot_status = (
        combined.filter(HAS_ADDRESS)
        .groupBy(*keys)
        .agg(
            expr("any(wanted) AND NOT any(settled) AS to_do"),
            F.sum("tries").alias("earlier_tries"),
        )
    )
    pending = snapshot_status.filter("to_do").withColumn(
        "replay_url", replay_url(*keys, service)
    )
    return pending.select(*keys, "replay_url", "earlier_tries")
