"""Streaming jobs that incrementally update tables from history captures."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, trunc, unix_micros

from capturelake.functions.digests import is_known_digest
from capturelake.functions.times import utc_date
from capturelake.functions.urls import site_of
from capturelake.operators.histories import PAGE_TIME_KEYS
from capturelake.operators.relational import first_per_key, maybe_matching, newest
from capturelake.operators.selection import has_time, is_success
from capturelake.operators.timeline import Timelines, min_after, previous
from capturelake.sinks.tables import Table, UpsertTable
from capturelake.streaming.runner import Pace, make_batch_tag, run_stream

_CAPTURE_STATE_SCHEMA = "urlkey string, captured_at timestamp, digest string"
_INITIAL_WATERMARK = -(2**63)
_COUNTERS = ("captures", "errors", "total_length")


def stream_latest_snapshots(
    spark: SparkSession, captures: str, output: str, pace: Pace = Pace()
) -> DataFrame:
    """Upsert each page's latest successful capture into ``latest``. Late arrivals never overwrite a newer capture."""
    latest = UpsertTable(
        Table(
            spark,
            f"{output}/latest",
            "urlkey string, captured_at timestamp, url string, digest string",
        ),
        merge=lambda df: first_per_key(df, ["urlkey"], [newest(), "url", "digest"]),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        latest.upsert(
            batch.filter(is_success() & has_time()).select(
                *PAGE_TIME_KEYS, "url", "digest"
            ),
            make_batch_tag(batch_id),
        )

    run_stream(spark, captures, "history_captures", output, process_batch, pace)
    return latest.read()


def stream_site_counts(
    spark: SparkSession, captures: str, output: str, pace: Pace = Pace()
) -> DataFrame:
    """Aggregate captures, errors and bytes by site and month into ``counts``; late rows update their capture month."""
    schema = f"site string, month_start date, {', '.join(f'{name} bigint' for name in _COUNTERS)}"
    counts = UpsertTable(
        Table(spark, f"{output}/counts", schema),
        merge=lambda df: df.groupBy("site", "month_start").agg(
            *(F.sum(name).alias(name) for name in _COUNTERS)
        ),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        increments = batch.filter(has_time()).select(
            site_of("urlkey").alias("site"),
            trunc(utc_date("captured_at"), "month").alias("month_start"),
            expr("1L AS captures"),
            expr("if(statuscode >= 400, 1L, 0L) AS errors"),
            expr("coalesce(length, 0) AS total_length"),
        )
        counts.upsert(increments, make_batch_tag(batch_id))

    run_stream(spark, captures, "history_captures", output, process_batch, pace)
    return counts.read()


def detect_content_changes(incoming: DataFrame, current: DataFrame) -> DataFrame:
    """Return change alerts from applying ``incoming``, in ``loaded_at`` order, to each page's ``current`` capture.

    A capture becomes current unless one at least as recent arrived before it. This is evaluated for all captures at
    once, without iterating over a page's history, by checking that no later capture was loaded earlier.
    """
    with_load_order = incoming.selectExpr(
        *PAGE_TIME_KEYS, "digest", "unix_micros(loaded_at) AS turn"
    )
    combined = with_load_order.unionByName(
        current.withColumn("turn", lit(_INITIAL_WATERMARK))
    )
    deduplicated = first_per_key(combined, PAGE_TIME_KEYS, ["turn", "digest"])

    timelines = Timelines.of(incoming)
    in_order = timelines.look(deduplicated, overtaken=min_after("turn")).filter(
        "overtaken IS NULL OR overtaken >= turn"
    )
    with_previous = timelines.look(
        in_order, replaced=previous("struct(captured_at, digest)")
    )
    return with_previous.filter("digest != replaced.digest").selectExpr(
        *PAGE_TIME_KEYS,
        "digest",
        "replaced.captured_at AS previous_at",
        "replaced.digest AS previous_digest",
    )


def stream_change_alerts(
    spark: SparkSession, captures: str, output: str, pace: Pace = Pace()
) -> DataFrame:
    """Append to ``alerts`` whenever the content of a page's latest capture differs from the previous one.

    The ``current`` table stores each page's latest capture. Late and duplicate rows neither raise nor retract alerts.
    Files may contain loads in any order, so micro-batches are first written to ``staged``, and all available rows are
    then applied in ``loaded_at`` order. Rows from a load no newer than one already applied would invalidate the alerts,
    so they fail the job.
    """
    staged = Table(
        spark,
        f"{output}/staged",
        f"{_CAPTURE_STATE_SCHEMA}, loaded_at timestamp, batch bigint",
    )
    progress = Table(
        spark, f"{output}/step", "after bigint, through bigint, newest_load bigint"
    )
    alerts = Table(
        spark,
        f"{output}/alerts",
        f"{_CAPTURE_STATE_SCHEMA}, previous_at timestamp, previous_digest string",
    )
    current = UpsertTable(
        Table(
            spark, f"{output}/current", f"{_CAPTURE_STATE_SCHEMA}, loaded_at timestamp"
        ),
        merge=lambda df: first_per_key(
            df, ["urlkey"], [newest(), "loaded_at", "digest"]
        ),
    )

    def stage_batch(batch: DataFrame, batch_id: int) -> None:
        valid_captures = batch.filter(
            is_success() & has_time() & is_known_digest("digest")
        )
        with_batch_id = valid_captures.selectExpr(
            *PAGE_TIME_KEYS, "digest", "loaded_at", f"{batch_id}L AS batch"
        )
        staged.append(with_batch_id, make_batch_tag(batch_id))

    def commit_batches(batch_range: Row) -> None:
        if current.table.was_last_written_as(
            tag := make_batch_tag(batch_range.through)
        ):
            return
        incoming = (
            staged.read()
            .filter(col("batch").between(batch_range.after + 1, batch_range.through))
            .drop("batch")
        )
        previous_state = current.merge(
            maybe_matching(current.table.read_or_empty(), incoming, ["urlkey"])
        )
        # Write the alerts before updating the state, so that a retry still sees the previous state.
        alerts.append(
            detect_content_changes(incoming, previous_state.drop("loaded_at")), tag
        )
        current.upsert(incoming, tag)

    def process_staged_batches() -> None:
        """Record each batch range before applying it, so that a restart resumes with exactly the same batches."""
        last_range = progress.read().first() if progress.exists() else None
        if last_range:
            commit_batches(last_range)
        if batch_range := _get_pending_batches(staged.read_or_empty(), last_range):
            progress.replace(
                spark.range(1).selectExpr(
                    *(
                        f"{value}L AS {name}"
                        for name, value in batch_range.asDict().items()
                    )
                )
            )
            commit_batches(batch_range)

    run_stream(
        spark,
        captures,
        "history_captures",
        output,
        stage_batch,
        pace,
        process_staged_batches,
    )
    return alerts.read_or_empty()


def _get_pending_batches(staged: DataFrame, last_range: Row | None) -> Row | None:
    """Return the range of batches staged after ``last_range`` and their latest load time, or None if they have no rows."""
    last_batch_id = last_range.through if last_range else -1
    load_time = unix_micros("loaded_at")
    pending = staged.filter(col("batch") > last_batch_id)
    max_batch_id, min_load_time, max_load_time = pending.agg(
        F.max("batch"), F.min(load_time), F.max(load_time)
    ).first()
    if max_batch_id is None:
        return None
    if last_range and min_load_time <= last_range.newest_load:
        raise ValueError(
            "Rows have arrived for a load that is no newer than one already applied; start a new output"
        )
    return Row(after=last_batch_id, through=max_batch_id, newest_load=max_load_time)
