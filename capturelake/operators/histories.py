"""Time-series operators over page captures: gaps, content versions, revisits, point-in-time state and removed pages.

Every operator first deduplicates to one row per page and timestamp, so duplicates are dropped before any shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from capturelake.functions.digests import is_known_digest
from capturelake.functions.requests import REPLAY_SERVICE, replay_url
from capturelake.functions.times import Instant, to_utc, whole_seconds_between
from capturelake.operators.relational import (
    first_per_key,
    group_by_hashed,
    newest,
    sort_key,
    splittable_join,
)
from capturelake.operators.selection import (
    captured_in_period,
    has_time,
    is_success,
    with_urlkey,
)
from capturelake.operators.timeline import Timelines, following, previous, sum_before
from capturelake.session import materialize

PAGE_TIME_KEYS = ["urlkey", "captured_at"]

_IS_REVISIT = "mimetype <=> 'warc/revisit'"
_IS_GONE = "statuscode IN (404, 410)"


def sightings(captures: DataFrame) -> DataFrame:
    """Return one known content digest per page and timestamp, resolving conflicts with the minimum digest."""
    with_digest = captures.filter(has_time() & is_known_digest("digest"))
    return (
        group_by_hashed(with_digest, PAGE_TIME_KEYS)
        .agg(F.min("digest").alias("digest"))
        .select(*PAGE_TIME_KEYS, "digest")
    )


def capture_gaps(captures: DataFrame) -> DataFrame:
    """Return each page's distinct capture timestamps, with the next timestamp and the ``gap_seconds`` between them."""
    capture_times = captures.filter(has_time()).select(*PAGE_TIME_KEYS)
    with_next = Timelines.of(capture_times).look(
        capture_times.distinct(), next_at=following("captured_at")
    )
    return with_next.select(
        *PAGE_TIME_KEYS,
        "next_at",
        whole_seconds_between("captured_at", "next_at").alias("gap_seconds"),
    )


def content_versions(captures: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each page's content. Reverting to an earlier digest starts a new version."""
    content_captures = captures.filter(is_success() | expr(_IS_REVISIT))
    timelines = Timelines.of(content_captures)
    with_neighbours = timelines.look(
        sightings(content_captures),
        earlier=previous("digest"),
        next_at=following("captured_at"),
    )
    is_new_version = "bigint(NOT digest <=> earlier)"
    numbered = timelines.look(
        with_neighbours, versions_before=sum_before(is_new_version)
    )
    return numbered.groupBy(
        "urlkey", expr(f"versions_before + {is_new_version} AS version_no"), "digest"
    ).agg(
        F.min("captured_at").alias("valid_from"),
        F.max("captured_at").alias("last_seen"),
        max_by("next_at", "captured_at").alias("valid_to"),
        count("*").alias("sightings"),
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Resolve each revisit record to the latest original capture at or before it with the same page and digest."""
    detail_columns = ["url", "statuscode", "mimetype"]
    with_digest = captures.filter(has_time() & is_known_digest("digest"))
    has_payload = expr(f"statuscode > 0 AND NOT {_IS_REVISIT}")
    deduplicated = group_by_hashed(with_digest, [*PAGE_TIME_KEYS, "digest"]).agg(
        expr(f"any({_IS_REVISIT}) AS revisited"),
        min_by(
            struct("captured_at", *detail_columns),
            when(has_payload, sort_key(*detail_columns)),
        ).alias("held"),
    )
    revisits = (
        Timelines.of(with_digest)
        .look(deduplicated, apart=["digest"], held_before=previous("held"))
        .filter("revisited")
    )
    return revisits.withColumn("original", coalesce("held", "held_before")).selectExpr(
        *PAGE_TIME_KEYS,
        "digest",
        "original.captured_at AS original_at",
        "original.url AS original_url",
        "original.statuscode AS original_status",
        "original.mimetype AS original_type",
    )


def nearest_captures(probes: DataFrame, captures: DataFrame) -> DataFrame:
    """Join each probe to the capture of its page that is nearest in time (a bidirectional as-of join).

    Ties go to the earlier capture. ``gap_seconds`` is negative for an earlier capture. Probes without a timestamp are
    dropped. Both inputs are unioned into one timeline, so each probe is compared with at most two adjacent captures.
    """
    probe_rows = materialize(with_urlkey(probes.filter(has_time()))).withColumn(
        "_is_probe", lit(True)
    )
    timestamped = captures.filter(has_time()).select(*PAGE_TIME_KEYS, "url")
    capture_rows = first_per_key(timestamped, PAGE_TIME_KEYS, ["url"]).selectExpr(
        *PAGE_TIME_KEYS, "struct(captured_at, url) AS _capture", "false AS _is_probe"
    )
    timelines = Timelines.of(
        timestamped.select("urlkey").unionByName(probe_rows.select("urlkey"))
    )
    combined = probe_rows.unionByName(capture_rows, allowMissingColumns=True)
    with_neighbours = timelines.look(
        combined,
        then_by=["_is_probe"],
        _before=previous("_capture"),
        _after=following("_capture"),
    )

    probe_us, before_us, after_us = (
        f"unix_micros({prefix}captured_at)" for prefix in ("", "_before.", "_after.")
    )
    nearest = expr(
        f"if(_before IS NULL OR {after_us} - {probe_us} < {probe_us} - {before_us}, _after, _before)"
    )
    return (
        with_neighbours.filter("_is_probe")
        .withColumn("_nearest", nearest)
        .selectExpr(
            *probes.columns,
            "_nearest.captured_at AS nearest_at",
            "_nearest.url AS nearest_url",
            f"{whole_seconds_between.sql('captured_at', '_nearest.captured_at')} AS gap_seconds",
        )
    )


def states_as_of(captures: DataFrame, timestamps: Sequence[Instant]) -> DataFrame:
    """Return every page's latest capture at or before each of ``timestamps``, with that timestamp as ``as_of``.

    Captures are first bucketed by the next as-of timestamp. Only the latest per page and bucket is carried forward.
    """
    order = [newest(), "url", "digest", "statuscode"]
    later_timestamps = F.filter(
        lit(sorted(set(map(to_utc, timestamps)))), lambda ts: ts >= col("captured_at")
    )
    bucketed = captures.filter(
        captured_in_period(until=max(map(to_utc, timestamps)))
    ).withColumn("as_of", later_timestamps[0])
    latest_per_bucket = first_per_key(bucketed, ["as_of", "urlkey"], order)
    return first_per_key(
        latest_per_bucket.withColumn("as_of", explode(later_timestamps)),
        ["as_of", "urlkey"],
        order,
    )


def vanished_pages(captures: DataFrame, service: str = REPLAY_SERVICE) -> DataFrame:
    """Find formerly successful pages that now return 404 or 410, with ``gone_since`` and the last good replay URL."""
    responses = captures.filter(has_time() & (col("statuscode") > 0)).select(
        *PAGE_TIME_KEYS, "statuscode", "url"
    )
    last_status = min_by("statuscode", sort_key(newest(), "statuscode")).alias(
        "statuscode"
    )
    gone_pages = (
        group_by_hashed(responses, ["urlkey"]).agg(last_status).filter(_IS_GONE)
    )
    # Few pages are gone, so filter to those before deduplicating to one status per timestamp.
    gone_page_responses = splittable_join(
        responses,
        gone_pages.selectExpr("urlkey", "statuscode AS last_status"),
        ["urlkey"],
    )
    statuses = first_per_key(gone_page_responses, PAGE_TIME_KEYS, ["statuscode", "url"])

    last_good = first_per_key(
        statuses.filter(is_success()), ["urlkey"], [newest()]
    ).selectExpr(
        "urlkey",
        "captured_at AS last_good_at",
        f"{replay_url.sql('url', 'captured_at', service)} AS replay_url",
    )
    gone_after_last_good = splittable_join(
        statuses.filter(_IS_GONE), last_good, ["urlkey"]
    ).filter("captured_at > last_good_at")
    return first_per_key(gone_after_last_good, ["urlkey"], ["captured_at"]).selectExpr(
        "urlkey",
        "last_status",
        "last_good_at",
        "captured_at AS gone_since",
        "replay_url",
    )
