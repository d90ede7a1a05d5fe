"""Page content analyses: value tracking, line diffs and digest validation."""

from collections import Counter
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    lag,
    sequence,
    sha1,
    sha2,
    unhex,
)
from pyspark.sql.types import LongType, StructField, StructType

from capturelake.functions.digests import is_known_digest, sha1_to_base32
from capturelake.functions.html import select_texts
from capturelake.functions.text import counter_value, repair_utf8
from capturelake.functions.times import Instant, utc_date, utc_year
from capturelake.functions.urls import without_scheme
from capturelake.operators.content import (
    HAS_ADDRESS,
    decoded_body,
    with_record_fields,
    with_snapshot_fields,
)
from capturelake.operators.histories import PAGE_TIME_KEYS
from capturelake.operators.relational import (
    first_per_key,
    maybe_matching,
    splittable_join,
    with_column_once,
)
from capturelake.operators.selection import (
    captured_in_period,
    is_html_page,
    url_matches,
)
from capturelake.operators.thinning import distinct_on
from capturelake.operators.timeline import Timelines, previous, sum_before
from capturelake.schemas import SNAPSHOT_KEY_COLUMNS
from capturelake.session import materialize
from capturelake.sources.bodies import BodyStore
from capturelake.sources.warc import WarcStore


def with_display_columns(captures: DataFrame) -> DataFrame:
    """Add the ``year``, ``display_url`` and ``capture_date`` columns used in reports."""
    return captures.withColumns(
        {
            "year": utc_year("captured_at"),
            "display_url": without_scheme("url"),
            "capture_date": utc_date("captured_at").cast("string"),
        }
    )


def track_page_values(
    captures: DataFrame,
    store: BodyStore,
    url_pattern: str,
    selectors: Mapping[str, str],
    after: Instant | None = None,
) -> DataFrame:
    """Extract the text for each selector from every page's first successful HTML snapshot of each year.

    Only these snapshots are fetched, decoded and parsed. Snapshots without a body are kept, with ``has_body`` false.
    """
    filtered = captures.filter(
        url_matches(url_pattern) & is_html_page() & captured_in_period(after=after)
    )
    yearly_snapshots = materialize(
        distinct_on(filtered.select(*PAGE_TIME_KEYS, "url"), "urlkey", "year")
    )
    parsed = with_snapshot_fields(
        yearly_snapshots, store, texts=select_texts(repair_utf8("body"), selectors)
    )
    return with_display_columns(parsed).selectExpr(
        "urlkey",
        "year",
        "display_url",
        "capture_date",
        "error IS NULL AS has_body",
        "texts.*",
    )


def counter_growth(tracked: DataFrame, counter_col: str) -> DataFrame:
    """Parse a tracked text column as ``count`` and add its ``gain`` since the page's ``previous_year`` with a count."""
    counts = tracked.select(
        "urlkey", "year", counter_value(counter_col).alias("count")
    ).filter("count IS NOT NULL")
    # A page has one row per year here, so its window partition is small.
    window = Window.partitionBy("urlkey").orderBy("year")
    return counts.withColumns(
        {
            "previous_year": lag("year").over(window),
            "gain": col("count") - lag("count").over(window),
        }
    )


def _count_line_changes(earlier: bytes, later: bytes) -> tuple[int, int, int] | None:
    if earlier == later:
        return None
    line_deltas = Counter(later.split(b"\n"))
    line_deltas.subtract(earlier.split(b"\n"))
    del line_deltas[b""]
    return (+line_deltas).total(), (-line_deltas).total(), len(later) - len(earlier)


_CHANGES = ("lines_added", "lines_removed", "size_change")
_VERSIONS_PER_CHUNK = 64


@arrow_udf(StructType([StructField(name, LongType()) for name in _CHANGES]))
def _line_changes(earlier: pa.Array, later: pa.Array) -> pa.Array:
    changes = list(map(_count_line_changes, earlier.to_pylist(), later.to_pylist()))
    return pa.array(changes, pa.struct([(name, pa.int64()) for name in _CHANGES]))


def line_differences(captures: DataFrame, bodies: DataFrame) -> DataFrame:
    """Count lines added and removed, ignoring order, between a page's consecutive stored HTML snapshots that differ.

    Only the first body of each version is shuffled, still undecoded. A page's versions are compared in small chunks,
    each of which also includes the last version of the previous chunk, so a hot page is spread across many tasks.
    """
    join_keys = list(SNAPSHOT_KEY_COLUMNS)
    versions = _changed_snapshots(captures, bodies)
    candidate_bodies = (
        maybe_matching(bodies, versions, join_keys)
        .repartition(*join_keys)
        .dropDuplicates(join_keys)
    )
    chunk, next_row_chunk = (
        expr(f"(number + {offset}) DIV {_VERSIONS_PER_CHUNK}") for offset in (0, 1)
    )
    chunked = versions.join(candidate_bodies, join_keys).withColumn(
        "stretch", explode(sequence(chunk, next_row_chunk))
    )
    previous_body = lag("body").over(
        Window.partitionBy("urlkey", "stretch").orderBy("number")
    )
    pairs = chunked.withColumn("earlier", previous_body).filter("earlier IS NOT NULL")
    diffs = with_column_once(
        pairs, "changes", _line_changes(decoded_body("earlier"), decoded_body("body"))
    )
    return diffs.filter("changes IS NOT NULL").select(
        *PAGE_TIME_KEYS, "previous_at", "changes.*"
    )


def _changed_snapshots(captures: DataFrame, bodies: DataFrame) -> DataFrame:
    """Return snapshots whose raw body differs from the one at ``previous_at``, with a 0-based version ``number``."""
    join_keys = list(SNAPSHOT_KEY_COLUMNS)
    pages = (
        captures.filter(is_html_page())
        .filter(HAS_ADDRESS)
        .select(*PAGE_TIME_KEYS, "url")
    )
    hashes = bodies.select(
        *join_keys, unhex(sha2("body", 256)).alias("served")
    ).distinct()
    snapshots = materialize(
        first_per_key(
            splittable_join(pages, hashes, join_keys), PAGE_TIME_KEYS, ["url"]
        )
    )

    timelines = Timelines.of(snapshots)
    lagged = timelines.look(
        snapshots, previous_at=previous("captured_at"), served_before=previous("served")
    )
    numbered = timelines.look(
        lagged.filter("NOT served <=> served_before"), number=sum_before("1")
    )
    return materialize(numbered.select(*PAGE_TIME_KEYS, "url", "previous_at", "number"))


def digest_mismatches(
    history: DataFrame, bodies: BodyStore, crawls: DataFrame, warcs: WarcStore
) -> DataFrame:
    """Return the distinct captures from both archives whose stored content does not match the digest in the index."""
    capture_cols = [*SNAPSHOT_KEY_COLUMNS, "digest"]
    snapshots = with_snapshot_fields(
        history.filter(is_known_digest("digest")), bodies, sha1=sha1("body")
    )
    records = with_record_fields(
        crawls.filter(is_known_digest("digest")), warcs, sha1=sha1("response.body")
    )
    combined = snapshots.selectExpr(
        "'history' AS archive", *capture_cols, "sha1"
    ).unionByName(records.selectExpr("'crawl' AS archive", *capture_cols, "sha1"))
    digests = (
        combined.filter("sha1 IS NOT NULL")
        .withColumn("actual_digest", sha1_to_base32("sha1"))
        .drop("sha1")
    )
    return digests.filter("digest != actual_digest").distinct()
