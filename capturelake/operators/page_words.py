"""Temporal inverted index: which words appeared on which pages during which periods."""

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, explode
from pyspark.sql.types import ArrayType, StringType

from capturelake.functions.html import decode_text, scan_markup
from capturelake.functions.times import Instant, timestamp_literal
from capturelake.operators.content import HAS_ADDRESS, with_snapshot_fields
from capturelake.operators.histories import PAGE_TIME_KEYS
from capturelake.operators.relational import first_per_key
from capturelake.operators.selection import is_html_page
from capturelake.operators.timeline import Timelines, following, previous, sum_before
from capturelake.session import materialize
from capturelake.sources.bodies import BodyStore

_WORD = r"[\p{L}\p{M}\p{Nd}]+"
_BINARY_BYTE = rb"[\x00-\x08\x0E-\x1F]"


def extract_words(text: str) -> set[str]:
    """Tokenize text into distinct lowercase words: maximal runs of Unicode letters, marks and digits."""
    return set(map(str.lower, regex.findall(_WORD, text)))


def _extract_page_words(body: bytes | None) -> list[str] | None:
    if body is None or regex.search(_BINARY_BYTE, body):
        return None
    try:
        html = body.decode()
    except UnicodeDecodeError:
        html = body.decode("latin-1")
    return sorted(
        extract_words(" ".join(decode_text(text) for text, _, _ in scan_markup(html)))
    )


@arrow_udf(ArrayType(StringType()))
def _extract_page_words_batch(bodies: pa.Array) -> pa.Array:
    return pa.array(map(_extract_page_words, bodies.to_pylist()), pa.list_(pa.string()))


def snapshot_words(captures: DataFrame, store: BodyStore) -> DataFrame:
    """Return one stored, successful HTML snapshot per page and timestamp with its visible ``words`` (null if binary)."""
    pages = (
        captures.filter(is_html_page())
        .filter(HAS_ADDRESS)
        .select(*PAGE_TIME_KEYS, "url")
        .distinct()
    )
    tokenized = with_snapshot_fields(
        pages, store, words=_extract_page_words_batch("body")
    )
    return first_per_key(
        tokenized.filter("error IS NULL").drop("error"), PAGE_TIME_KEYS, ["url"]
    )


def word_periods(snapshots: DataFrame) -> DataFrame:
    """Return one validity period per ``word``, page and run of consecutive ``snapshots`` containing the word.

    Each snapshot's word array is diffed against its neighbours, so only added or removed words are exploded into rows.
    """
    timelines = Timelines.of(snapshots)
    window_exprs = {
        "before": previous("words"),
        "after": following("words"),
        "gone_at": following("captured_at"),
    }
    with_neighbours = timelines.look(
        snapshots.select(*PAGE_TIME_KEYS, "words"),
        number=sum_before("1"),
        **window_exprs,
    )
    added, removed = (
        f"array_except(words, coalesce({neighbour}, array()))"
        for neighbour in ("before", "after")
    )
    explode_sql = f"posexplode(array({added}, {removed})) AS (goes, words)"
    changes = with_neighbours.selectExpr(
        *PAGE_TIME_KEYS, "number", "gone_at", explode_sql
    )
    events = materialize(changes.withColumn("word", explode("words")).drop("words"))

    period_end = following("if(goes = 1, struct(captured_at, number, gone_at), NULL)")
    return (
        timelines.look(events, apart=["word"], then_by=["goes"], last=period_end)
        .filter("goes = 0")
        .selectExpr(
            "word",
            "urlkey",
            "captured_at AS first_seen",
            "last.captured_at AS last_seen",
            "last.gone_at",
            "last.number - number + 1 AS snapshots",
        )
    )


def pages_with_words(periods: DataFrame, query: str, as_of: Instant) -> DataFrame:
    """Find pages whose latest snapshot at ``as_of`` has every word in ``query``, with ``since`` and ``until`` bounds."""
    if not (words := extract_words(query)):
        raise ValueError(f"There is no word to search for in {query!r}")
    has_started = col("first_seen") <= timestamp_literal(as_of)
    has_ended = col("gone_at") <= timestamp_literal(as_of)
    active_periods = periods.filter(
        col("word").isin(*words) & has_started & ~has_ended.eqNullSafe(True)
    )
    pages = active_periods.groupBy("urlkey").agg(
        count("*").alias("words"),
        F.max("first_seen").alias("since"),
        F.min("gone_at").alias("until"),
    )
    return pages.filter(col("words") == len(words)).drop("words")
