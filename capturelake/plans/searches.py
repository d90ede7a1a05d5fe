"""Full-text and wildcard searches, which cannot use an index's sort order, and the jobs that build their indexes."""

from pyspark.sql import DataFrame, SparkSession

from capturelake.functions.patterns import like
from capturelake.operators.page_words import (
    pages_with_words,
    snapshot_words,
    word_periods,
)
from capturelake.operators.trigrams import prune_files_by_trigrams, summarize_trigrams
from capturelake.session import materialize
from capturelake.sinks.tables import Table, overwrite_table
from capturelake.sources.datasets import read_table
from capturelake.sources.stores import open_bodies

_WORD_PERIODS_SCHEMA = (
    "word string, urlkey string, first_seen timestamp, gone_at timestamp"
)
_TRIGRAMS_SCHEMA = "file string, field string, bits map<int, bigint>"


def index_page_words(
    spark: SparkSession, index: str, bodies: str, output: str
) -> DataFrame:
    """Build ``words``, an inverted index of the periods when each word appeared on each page, from stored HTML snapshots.

    The table is sorted by word so searches can skip most of it. Snapshots detected as binary are written to ``binary``.
    """
    body_store = open_bodies(spark, bodies, selective=False)
    snapshots_df = materialize(
        snapshot_words(read_table(spark, index, "history_captures"), body_store)
    )
    overwrite_table(
        snapshots_df.filter("words IS NULL").drop("words"), f"{output}/binary"
    )
    periods_df = word_periods(snapshots_df.filter("words IS NOT NULL"))
    return overwrite_table(
        periods_df.orderBy("word", "urlkey", "first_seen"), f"{output}/words"
    )


def search_page_words(
    spark: SparkSession, words: str, text: str, moment: str, output: str
) -> DataFrame:
    """Write the pages that contained every word in ``text`` at ``moment`` to ``pages``, using only the ``words`` table."""
    return overwrite_table(
        pages_with_words(
            Table(spark, words, _WORD_PERIODS_SCHEMA).read(), text, moment
        ),
        f"{output}/pages",
    )


def summarize_index(
    spark: SparkSession, index: str, output: str, archive: str = "history"
) -> DataFrame:
    """Build ``trigrams``, a per-file trigram summary of ``url`` and, if present, ``urlkey`` in a history or crawl index."""
    captures_df = read_table(spark, index, f"{archive}_captures")
    fields = [field for field in ("url", "urlkey") if field in captures_df.columns]
    return overwrite_table(
        summarize_trigrams(captures_df, fields), f"{output}/trigrams"
    )


def search_index(
    spark: SparkSession,
    index: str,
    trigrams: str,
    pattern: str,
    output: str,
    archive: str = "history",
    field: str = "url",
) -> DataFrame:
    """Write rows whose ``url`` or ``urlkey`` matches a wildcard pattern to ``captures``, pruning files with ``trigrams``."""
    captures_df = read_table(spark, index, f"{archive}_captures")
    summaries_df = Table(spark, trigrams, _TRIGRAMS_SCHEMA).read()
    matches_df = prune_files_by_trigrams(
        captures_df, summaries_df, field, pattern
    ).filter(like(field, pattern))
    return overwrite_table(matches_df, f"{output}/captures")
