"""Per-file trigram summaries of an index, used to prune files for wildcard patterns.

A pattern such as ``%/docs/%.htm_`` has no literal prefix, so the sort order cannot help. However, a file can only match
if it contains every trigram of the pattern's literal parts. A summary hashes each trigram to one bit of a fixed 32 KB
bitmap, so false positives are possible, but a file with a match is never skipped.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from capturelake.functions.expression import quote_all

# Include size and modification time so that overwriting a file invalidates its summary.
_FILE_ID = "concat_ws(' ', _metadata.file_path, _metadata.file_size, unix_millis(_metadata.file_modification_time))"
_WORD = "shiftrightunsigned(hash(gram), 20)"
_BIT = "shiftleft(1L, hash(gram) & 63)"


def summarize_trigrams(index: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Build a trigram bitmap per ``file`` and text field of a stored table. ``bits`` maps word indexes to bitmasks."""
    map_args = ", ".join(f"'{field}', {field}" for field in fields)
    texts = index.selectExpr(
        f"{_FILE_ID} AS file", f"explode(map({map_args})) AS (field, text)"
    ).fillna("", "text")
    positions = texts.withColumn(
        "place", expr("explode(sequence(1, greatest(length(text) - 2, 1)))")
    )
    trigrams = positions.withColumn("gram", expr("substring(text, place, 3)"))
    bitmasks = trigrams.groupBy("file", "field", expr(f"{_WORD} AS word")).agg(
        expr(f"bit_or({_BIT}) AS bits")
    )
    return bitmasks.groupBy("file", "field").agg(
        expr("map_from_entries(collect_list(struct(word, bits))) AS bits")
    )


def prune_files_by_trigrams(
    index: DataFrame, summaries: DataFrame, field: str, pattern: str
) -> DataFrame:
    """Return the rows of files in which ``field``, or any substring of it, could match a ``like`` pattern.

    Pruned files are not opened. Files without a summary are always read.
    """
    literals = re.split("[%_]", pattern)
    if not (
        trigrams := {
            literal[i : i + 3] for literal in literals for i in range(len(literal) - 2)
        }
    ):
        return index
    lacks_trigram = f"exists(array({quote_all(sorted(trigrams))}), gram -> zeroifnull(bits[{_WORD}]) & {_BIT} = 0)"
    pruned_files = (
        summaries.filter(col("field") == field).filter(lacks_trigram).select("file")
    )
    # Safe to collect: Spark already holds the table's full file listing on the driver, which is larger.
    pruned_ids_sql = quote_all(file for (file,) in pruned_files.collect())
    return (
        index.filter(f"{_FILE_ID} NOT IN ({pruned_ids_sql})")
        if pruned_ids_sql
        else index
    )
