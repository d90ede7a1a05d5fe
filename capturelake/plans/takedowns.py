"""Remove all archived data that matches a set of URL patterns, to comply with a legal or privacy request."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from capturelake.functions.expression import quote
from capturelake.functions.urls import matches_pattern, url_key
from capturelake.operators.content import HAS_POINTER, required_byte_ranges
from capturelake.operators.relational import (
    maybe_matching,
    splittable_join,
    with_column_once,
)
from capturelake.schemas import RECORD_KEY_COLUMNS
from capturelake.session import materialize
from capturelake.sinks.staging import new_generation
from capturelake.sources.datasets import load, get_table_location
from capturelake.sources.warc import WarcTable

_INDEXED_TABLES = ("history_captures", "replay_bodies", "crawl_captures")
# Records that start in the same source file segment of this size form one new file, which must fit in a single row.
_NEW_FILE_BYTES = 32 * 1024 * 1024


def take_down(
    spark: SparkSession, data_dir: str, output: str, url_patterns: Sequence[str] = ()
) -> str:
    """Write both indexes, the bodies and the WARC files to a new data folder, excluding data that matches any pattern.

    The folder is committed atomically as a numbered generation under ``output``, and its path is returned. Rows are
    matched on their stored URL key or the key derived from their URL. WARC files referenced by a removed capture are
    rewritten to contain only records that a retained capture can read and no removed capture references; all other
    files are unchanged. The ``takedown_log`` table lists removed rows, dropped records and cleared pointers, without
    any content.
    """
    if not url_patterns or {"", "*"} & set(url_patterns):
        raise ValueError("A takedown needs URL patterns that name what is to go")
    flagged_tables = {
        name: _with_removal_flag(load(spark, data_dir, name), url_patterns)
        for name in _INDEXED_TABLES
    }
    flagged_tables["crawl_captures"] = materialize(flagged_tables["crawl_captures"])
    output_tables = {
        name: df.filter("NOT is_removed").drop("is_removed")
        for name, df in flagged_tables.items()
    }
    removed_df = flagged_tables["crawl_captures"].filter("is_removed")
    files_df = load(spark, data_dir, "warc_files")
    affected_names_df = materialize(
        files_df.select("filename").join(
            removed_df.select("filename").distinct(), "filename", "left_semi"
        )
    )
    affected_files_df, unaffected_files_df = _split_by_name(files_df, affected_names_df)

    file_flags_df = affected_names_df.withColumn("is_touched", lit(True))
    retained_df = splittable_join(
        output_tables["crawl_captures"], file_flags_df, ["filename"], "left"
    )
    removed_keys_df = removed_df.select(*RECORD_KEY_COLUMNS).distinct()
    ranges_df = materialize(
        required_byte_ranges(retained_df.filter("is_touched")).join(
            removed_keys_df, list(RECORD_KEY_COLUMNS), "left_anti"
        )
    )
    repacked_df = materialize(
        _repack_members(
            WarcTable(files_df).read(ranges_df, inflate=False).filter("error IS NULL")
        )
    )
    pointer_map_df = repacked_df.selectExpr("inline(moves)")
    remapped_df = materialize(
        splittable_join(
            retained_df, pointer_map_df, RECORD_KEY_COLUMNS, "left"
        ).withColumn("new", _new_pointer())
    )
    pointer_columns = {
        name: coalesce(f"new.{name}", name) for name in (*RECORD_KEY_COLUMNS, "length")
    }
    output_tables["crawl_captures"] = remapped_df.withColumns(pointer_columns).select(
        output_tables["crawl_captures"].columns
    )
    output_tables["warc_files"] = unaffected_files_df.union(
        repacked_df.select(files_df.columns)
    )

    records_df = (
        WarcTable(affected_files_df)
        .scan(past_damage=True)
        .select(*RECORD_KEY_COLUMNS, "length")
    )
    log_dfs = [
        _to_log_rows("removed", name, df.filter("is_removed"))
        for name, df in flagged_tables.items()
    ]
    log_dfs.append(
        _to_log_rows(
            "dropped",
            "warc_files",
            records_df.join(pointer_map_df, list(RECORD_KEY_COLUMNS), "left_anti"),
        )
    )
    log_dfs.append(
        _to_log_rows(
            "cleared", "crawl_captures", remapped_df.filter("new.filename = ''")
        )
    )
    output_tables["takedown_log"] = reduce(
        lambda acc, log_df: acc.unionByName(log_df, allowMissingColumns=True), log_dfs
    )

    with new_generation(spark, output) as (staging_dir, generation_dir):
        for name, df in output_tables.items():
            df.write.parquet(get_table_location(staging_dir, name))
    return generation_dir


def _with_removal_flag(df: DataFrame, url_patterns: Sequence[str]) -> DataFrame:
    key_columns = ["_key", *({"urlkey"} & set(df.columns))]
    is_match = reduce(
        or_,
        (
            matches_pattern(key, quote(pattern))
            for key in key_columns
            for pattern in url_patterns
        ),
    )
    keyed_df = with_column_once(df, "_key", url_key("url"))
    return keyed_df.withColumn("is_removed", is_match.eqNullSafe(True)).drop("_key")


def _split_by_name(
    files_df: DataFrame, filenames_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split files into those listed in ``filenames_df`` and the rest. Only Bloom filter matches are joined by name."""
    candidates_df, unmatched_df = (
        maybe_matching(files_df, filenames_df, ["filename"], how)
        for how in ("left_semi", "left_anti")
    )
    return candidates_df.join(
        filenames_df, "filename", "left_semi"
    ), unmatched_df.union(candidates_df.join(filenames_df, "filename", "left_anti"))


def _repack_members(members_df: DataFrame) -> DataFrame:
    """Pack gzip members into new files, each with ``moves`` that map old record locations to ``new`` byte ranges."""
    offsets_df = members_df.selectExpr(
        "*", f"byte_offset DIV {_NEW_FILE_BYTES} AS stretch"
    ).selectExpr(
        "*",
        "sum(member_length) OVER (PARTITION BY filename, stretch ORDER BY byte_offset) - member_length AS start",
    )
    packed_df = offsets_df.groupBy("filename", "stretch").agg(
        expr("listagg(data) WITHIN GROUP (ORDER BY byte_offset) AS file_bytes"),
        expr("collect_list(struct(byte_offset, start, member_length)) AS records"),
    )
    filename_expr = (
        "concat_ws('.', filename, stretch, left(md5(file_bytes), 16), 'warc.gz')"
    )
    pointer_expr = (
        "struct(name AS filename, r.start AS byte_offset, r.member_length AS length)"
    )
    pointer_map_expr = f"transform(records, r -> struct(filename, r.byte_offset AS byte_offset, {pointer_expr} AS new)) AS moves"
    return packed_df.withColumn("name", expr(filename_expr)).selectExpr(
        pointer_map_expr, "name AS filename", "file_bytes"
    )


def _new_pointer() -> Column:
    """Return the updated pointer: null if the file was not rewritten, empty if the record was dropped or unreadable."""
    empty_pointer = "struct('' AS filename, 0L AS byte_offset, 0L AS length)"
    return expr(
        f"CASE WHEN {HAS_POINTER} AND new.length <= length THEN new WHEN is_touched THEN {empty_pointer} END"
    )


def _to_log_rows(event: str, source: str, df: DataFrame) -> DataFrame:
    log_columns = [
        name
        for name in ("url", "captured_at", *RECORD_KEY_COLUMNS, "length")
        if name in df.columns
    ]
    return df.select(
        lit(event).alias("event"), lit(source).alias("source"), *log_columns
    )
