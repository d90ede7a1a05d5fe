"""Tests that bucketed stores match the unbucketed tables, avoid shuffling content, and prune unneeded buckets."""

import re
from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, spark_partition_id

from capturelake.operators.content import (
    attach_records,
    attach_snapshots,
    with_record_fields,
    with_snapshot_fields,
)
from capturelake.plans import stores
from capturelake.plans.sql_functions import register_table_functions
from capturelake.sinks.buckets import BucketedTable
from capturelake.sinks.tables import Table
from capturelake.sources.catalog import read_catalog_from_data_dir
from capturelake.sources.datasets import load, get_table_location, get_table_locations
from capturelake.sources.stores import open_bodies, open_warcs
from capturelake.sources.warc import WarcTable
from capturelake.sources.warc_blocks import BLOCK_BYTES
from tests.support.awkward_archive import member, build_warc_record
from tests.support.brute_force import content as brute_force
from tests.support.brute_force.lookups import crawl_answer, history_answer
from tests.support.brute_force.parsing import decode_body, digest_of, summary
from tests.support.brute_force.recordings import has_pointer
from tests.support.brute_force.tables import UNKNOWN_DIGESTS, select_fields, table
from tests.support.rows import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    get_shuffled_binary_columns,
    corrupt_files,
    collect_tuples,
    values,
)

RANGES_SCHEMA = "filename string, byte_offset bigint, length bigint"


@pytest.fixture(scope="module")
def built(spark, awkward_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("stores") / "with space é")
    stores.store_bodies(
        spark, get_table_location(awkward_dir, "replay_bodies"), output_dir, buckets=5
    )
    stores.store_warc_blocks(
        spark, get_table_location(awkward_dir, "warc_files"), output_dir, buckets=3
    )
    return output_dir


def test_joins_captures_to_bodies_without_shuffling_or_broadcasting_content(
    spark, awkward_dir, built, cluster_like
):
    history_df = load(spark, awkward_dir, "history_captures")
    store = open_bodies(spark, f"{built}/bodies")
    expected = [
        brute_force.read_snapshot(awkward_dir, row)
        for row in table(awkward_dir, "history_captures")
    ]
    snapshots_df = attach_snapshots(history_df, store).select("response.*")
    sizes_df = with_snapshot_fields(history_df, store, size=F.length("body")).select(
        "size", "error"
    )
    assert get_shuffled_binary_columns(snapshots_df) == get_shuffled_binary_columns(
        sizes_df
    ) == [] and "Broadcast" not in get_physical_plan(snapshots_df)
    assert_same_rows(snapshots_df, expected)
    assert_same_rows(sizes_df, [(summary(body)[0], error) for body, error in expected])


def test_reads_over_300_000_ranges_without_shuffling_or_broadcasting_content(
    spark, cluster_like
):
    gzip_member = member(build_warc_record(b"body"))
    warc_table = WarcTable(
        create_df(
            spark,
            [(f"f{number}", gzip_member * 1_000) for number in range(4)],
            "warc_files",
        )
    )
    ranges_df = spark.range(320_000).selectExpr(
        "'f' || id % 5 AS filename", "id DIV 5 AS byte_offset", "999L AS length"
    )
    counts_df = (
        attach_records(ranges_df, warc_table)
        .groupBy(F.length("response.body"), "response.error")
        .count()
    )
    assert get_shuffled_binary_columns(
        counts_df
    ) == [] and "Broadcast" not in get_physical_plan(counts_df)
    valid_count = 4 * len(range(0, 64_000, len(gzip_member)))
    assert_same_rows(
        counts_df,
        [
            (4, None, valid_count),
            (None, "bad_gzip", 256_000 - valid_count),
            (None, "missing_file", 64_000),
        ],
    )


def test_block_store_matches_raw_files_for_cross_block_and_nested_members(
    spark, tmp_path
):
    small_member = member(build_warc_record(b"small"))
    # Gzip stores random bytes uncompressed, so the small member appears verbatim inside the large one.
    large_member = member(
        build_warc_record(
            Random(0).randbytes(BLOCK_BYTES + 50_000)
            + small_member
            + Random(1).randbytes(BLOCK_BYTES)
        )
    )
    data = (
        small_member
        + bytes(2 * BLOCK_BYTES - len(small_member) - 2)
        + small_member
        + large_member
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "f").write_bytes(data)
    (tmp_path / "in" / "g").write_bytes(b"no member")
    stores.store_warc_blocks(spark, f"{tmp_path}/in", str(tmp_path), buckets=2)
    offsets = [
        0,
        1,
        BLOCK_BYTES,
        2 * BLOCK_BYTES - 2,
        data.index(large_member),
        data.rindex(small_member),
        len(data) - 1,
        len(data),
    ]
    rows = [
        (name, offset, length)
        for name in "fgh"
        for offset in (*offsets, 2**62)
        for length in (20, 2**63 - 1)
    ]
    block_records_df, file_records_df = (
        with_record_fields(
            create_df(spark, rows, RANGES_SCHEMA),
            open_warcs(spark, f"{tmp_path}/{name}"),
            crc=crc32("record"),
        )
        for name in ("blocks", "in")
    )
    expected = collect_tuples(file_records_df)
    assert {error for *_, error in expected} == {
        None,
        "bad_gzip",
        "no_data",
        "missing_file",
    }
    assert_same_rows(block_records_df, expected)


def test_sql_functions_read_from_bucketed_stores(spark, awkward_dir, built):
    session = spark.newSession()
    lookup = {"url_pattern": "*.example", "max_results": 900}
    session.conf.set("spark.sql.maxMetadataStringLength", "100000")
    history_df, crawl_df = (
        load(session, awkward_dir, f"{name}_captures") for name in ("history", "crawl")
    )
    body_store = open_bodies(session, f"{built}/bodies")
    block_store = open_warcs(session, f"{built}/blocks")
    register_table_functions(
        session,
        history_df,
        body_store,
        crawl_df,
        block_store,
        read_catalog_from_data_dir(session, awkward_dir),
    )
    snapshots_df, records_df = (
        session.sql(
            f"SELECT response.body, response.error FROM {name}_index('*.example', max_results => 900)"
        )
        for name in ("history", "crawl")
    )
    assert all(
        re.search(r"PartitionFilters: \[.*array_contains\(Subq", get_physical_plan(df))
        for df in (snapshots_df, records_df)
    )
    assert_same_rows(
        snapshots_df,
        [
            brute_force.read_snapshot(awkward_dir, row)
            for row in history_answer(awkward_dir, lookup)
        ],
    )
    expected = (
        brute_force.record(awkward_dir, row)
        for row in crawl_answer(awkward_dir, lookup)
    )
    assert_same_rows(
        records_df, [(parsed.get("body"), error) for parsed, error in expected]
    )


def create_numbers_table(spark, table_dir: Path) -> BucketedTable:
    bucketed_table = BucketedTable(
        spark, str(table_dir), "id bigint, value binary", keys=("id",)
    )
    bucketed_table.add(
        spark.range(100).selectExpr(
            "id % 50 AS id", "binary(string(id % 50)) AS value"
        ),
        buckets=16,
    )
    return bucketed_table


def test_small_lookup_prunes_unneeded_buckets(spark, tmp_path):
    bucketed_table = create_numbers_table(spark, tmp_path)
    keys_df = spark.range(49, 51)
    required_buckets = {
        f"bucket={bucket_id}"
        for bucket_id in values(keys_df.selectExpr(bucketed_table.bucket_of_keys()))
    }
    corrupt_files(
        file
        for file in tmp_path.rglob("*.parquet")
        if file.parent.name not in required_buckets
    )
    assert_same_rows(bucketed_table.attach_to(keys_df), [(49, b"49"), (50, None)])


def test_hot_key_lookup_is_split_across_tasks(spark, cluster_like, tmp_path):
    skewed_df = spark.range(90_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 7, id) AS id"
    )
    counts_df = (
        create_numbers_table(spark, tmp_path)
        .attach_to(skewed_df)
        .groupBy(spark_partition_id(), "value")
        .count()
    )
    rows_per_task = [
        count for _, value, count in collect_tuples(counts_df) if value == b"7"
    ]
    assert sum(rows_per_task) == 30_001 and max(rows_per_task) < 20_000


def test_incremental_and_interrupted_writes_leave_one_row_per_key(spark, tmp_path):
    bucketed_table = create_numbers_table(spark, tmp_path)
    with pytest.raises(PySparkException, match="stopped"):
        bucketed_table.add(
            spark.range(200).selectExpr(
                "id", "if(id < 199, X'00', raise_error('stopped')) AS value"
            )
        )
    bucketed_table.add(spark.range(200, 210).selectExpr("id", "X'00' AS value"))
    (tmp_path / bucketed_table.live_versions()[0] / "_SUCCESS").rename(
        tmp_path / "_unset"
    )
    bucketed_table.add(
        spark.range(40, 60).selectExpr("id", "binary('new') AS value"), buckets=3
    )
    expected = [
        (number, str(number).encode() if number < 50 else b"new")
        for number in range(60)
    ]
    assert_same_rows(bucketed_table.read(), expected)
    assert_same_rows(bucketed_table.attach_to(spark.range(300)).dropna(), expected)
    assert not [
        catalog_table
        for catalog_table in spark.catalog.listTables()
        if not catalog_table.isTemporary
    ]


def test_shared_content_resolves_captures_by_digest_and_plans_missing_downloads(
    spark, data_dir, tmp_path
):
    bodies = [decode_body(row["body"])[1] for row in table(data_dir, "replay_bodies")]
    bodies_by_digest = {
        digest_of(body): body
        for body in bodies
        + [row["body"] for row in brute_force.readable_captures(data_dir)]
    }
    fetchable_counts = Counter()
    for archive, can_fetch in (
        ("history", lambda row: all(select_fields(row, "url captured_at"))),
        ("crawl", has_pointer),
    ):
        for row in table(data_dir, f"{archive}_captures"):
            fetchable_counts[
                archive, *select_fields(row, "url captured_at digest")
            ] += can_fetch(row)
    captures_with_digest = [
        capture for capture in fetchable_counts if capture[3] not in UNKNOWN_DIGESTS
    ]

    input_paths = get_table_locations(
        data_dir, "history_captures", "replay_bodies", "crawl_captures", "warc_files"
    )
    result = collect_tuples(
        stores.store_shared_content(spark, *input_paths, str(tmp_path))
    )
    expected = [
        (
            *capture,
            capture[3] in bodies_by_digest,
            *summary(bodies_by_digest.get(capture[3])),
        )
        for capture in captures_with_digest
    ]
    assert Counter(row[:-1] for row in result) == Counter(expected)
    planned_downloads = [row[:4] for row in result if row[-1]]
    assert all(map(fetchable_counts.get, planned_downloads))
    assert sorted(capture[3] for capture in planned_downloads) == sorted(
        {c[3] for c in captures_with_digest if fetchable_counts[c]}
        - bodies_by_digest.keys()
    )

    capture_schema = "archive string, url string, captured_at timestamp, digest string"
    assert_same_rows(
        Table(spark, f"{tmp_path}/downloads", capture_schema).read(), planned_downloads
    )
    assert_same_rows(
        Table(spark, f"{tmp_path}/unknown", capture_schema).read(),
        fetchable_counts.keys() - set(captures_with_digest),
    )
    assert_same_rows(
        stores.content_store(spark, f"{tmp_path}/content").read(),
        bodies_by_digest.items(),
    )
