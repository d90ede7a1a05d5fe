"""Tests for site restoration and WARC snapshot packing, verified against the output files."""

import os
import re
from pathlib import Path

import pytest

from capturelake.functions.hyperlinks import link_url, rewrite_links
from capturelake.plans.exports import pack_snapshots, restore_sites
from capturelake.queries.exports import site_restore, snapshot_warc_pack
from capturelake.sinks.tables import Table
from capturelake.sources.datasets import get_table_locations
from tests.support.awkward_archive import member
from tests.support.brute_force.content import extract_link_keys, read_snapshot
from tests.support.brute_force.parsing import (
    decode_body,
    digest_of,
    inflated,
    parse_record,
    extract_site,
    summary,
    url_key,
)
from tests.support.brute_force.tables import (
    by,
    group_rows,
    newest_first,
    select_fields,
    table,
)
from tests.support.rows import (
    assert_same_rows,
    create_df,
    collect_tuples,
    utc,
    values,
    write_parquet,
)


@pytest.mark.parametrize(
    ("href", "expected"),
    [
        ("g", "http://a/b/c/g"),
        ("./g/", "http://a/b/c/g/"),
        ("/g#s", "http://a/g"),
        ("?y", "http://a/b/c/d;p?y"),
        ("#s", "http://a/b/c/d;p?q"),
        ("..", "http://a/b/"),
        ("../../../g", "http://a/g"),
        ("//g", "https://g"),
        ("g//h/../é?y/../x", "http://a/b/c/g//é?y/../x"),
        ("HTTP://g", "HTTP://g"),
        ("mailto:g", None),
    ],
)
def test_link_url_follows_standard_url_resolution(spark, href, expected):
    link_df = spark.sql(
        "SELECT 'http://a/b/c/d;p?q' AS url, :href AS href", {"href": href}
    )
    assert link_df.select(link_url("url", "href")).first()[0] == expected


def test_rewrite_links_preserves_and_percent_encodes_fragment(spark):
    targets = [{"href": href, "path": "../p.html"} for href in ("b", "b#x y'%20é")]
    page = "<a href=b><a href='b#x y&#39;%20é'><a href=c#d>".encode()
    pages_df = create_df(
        spark,
        [(page, targets)],
        "page binary, targets array<struct<href: string, path: string>>",
    )
    expected = b"<a href=../p.html><a href='../p.html#x%20y%27%20%C3%A9'><a href=c#d>"
    assert values(pages_df.select(rewrite_links("page", "targets"))) == [expected]


def test_restored_pages_match_brute_force(spark, data_dir):
    eligible_captures = (
        row | {"body": body}
        for row in table(data_dir, "history_captures")
        if (body := read_snapshot(data_dir, row)[0]) is not None
        if row["statuscode"] == 200 and row["captured_at"] <= utc("2025-01-01")
    )
    captures_by_urlkey = group_rows(eligible_captures, "urlkey")
    expected = []
    for (key,), rows in captures_by_urlkey.items():
        page = min(rows, key=lambda row: (newest_first(row), by("url mimetype")(row)))
        targets = (
            set(extract_link_keys(page["url"], page["body"])) - {None, key}
            if page["mimetype"] == "text/html"
            else ()
        )
        is_local = [
            (target,) in captures_by_urlkey
            for target in targets
            if extract_site(target) == extract_site(key)
        ]
        expected.append(
            (
                *select_fields(page, "urlkey url captured_at"),
                is_local.count(True),
                is_local.count(False),
            )
        )

    restored_df = site_restore(spark, data_dir)
    assert_same_rows(restored_df.drop("file_path"), expected)
    paths = collect_tuples(restored_df.select("urlkey", "file_path"))
    assert len({path for _, path in paths}) == len(paths)
    assert all(
        re.fullmatch(r"\w+/\w+/\w+(\.html)?", path, re.ASCII) for _, path in paths
    )
    site_dirs = {(extract_site(key), path.split("/")[0]) for key, path in paths}
    assert len(site_dirs) == len(dict(site_dirs)) == len(set(dict(site_dirs).values()))


def test_restored_site_links_point_to_local_files(spark, tmp_path):
    # The invalid UTF-8 byte is synthetic test data.
    home_template = b"\xe9<!--<a href=b>--><A class=x HREF='%s#top'><a href=%s><a href=\"/lost\"><a href='//other.test/b'>"
    bodies_by_url = {
        "http://a.test/": member(home_template % (b" /b/", b"b")),
        "http://a.test/b": b"B",
        "http://other.test/b": b"C",
    }
    captured_at = utc("2024-01-01")
    captures = [
        (url_key(url), captured_at, url, "text/html", 200) for url in bodies_by_url
    ]
    index_path = write_parquet(tmp_path / "index", captures, "history_captures")
    bodies_path = write_parquet(
        tmp_path / "bodies",
        [(url, captured_at, body) for url, body in bodies_by_url.items()],
        "replay_bodies",
    )
    for _ in range(2):
        pages_df = restore_sites(
            spark,
            index_path,
            bodies_path,
            "2024-01-01",
            str(tmp_path),
            "a.test/*",
            as_files=True,
        )

    home_file, linked_file = (
        tmp_path / "sites" / path
        for _, path in sorted(collect_tuples(pages_df.select("urlkey", "file_path")))
    )
    link = b"../" + os.fsencode(linked_file.relative_to(home_file.parents[1]))
    assert (
        home_file.read_bytes() == home_template % (link, link)
        and linked_file.read_bytes() == b"B"
    )
    assert {file for file in (tmp_path / "sites").rglob("*") if file.is_file()} == {
        home_file,
        linked_file,
    }
    assert collect_tuples(
        Table(spark, f"{tmp_path}/missing", "target string").read()
    ) == [("test,a)/lost",)]


def test_restores_site_with_cyclic_links(spark, tmp_path):
    bodies_by_url = {
        "http://a.test/": b"<a href=b#top><a href=/lost>",
        "http://a.test/b": b'<a href="/">',
    }
    captured_at, (index_path, bodies_path) = utc("2024-01-01"), get_table_locations(
        str(tmp_path), "history_captures", "replay_bodies"
    )
    write_parquet(
        Path(index_path),
        [(url_key(url), captured_at, url, "text/html", 200) for url in bodies_by_url],
        "history_captures",
    )
    write_parquet(
        Path(bodies_path),
        [(url, captured_at, body) for url, body in bodies_by_url.items()],
        "replay_bodies",
    )
    restored_df = site_restore(spark, str(tmp_path)).select(
        "urlkey", "local_targets", "missing_targets"
    )
    assert_same_rows(restored_df, [("test,a)/", 1, 1), ("test,a)/b", 1, 0)])


def get_expected_packed_bodies(data_dir: str) -> dict[tuple, bytes]:
    capture_keys = {
        select_fields(row, "captured_at url")
        for row in table(data_dir, "history_captures")
    }
    bodies_by_key = {
        select_fields(row, "captured_at url"): decode_body(row["body"])[1]
        for row in table(data_dir, "replay_bodies")
    }
    return {
        key: bodies_by_key[key] for key in sorted(capture_keys & bodies_by_key.keys())
    }


def test_packed_snapshot_bodies_round_trip(spark, data_dir):
    originals_by_body, expected = {}, []
    for (captured_at, url), body in get_expected_packed_bodies(data_dir).items():
        record_type, refers_to = (
            ("revisit", originals_by_body[body])
            if body in originals_by_body
            else ("response", (None, None))
        )
        expected.append(
            (url, captured_at, record_type, digest_of(body), *refers_to, *summary(body))
        )
        originals_by_body.setdefault(body, (url, captured_at))
    assert_same_rows(
        snapshot_warc_pack(spark, data_dir).drop("filename", "byte_offset", "length"),
        expected,
    )


def test_packed_files_contain_only_indexed_records_after_rerun(
    spark, awkward_dir, tmp_path
):
    input_paths = get_table_locations(awkward_dir, "history_captures", "replay_bodies")
    for _ in range(2):
        index_rows = (
            pack_snapshots(spark, *input_paths, str(tmp_path), file_bytes=20_000)
            .toArrow()
            .to_pylist()
        )

    end_offsets, records_by_id = {}, {}
    for row in sorted(index_rows, key=by("filename byte_offset")):
        assert row["byte_offset"] == end_offsets.get(row["filename"], 0)
        record, length = inflated(
            Path(tmp_path, row["filename"]).read_bytes()[row["byte_offset"] :]
        )
        end_offsets[row["filename"]], parsed = row[
            "byte_offset"
        ] + length, parse_record(record)
        assert parsed["warc"]["WARC-Type"] == row["record_type"] and parsed[
            "http_status"
        ] == (row["statuscode"] or 200)
        assert utc(parsed["warc"]["WARC-Date"]) == row["captured_at"]
        records_by_id[parsed["warc"]["WARC-Record-ID"]] = parsed
    for parsed in records_by_id.values():
        original = records_by_id[
            parsed["warc"].get("WARC-Refers-To", parsed["warc"]["WARC-Record-ID"])
        ]
        assert (
            parsed["warc"]["WARC-Payload-Digest"]
            == f"sha1:{digest_of(original['body'])}"
        )
        assert parsed is original or parsed["body"] == b""
    assert len(records_by_id) == len(get_expected_packed_bodies(awkward_dir))
    assert {
        str(file.relative_to(tmp_path)): file.stat().st_size
        for file in tmp_path.glob("warc-*/*")
    } == end_offsets
