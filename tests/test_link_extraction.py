"""Tests for extracting links from raw response bodies with a single Python UDF."""

import zlib

import pyarrow as pa

from capturelake.functions.html import link_targets
from capturelake.functions.text import repair_utf8
from capturelake.operators.content import decoded_body
from capturelake.operators.links import page_links
from capturelake.sources.datasets import load
from capturelake.sources.warc import WarcTable
from capturelake.storage import iter_python_values
from tests.support.awkward_archive import member
from tests.support.rows import create_df, get_physical_plan, collect_tuples


def test_raw_and_decoded_bodies_yield_same_links(spark):
    # The invalid bytes and corrupt streams are synthetic test data.
    page = b"<a href='/\xe2\x82/\xed\xa0\x80/\xc3\xa9'><a href=b>"
    valid_bodies = [
        page,
        member(page),
        member(page) + b"<a href=c>",
        *(zlib.compress(page, level) for level in (1, 6, 9)),
    ]
    edge_cases = [
        None,
        b"",
        member(b""),
        member(page)[:-3],
        member(member(page)),
        zlib.compress(page, 3),
        b"x\x9c" + page,
    ]
    bodies = create_df(
        spark, [(body,) for body in valid_bodies + edge_cases], "body binary"
    ).withColumn("plain", decoded_body("body"))
    actual, expected = zip(
        *collect_tuples(
            bodies.select(link_targets("body"), link_targets(repair_utf8("plain")))
        )
    )
    assert actual == expected and set(actual[: len(valid_bodies)]) == {
        ("/??/???/é", "b")
    }


def test_link_extraction_uses_one_python_worker_per_task(spark, awkward_dir):
    links = page_links(
        load(spark, awkward_dir, "crawl_captures"),
        WarcTable(load(spark, awkward_dir, "warc_files")),
    )
    assert get_physical_plan(links).count("ArrowEvalPython") == 1


def test_chunked_arrow_conversion_preserves_all_values():
    for pages in (
        [],
        [None],
        [bytes([i]) * 300_000 for i in range(10)] + [None, bytes(3_000_000)],
    ):
        assert list(iter_python_values(pa.array(pages, pa.binary()))) == pages
