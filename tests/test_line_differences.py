"""Tests for line diffs of a page with far more versions than fit in one chunk."""

import gzip
from datetime import timedelta

from capturelake.operators.page_content import line_differences
from tests.support.rows import assert_same_rows, create_df, utc

KEY, URL = "test,busy)/", "http://busy.test/"


def test_diffs_page_with_hundreds_of_versions_in_one_day(spark, cluster_like):
    timestamps = [
        utc("2024-03-01") + timedelta(seconds=second) for second in range(900)
    ]
    # Each distinct body is served three times: twice uncompressed, then gzipped.
    contents = [b"line\n" * (1 + second // 3) for second in range(900)]
    raw_bodies = [
        gzip.compress(content) if second % 3 == 2 else content
        for second, content in enumerate(contents)
    ]
    page = {"urlkey": KEY, "url": URL, "mimetype": "text/html", "statuscode": 200}
    captures = create_df(
        spark, [page | {"captured_at": ts} for ts in timestamps], "history_captures"
    )
    bodies = create_df(
        spark,
        [(URL, ts, body) for ts, body in zip(timestamps, raw_bodies)] * 2,
        "replay_bodies",
    )
    expected = [
        (KEY, timestamps[second], timestamps[second - 1], 1, 0, 5)
        for second in range(3, 900, 3)
    ]
    assert_same_rows(line_differences(captures, bodies), expected)
