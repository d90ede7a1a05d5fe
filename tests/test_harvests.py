"""Tests for index service pagination: failures, interruptions, reruns and responses too large for worker memory."""

import sys
import tracemalloc
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark import cloudpickle

from capturelake.plans.harvests import harvest_history
from capturelake.sinks.tables import Table
from capturelake.sources.http import Client
from capturelake.sources.transport import FetchError
from tests.support.brute_force.recordings import get_recording_key
from tests.support.rows import assert_same_rows, write_parquet

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Synthetic response lines for each URL pattern, including one blank and one malformed line.
RESPONSE_LINES = {
    "long.test": [b"", b"Busy", *(b"20240101000000 u%d" % i for i in range(23))],
    "even.test": [b"20240101000000 e"] * 4,
}
LOOKUP_PARAMS = [("long.test", 3, None)] * 2 + [
    ("long.test", 10, 20),
    ("even.test", 2, 0),
    ("a", 0, 0),
    ("*", 1, 0),
]
LOOKUPS = [
    {
        "lookup_id": n,
        "url_pattern": pattern,
        "field_names": ["url", "year"],
        "max_results": limit,
        "skip_rows": offset,
    }
    for n, (pattern, limit, offset) in enumerate(LOOKUP_PARAMS)
]
EXPECTED_COMPLETE_RESULTS = [
    (0, "complete", 9, 23, 2),
    (1, "complete", 9, 23, 2),
    (2, "complete", 1, 5, 0),
    (3, "complete", 3, 4, 0),
]


@dataclass(frozen=True)
class PaginatedTransport:
    """A fake transport that paginates by offset and limit, and fails mid-response for the page at ``bad_offset``."""

    log: Path
    bad_offset: int = -1

    def __call__(self, url, byte_range, seconds):
        with self.log.open("a") as log:
            log.write(url + "\n")
        params = dict(parse_qsl(urlsplit(url).query))
        offset = int(params.get("offset", 0))
        for line in RESPONSE_LINES[params["url"]][offset:][: int(params["limit"])]:
            yield from (line[:5], line[5:] + b"\n")
            if offset == self.bad_offset:
                raise FetchError("HTTP 500")


def test_harvest_resumes_after_failure_and_interruption_without_duplicates(
    spark, tmp_path, monkeypatch
):
    lookups_path = write_parquet(tmp_path / "lookups", LOOKUPS, "history_lookups")
    output_dir = f"{tmp_path}/out"

    def run_harvest(log_name: str, bad_offset: int = -1):
        client = Client(
            tasks=2, transport=PaginatedTransport(tmp_path / log_name, bad_offset)
        )
        return harvest_history(spark, lookups_path, output_dir, client=client)

    def fail_between_table_writes(table, df, tag, original_append=Table.append):
        assert not (table.location.endswith("pages") and tag == "2"), "stopped"
        original_append(table, df, tag)

    resume_url = "https://history.example/search?url=long.test&output=csv&fl=timestamp,original&limit=3&offset=6"
    failed = [(lookup_id, "failed", 2, 4, 2, resume_url) for lookup_id in (0, 1)]
    assert_same_rows(
        run_harvest("first", bad_offset=6),
        [*failed, *((*row, None) for row in EXPECTED_COMPLETE_RESULTS[2:])],
    )
    assert_same_rows(
        Table(spark, f"{output_dir}/unfinished", "lookup_id long").read(), [(0,), (1,)]
    )
    with monkeypatch.context() as patched, pytest.raises(
        AssertionError, match="stopped"
    ):
        patched.setattr(Table, "append", fail_between_table_writes)
        run_harvest("later")
    assert_same_rows(
        run_harvest("later"), [(*row, None) for row in EXPECTED_COMPLETE_RESULTS]
    )

    assert [
        int(url.rpartition("=")[2]) for url in (tmp_path / "later").read_text().split()
    ] == list(range(6, 25, 3))
    captures_df = Table(
        spark,
        f"{output_dir}/captures",
        "lookup_id long, page long, line_no long, url string",
    ).read()
    assert_same_rows(
        captures_df.filter("lookup_id = 1"),
        [(1, n // 3, n % 3 + 1, f"u{n - 2}") for n in range(2, 25)],
    )
    skipped_df = Table(
        spark, f"{output_dir}/skipped", "raw_line binary, problem string"
    ).read()
    assert_same_rows(skipped_df, [(b"", "blank"), (b"Busy", "too_few_fields")] * 2)
    assert_same_rows(
        Table(spark, f"{output_dir}/refused", "problem string").read(),
        [("no_rows",), ("no_url",)],
    )
    assert_same_rows(
        Table(spark, f"{output_dir}/unfinished", "lookup_id long").read(), []
    )


def test_replay_stops_paginating_on_short_failed_or_missing_page(spark, tmp_path):
    def build_url(pattern: str, limit: int, offset: int) -> str:
        base_url = f"https://history.example/search?url={pattern}&output=csv&fl=timestamp,original&limit={limit}"
        return f"{base_url}&offset={offset}" if offset else base_url

    pages = [
        (
            build_url("long.test", 3, offset),
            None,
            b"\n".join(RESPONSE_LINES["long.test"][offset:][:3]),
        )
        for offset in range(0, 30, 3)
    ]
    pages += [
        (
            build_url("even.test", 2, offset),
            "HTTP 503" if offset == 2 else None,
            b"20240101000000 e\n\n",
        )
        for offset in (0, 2, 4)
    ]
    rows = [
        (i, *get_recording_key(request), *response)
        for i, (request, *response) in enumerate(pages)
    ]
    lookups_path = write_parquet(tmp_path / "lookups", LOOKUPS, "history_lookups")
    recordings_path = write_parquet(tmp_path / "recordings", rows, "index_answers")
    unfinished = [
        (2, "unanswered", 0, 0, 0, build_url("long.test", 10, 20)),
        (3, "failed", 1, 1, 1, build_url("even.test", 2, 2)),
    ]
    report_df = harvest_history(
        spark, lookups_path, f"{tmp_path}/out", recordings=recordings_path
    )
    assert_same_rows(
        report_df,
        [*((*row, None) for row in EXPECTED_COMPLETE_RESULTS[:2]), *unfinished],
    )


def test_large_response_is_streamed_with_bounded_worker_memory(spark, tmp_path):
    def stream_large_response(url, byte_range, seconds):
        tracemalloc.start()
        yield from (b"20240101000000 %d%s\n" % (i, b"u" * 5_000) for i in range(50_000))
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        if peak_bytes > 50_000_000:
            raise FetchError(f"{peak_bytes} of 250 million bytes were held at once")

    lookups_path = write_parquet(
        tmp_path / "lookups", [LOOKUPS[0] | {"max_results": 10**9}], "history_lookups"
    )
    report_df = harvest_history(
        spark,
        lookups_path,
        f"{tmp_path}/out",
        client=Client(tasks=1, transport=stream_large_response),
    )
    assert_same_rows(report_df, [(0, "complete", 1, 50_000, 0, None)])
