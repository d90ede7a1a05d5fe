"""Query tests on small sets of synthetic captures with hand-computed expected results."""

import pytest

from capturelake import queries
from tests.support.rows import assert_same_rows, utc, write_parquet


def day(number: int | None):
    return number and utc(f"2024-01-{number:02}")


def make_capture(
    page: str,
    capture_day: int | None,
    status: int,
    digest: str = "-",
    load_day: int = 1,
) -> dict:
    mimetype = "warc/revisit" if status == 0 else "text/html"
    key_fields = {
        "urlkey": f"test)/{page}",
        "url": f"http://test/{page}",
        "captured_at": day(capture_day),
    }
    return key_fields | {
        "statuscode": status,
        "mimetype": mimetype,
        "digest": digest,
        "loaded_at": day(load_day),
    }


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, rows: list[dict], table: str = "history_captures"):
        write_parquet(tmp_path / f"{table}.parquet", rows, table)
        return queries.by_name()[name](spark, str(tmp_path))

    return run_query


def test_reverted_content_creates_new_version(run):
    captures = [
        (1, 200, "A"),
        (2, 0, "A"),
        (2, 0, "A"),
        (3, 404, "E"),
        (4, 200, "B"),
        (5, 200, "-"),
        (6, 200, "A"),
    ]
    versions = [(1, "A", 1, 2, 4, 2), (2, "B", 4, 4, 6, 1), (3, "A", 6, 6, None, 1)]
    assert_same_rows(
        run("page_versions", [make_capture("a", *row) for row in captures]),
        [
            ("test)/a", version, digest, *map(day, days), count)
            for version, digest, *days, count in versions
        ],
    )


def test_revisit_resolves_to_latest_prior_capture_with_same_page_and_digest(run):
    rows = [
        make_capture("a", 1, 200, "A"),
        make_capture("a", 2, 301, "A"),
        make_capture("a", 3, 0, "A"),
        make_capture("a", 4, 200, "A"),
    ]
    assert_same_rows(
        run("revisit_resolution", [*rows, make_capture("b", 5, 0, "A")]),
        [
            ("test)/a", day(3), "A", day(2), "http://test/a", 301, "text/html"),
            ("test)/b", day(5), "A", *[None] * 4),
        ],
    )


def test_dead_page_requires_prior_success_and_no_recovery(run):
    dead_rows = [
        make_capture("gone", capture_day, status)
        for capture_day, status in enumerate([200, 404, 200, 503, 404, 410], 1)
    ]
    other_rows = [
        make_capture("back", 1, 404),
        make_capture("back", 2, 200),
        make_capture("never", 1, 404),
        make_capture("gone", None, 200),
    ]
    assert_same_rows(
        run("dead_page_recovery", dead_rows + other_rows),
        [
            (
                "test)/gone",
                410,
                day(3),
                day(5),
                "https://history.example/web/20240103000000id_/http://test/gone",
            )
        ],
    )


def test_churn_between_two_crawls(run):
    crawls = {
        "C1": {"same": "A", "changed": "B", "dropped": "C"},
        "C2": {"same": "A", "changed": "X", "added": "D"},
    }
    rows = [
        make_capture(page, 1, 200, digest) | {"crawl_id": crawl_id}
        for crawl_id, pages in crawls.items()
        for page, digest in pages.items()
    ]
    assert_same_rows(
        run("crawl_churn", rows * 2, "crawl_captures"),
        [("C2", "test", "C1", 1, 1, 1, 1)],
    )


def test_late_and_duplicate_captures_do_not_trigger_alerts(run):
    captures = [
        (1, "A", 1),
        (3, "B", 2),
        (2, "late", 3),
        (3, "B", 4),
        (4, "B", 5),
        (6, "D", 6),
        (5, "C", 6),
    ]
    alerts = [(3, "B", 1, "A"), (5, "C", 4, "B"), (6, "D", 5, "C")]
    assert_same_rows(
        run(
            "stream_content_changes",
            [
                make_capture("a", capture_day, 200, digest, load_day)
                for capture_day, digest, load_day in captures
            ],
        ),
        [
            ("test)/a", day(capture_day), digest, day(prev_day), prev_digest)
            for capture_day, digest, prev_day, prev_digest in alerts
        ],
    )
