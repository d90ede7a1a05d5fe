"""Generate synthetic recorded service responses for the edge-case archive, with gaps, failures and duplicates."""

from collections.abc import Iterator
from pathlib import Path
from random import Random

from tests.support.brute_force import lookups
from tests.support.brute_force.ingestion import read_history_lines
from tests.support.brute_force.recordings import (
    get_recording_key,
    has_pointer,
    build_page_request,
    build_range_request,
)
from tests.support.brute_force.tables import select_fields, table
from tests.support.rows import write_parquet


def write_edge_case_recordings(archive_dir: Path) -> None:
    """Add ``index_answers`` and ``content_answers`` to an archive that already contains all other tables."""
    random = Random(2)
    for name, generate_rows in (
        ("index_answers", _generate_index_responses),
        ("content_answers", _generate_content_responses),
    ):
        write_parquet(
            archive_dir / f"{name}.parquet" / "part-0.parquet",
            generate_rows(str(archive_dir), random),
            name,
        )


def _generate_index_responses(data_dir: str, random: Random) -> list[tuple]:
    responses = []
    for archive, build_requests in (
        ("history", lookups.history_requests),
        ("crawl", lookups.crawl_requests),
    ):
        lines = [row["raw_line"] for row in table(data_dir, f"{archive}_lines")]
        for request in sorted(
            {get_recording_key(row[-1]) for row in build_requests(data_dir)}
        ):
            for failure in random.choice(
                [(), (None,), (None,), ("HTTP 503", None), (None, None)]
            ):
                responses.append(
                    (
                        *request,
                        failure,
                        b"\n".join(random.choices(lines, k=random.randrange(9))),
                    )
                )
    return [(response_id, *response) for response_id, response in enumerate(responses)]


def _generate_content_responses(data_dir: str, random: Random) -> Iterator[tuple]:
    files = dict(
        select_fields(row, "filename file_bytes")
        for row in table(data_dir, "warc_files")
    )
    bodies = [row["body"] for row in table(data_dir, "replay_bodies")]
    captures = [
        *table(data_dir, "history_captures"),
        *read_history_lines(table(data_dir, "history_lines")),
    ]
    body_by_request = {
        build_page_request(row): random.choice(bodies)
        for row in captures
        if row["captured_at"]
    }
    for row in filter(has_pointer, table(data_dir, "crawl_captures")):
        body_by_request[build_range_request(row)] = files.get(row["filename"], b"")[
            row["byte_offset"] :
        ][: row["length"]]

    retry_scenarios = [
        (),
        (None,),
        (None,),
        (None, None),
        ("HTTP 404", None),
        ("HTTP 503",),
        ("read timeout",) * 6,
    ]
    for request, body in body_by_request.items():
        for attempt, failure in enumerate(
            random.choice([*retry_scenarios, ("HTTP 503", "HTTP 404", None)]), 1
        ):
            elapsed_ms = random.choice([10, 10, None, 100_000])
            yield from [
                (*request, attempt, elapsed_ms, failure, b"Busy" if failure else body)
            ] * random.randint(1, 2)
