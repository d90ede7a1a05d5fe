from collections import defaultdict
from collections.abc import Iterable
from functools import cache

import pyarrow.parquet as pq

HISTORY_COLUMN_NAMES = "urlkey captured_at url mimetype statuscode digest length"
CRAWL = (
    "url captured_at mimetype statuscode digest filename byte_offset length crawl_id"
)
UNKNOWN_DIGESTS = (None, "", "-")


@cache
def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def select_fields(row: dict, columns: str) -> tuple:
    return tuple(row[name] for name in columns.split())


def by(columns: str):
    """Return a sort key function for the space-separated columns (ascending, nulls last)."""
    return lambda row: [(value is None, value) for value in select_fields(row, columns)]


def newest_first(row: dict, time: str = "captured_at") -> tuple:
    return (row[time] is None, row[time] and -row[time].timestamp())


def group_rows(rows: Iterable[dict], key_columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[select_fields(row, key_columns)].append(row)
    return dict(groups)


def is_html_page(row: dict) -> bool:
    return select_fields(row, "statuscode mimetype") == (200, "text/html")
