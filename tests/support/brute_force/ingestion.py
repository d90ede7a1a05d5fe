import json

from tests.support.brute_force.parsing import parse_number, parse_time, repaired
from tests.support.brute_force.tables import (
    CRAWL,
    HISTORY_COLUMN_NAMES,
    by,
    group_rows,
    newest_first,
    select_fields,
    table,
)

CDX_FIELDS = "urlkey timestamp original mimetype statuscode digest length".split()


def _load_history_lines(data_dir):
    return read_history_lines(table(data_dir, "history_lines"))


def read_history_lines(lines):
    for line in lines:
        fields = [name for name in CDX_FIELDS if name in line["field_names"]]
        tokens = [repaired(token) for token in line["raw_line"].split()]
        if tokens and len(tokens) >= len(fields):
            field_values = dict(zip(fields, tokens))
            row = line | dict(
                zip(HISTORY_COLUMN_NAMES.split(), map(field_values.get, CDX_FIELDS))
            )
            yield row | {
                "captured_at": parse_time(row["captured_at"]),
                "statuscode": row["statuscode"] and parse_number(row["statuscode"], 32),
                "length": row["length"] and parse_number(row["length"], 64),
            }


def _to_text(value):
    return "" if value is None else str(value)


def _load_crawl_lines(data_dir):
    return read_crawl_lines(table(data_dir, "crawl_lines"))


def read_crawl_lines(lines):
    for line in lines:
        try:
            entry = json.loads(repaired(line["raw_line"]))
        except ValueError:
            continue
        if (
            line["raw_line"].startswith(b"{")
            and isinstance(entry.get("url"), str)
            and entry["url"]
        ):
            yield line | {
                "url": entry["url"],
                "captured_at": parse_time(entry.get("timestamp")),
                "mimetype": _to_text(entry.get("mime")),
                "statuscode": parse_number(entry.get("status"), 32),
                "digest": _to_text(entry.get("digest")),
                "filename": _to_text(entry.get("filename")),
                "byte_offset": parse_number(entry.get("offset"), 64),
                "length": parse_number(entry.get("length"), 64),
            }


def history_index_ingest(data_dir):
    for row in _load_history_lines(data_dir):
        ts = row["captured_at"]
        yield *select_fields(
            row, f"line_id {HISTORY_COLUMN_NAMES}"
        ), ts and ts.year, ts and ts.month


def crawl_index_ingest(data_dir):
    return [
        select_fields(row, f"line_id {CRAWL}") for row in _load_crawl_lines(data_dir)
    ]


def stream_index_ingest(data_dir):
    return {select_fields(row, CRAWL) for row in _load_crawl_lines(data_dir)}


def repair_text(data_dir):
    for archive in ("history", "crawl"):
        for line in table(data_dir, f"{archive}_lines"):
            text = repaired(line["raw_line"])
            yield archive, line["line_id"], text, text.count("?") - line[
                "raw_line"
            ].count(b"?")


def _merge(existing_rows, lines, key_columns, columns, stored_order, merge_fn):
    existing_by_key = group_rows(
        (row for row in existing_rows if row["captured_at"]), key_columns
    )
    incoming_by_key = group_rows(
        (row for row in lines if row["captured_at"]), key_columns
    )
    for key in existing_by_key.keys() | incoming_by_key.keys():
        existing = (
            select_fields(min(existing_by_key[key], key=stored_order), columns)
            if key in existing_by_key
            else None
        )
        incoming = (
            select_fields(
                max(incoming_by_key[key], key=by("received_at line_id")), columns
            )
            if key in incoming_by_key
            else None
        )
        merged = (
            merge_fn(existing, incoming)
            if existing and incoming
            else existing or incoming
        )
        yield *merged, (
            "inserted"
            if existing is None
            else "kept" if merged == existing else "updated"
        )


def history_index_merge(data_dir):
    return _merge(
        table(data_dir, "history_captures"),
        (row for row in _load_history_lines(data_dir) if row["urlkey"] and row["url"]),
        "url captured_at",
        HISTORY_COLUMN_NAMES,
        lambda row: (
            newest_first(row, "loaded_at"),
            by("digest mimetype statuscode length urlkey")(row),
        ),
        lambda existing, incoming: tuple(
            old if new is None else new for old, new in zip(existing, incoming)
        ),
    )


history_range_merge = history_index_merge


def crawl_index_merge(data_dir):
    sort_key = by("filename byte_offset length digest mimetype statuscode")
    existing_rows = table(data_dir, "crawl_captures")
    return _merge(
        existing_rows,
        _load_crawl_lines(data_dir),
        "crawl_id url captured_at",
        CRAWL,
        sort_key,
        lambda existing, incoming: incoming,
    )
