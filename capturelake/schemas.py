"""Input table schemas and the column groups shared by operators."""

HISTORY_COLUMNS = (
    "urlkey",
    "captured_at",
    "url",
    "mimetype",
    "statuscode",
    "digest",
    "length",
)
CRAWL_COLUMNS = (
    "url",
    "captured_at",
    "mimetype",
    "statuscode",
    "digest",
    "filename",
    "byte_offset",
    "length",
    "crawl_id",
)

# Sort order of captures in an index: ascending, nulls last.
INDEX_ORDER = ("urlkey", "captured_at", "url", "digest")
# The index order plus tiebreakers, so that only duplicate rows can tie.
HISTORY_ORDER = (*INDEX_ORDER, "mimetype", "statuscode", "length")
CRAWL_ORDER = (
    *INDEX_ORDER,
    "filename",
    "byte_offset",
    "length",
    "mimetype",
    "statuscode",
)

# Content lookup keys: exact URL and timestamp for a replayed page, filename and byte offset for a WARC record.
SNAPSHOT_KEY_COLUMNS = ("url", "captured_at")
RECORD_KEY_COLUMNS = ("filename", "byte_offset")

# Maps CDX field names to column names, in the order the fields appear in a CDX text line.
CDX_FIELDS = {
    "urlkey": "urlkey",
    "timestamp": "captured_at",
    "original": "url",
    "mimetype": "mimetype",
    "statuscode": "statuscode",
    "digest": "digest",
    "length": "length",
}

HISTORY_INDEX_SCHEMA = "urlkey string, captured_at timestamp, url string, mimetype string, statuscode int, digest string, length bigint"
CRAWL_INDEX_SCHEMA = (
    "url string, captured_at timestamp, mimetype string, statuscode int, digest string, "
    "filename string, byte_offset bigint, length bigint, crawl_id string"
)
_LOOKUP_SCHEMA = (
    "lookup_id bigint, url_pattern string, field_names array<string>, "
    "filters array<struct<field: string, op: string, operand: string>>, "
    "from_ts timestamp, to_ts timestamp, max_results bigint"
)

TABLE_SCHEMAS = {
    "history_captures": f"{HISTORY_INDEX_SCHEMA}, loaded_at timestamp",
    "history_lines": "line_id bigint, received_at timestamp, field_names array<string>, raw_line binary",
    "history_lookups": f"{_LOOKUP_SCHEMA}, skip_rows bigint, latest boolean, collapses array<string>",
    "replay_bodies": "url string, captured_at timestamp, body binary",
    "fetch_attempts": (
        "fetch_id bigint, attempt int, url string, captured_at timestamp, "
        "started_at timestamp, elapsed_ms int, failure string"
    ),
    "crawl_captures": CRAWL_INDEX_SCHEMA,
    "crawl_lines": "line_id bigint, crawl_id string, received_at timestamp, raw_line binary",
    "crawl_lookups": f"{_LOOKUP_SCHEMA}, crawl_ids array<string>",
    "warc_files": "filename string, file_bytes binary",
    "catalog_fetches": "fetched_at timestamp, catalog_json string",
    "index_answers": "answer_id bigint, endpoint string, params array<string>, failure string, body binary",
    "content_answers": (
        "request_url string, byte_range string, attempt int, elapsed_ms int, failure string, body binary"
    ),
    "pages": "page_id bigint, url string, html string",
}
