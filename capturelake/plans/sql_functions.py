"""SQL table functions for querying both archives, backed by stored tables or remote archive services.

::

    SELECT url, octet_length(response.body)
    FROM history_index('portal.example/docs/*', filters => array(('statuscode', 'ne', '404')), collapse => 'digest')

The functions are defined in SQL, so Spark constant-folds their arguments into the plan: the URL pattern is pushed down
to the scan, and content is read only if the query selects it, and then only for the returned captures.

Each function has three stages. The ``returned`` CTE selects the captures, the ``served`` CTE adds their bytes and any
error, and the final SELECT decodes the content. Both CTEs have one implementation per source type.
"""

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from capturelake.functions import requests
from capturelake.functions.cdx_lines import (
    as_field,
    cdx_line,
    parse_cdx_line,
    line_prefixes,
)
from capturelake.functions.compression import (
    TOO_LARGE,
    compression_of,
    inflate_body,
    inflate_member,
)
from capturelake.functions.expression import quote, quote_all
from capturelake.functions.guarded_patterns import make_regex_filter_udf, passes_in_time
from capturelake.functions.records import parse_record_fields
from capturelake.functions.times import time_digits, utc_month, utc_year
from capturelake.functions.urls import in_scope, pattern_scope, pattern_stem
from capturelake.operators.content import (
    BAD_POINTER,
    HAS_ADDRESS,
    HAS_POINTER,
    MISSING_FILE,
    NOT_STORED,
)
from capturelake.operators.crawls import aggregate_catalog_entries, chosen_crawl_ids
from capturelake.operators.relational import filter_bits, filter_word
from capturelake.operators.selection import with_urlkey
from capturelake.operators.thinning import collapse_parts
from capturelake.plans.sql_arguments import COLLAPSES, FILTERS, Signature, argument
from capturelake.plans.sql_ranking import (
    collapse_function_sql,
    collapse_sql,
    limit_offset_sql,
)
from capturelake.schemas import (
    CRAWL_COLUMNS,
    CRAWL_ORDER,
    HISTORY_COLUMNS,
    HISTORY_INDEX_SCHEMA,
    HISTORY_ORDER,
    SNAPSHOT_KEY_COLUMNS,
)
from capturelake.sinks.buckets import BUCKET_COLUMN, BucketedTable
from capturelake.sinks.published_index import PublishedIndex
from capturelake.sources import index_lines
from capturelake.sources.bodies import BucketedBodyStore
from capturelake.sources.catalog import read_catalog_from_data_dir
from capturelake.sources.datasets import load
from capturelake.sources.http import MISSING_SNAPSHOT_KEY_ERROR, Client, is_http_url
from capturelake.sources.index_blocks import make_block_lookup_udf
from capturelake.sources.warc import WarcFolder
from capturelake.sources.warc_blocks import (
    BAD_GZIP,
    BLOCK_KEY_COLUMNS,
    BLOCK_BYTES,
    NO_DATA,
    WarcBlockStore,
)

_HISTORY = ", ".join(HISTORY_COLUMNS)
_CRAWL = ", ".join(CRAWL_COLUMNS)
_PATTERN, _FROM, _TO, _LIMIT = map(
    argument, ("url_pattern", "from_ts", "to_ts", "max_results")
)
_SKIP = f"nvl({argument('skip_rows')}, 0)"
_LATEST = argument("latest")

# Broadcast the byte ranges to the scan of a plain WARC table when the call's limit allows at most this many.
_BROADCAST_RANGES = 100_000

_SCOPE_COLUMNS_SQL = f"{pattern_scope.sql(_PATTERN)} AS scope, {pattern_stem.sql(_PATTERN)} AS stem, {argument('filters')} AS tests"
_IS_SELECTED = f"""
    {in_scope.sql("urlkey", "scope", "stem")}
    AND (from_ts IS NULL OR captured_at >= {_FROM}) AND (to_ts IS NULL OR captured_at <= {_TO})
    AND (status IS NULL OR statuscode = {argument("status")})
    AND (media_type IS NULL OR mimetype = {argument("media_type")})
    AND {passes_in_time.sql("tests", "capturelake_guard")}"""


HistorySource = DataFrame | PublishedIndex | str
BodySource = DataFrame | BucketedBodyStore | str
WarcSource = DataFrame | WarcBlockStore | str


def register_table_functions(
    spark: SparkSession,
    history: HistorySource,
    bodies: BodySource,
    crawls: DataFrame | str,
    warcs: WarcSource,
    catalog: DataFrame,
    client: Client = Client(),
) -> None:
    """Register ``history_index(...)`` and ``crawl_index(...)`` using a snapshot of the current catalog.

    Each source is a table or a service URL. ``history`` may also be a published index, either content source a
    bucketed store, and ``warcs`` a folder of files. Both functions take ``url_pattern`` and these named arguments:
    ``max_results`` (default 100; null means no limit for a stored index), ``from_ts``, ``to_ts``, ``filters`` or the
    shorthands ``status`` and ``media_type``, the ``field_names`` to request from a service, ``timeout`` (default 180
    seconds per download) and ``debug``, which populates the last column, ``request_url``. ``crawl_index`` also takes
    ``crawl_ids``. ``history_index`` also takes ``latest``, ``skip_rows``, and either a single ``collapse`` or a list
    of any number of ``collapses``.

    The query fails if a regular expression takes more than one second to evaluate on a stored capture.
    """
    register_history_function(spark, history, bodies, client)
    crawls = with_urlkey(crawls) if isinstance(crawls, DataFrame) else crawls
    _register_sources(spark, crawls=crawls, warcs=warcs)
    if isinstance(warcs, str) and not is_http_url(warcs):
        spark.udf.register("capturelake_read_range", WarcFolder(spark, warcs).as_udf())
    spark.udf.register("capturelake_inflate_member", inflate_member)
    _create_function_if_changed(
        spark,
        "crawl_index",
        _crawl_function_sql(Signature.of_crawls(), crawls, warcs, catalog, client),
    )


def register_history_function(
    spark: SparkSession,
    index: HistorySource,
    bodies: BodySource = requests.REPLAY_SERVICE,
    client: Client = Client(),
) -> None:
    """Register only ``history_index(...)``."""
    # The analyzer resolves nested queries level by level, and these are deep enough to exceed its default iteration limit.
    max_iterations_key = "spark.sql.analyzer.maxIterations"
    spark.conf.set(
        max_iterations_key, max(int(spark.conf.get(max_iterations_key)), 300)
    )
    _register_sources(spark, history=index, bodies=bodies)
    spark.udf.register("capturelake_inflate_body", inflate_body)
    spark.udf.register("capturelake_download", client.as_udf())
    spark.udf.register("capturelake_guard", make_regex_filter_udf())
    _create_function_if_changed(
        spark, "capturelake_collapse", collapse_function_sql(HISTORY_INDEX_SCHEMA)
    )
    _create_function_if_changed(
        spark,
        "history_index",
        _history_function_sql(Signature.of_history(), index, bodies, client),
    )


def register_data_folder(spark: SparkSession, data_dir: str) -> None:
    """Register both table functions over the tables in ``data_dir``."""
    table_names = ("history_captures", "replay_bodies", "crawl_captures", "warc_files")
    register_table_functions(
        spark,
        *(load(spark, data_dir, name) for name in table_names),
        read_catalog_from_data_dir(spark, data_dir),
    )


def call_table_function(
    spark: SparkSession, function_name: str, url_pattern: str, **arguments
) -> DataFrame:
    """Call a registered table function and return the result as a DataFrame.

    Unlike in SQL, the ``request_url`` column is included only if ``debug`` is set. Each filter is a triple of strings.
    """
    if function_name not in ("history_index", "crawl_index") or not all(
        map(str.isidentifier, arguments)
    ):
        raise ValueError(
            f"No such table function or parameter: {function_name}({', '.join(arguments)})"
        )
    filters = ", ".join(
        f"({quote_all(entry)})" for entry in arguments.pop("filters", ())
    )
    named_args = (f"{name} => :{name}" for name in ("url_pattern", *arguments))
    query = (
        f"FROM {function_name}({', '.join(named_args)}, filters => array({filters}))"
    )
    df = spark.sql(query, {"url_pattern": url_pattern, **arguments})
    return df if arguments.get("debug") else df.drop("request_url")


def _create_function_if_changed(spark: SparkSession, name: str, statement: str) -> None:
    """Create the function only if it is missing from the session or its SQL has changed.

    Sources are resolved by name on each call, so replacing a source does not require recreating the function.
    """
    conf_key = f"capturelake.functions.{name}"
    digest = sha256(statement.encode()).hexdigest()
    if spark.conf.get(conf_key, None) != digest or not spark.catalog.functionExists(
        name
    ):
        spark.sql(statement)
        spark.conf.set(conf_key, digest)


def _register_sources(
    spark: SparkSession, **sources: HistorySource | BodySource | WarcSource
) -> None:
    for name, source in sources.items():
        if isinstance(source, PublishedIndex):
            spark.udf.register(
                "capturelake_needed_lines", make_block_lookup_udf(source.root())
            )
            source.directory().createOrReplaceTempView(f"capturelake_{name}")
        elif isinstance(source, BucketedBodyStore | WarcBlockStore):
            source.table.in_buckets().createOrReplaceTempView(f"capturelake_{name}")
        elif isinstance(source, DataFrame):
            source.createOrReplaceTempView(f"capturelake_{name}")


def _history_function_sql(
    signature: Signature, index: HistorySource, bodies: BodySource, client: Client
) -> str:
    is_stored = not isinstance(index, str)
    request_url = requests.history_request_url.sql(
        requests.HISTORY_SERVICE if is_stored else index
    )
    captures_sql = (
        _stored_history_sql(index)
        if is_stored
        else _remote_history_sql(signature, request_url)
    )
    error = f"""CASE WHEN NOT {HAS_ADDRESS} THEN '{MISSING_SNAPSHOT_KEY_ERROR}'
                     WHEN inflated.size > 0 AND inflated.content IS NULL THEN '{TOO_LARGE}' ELSE error END"""
    return f"""
        CREATE OR REPLACE TEMPORARY FUNCTION history_index({signature.declaration()}) RETURNS TABLE RETURN
        WITH returned AS ({signature.checked(captures_sql, len(HISTORY_COLUMNS))}),
             served AS ({_remote_bodies_sql(bodies, client) if isinstance(bodies, str) else _stored_bodies_sql(bodies)})
        SELECT url, captured_at, urlkey, mimetype, statuscode, digest, length,
               struct(nvl2(inflated.size, inflated.content, bytes) AS body, {error} AS error) AS response,
               {utc_year.sql("captured_at")} AS year, {utc_month.sql("captured_at")} AS month,
               if({argument("debug")}, {request_url}, NULL) AS request_url
        FROM (SELECT *, capturelake_inflate_body(nvl2({compression_of.sql("bytes")}, bytes, NULL)) AS inflated,
                     {signature.lookup()}
              FROM served)"""


def _crawl_function_sql(
    signature: Signature,
    index: DataFrame | str,
    warcs: WarcSource,
    catalog: DataFrame,
    client: Client,
) -> str:
    is_stored = isinstance(index, DataFrame)
    service_url = requests.CRAWL_SERVICE if is_stored else index
    request_url = requests.crawl_request_url.sql(
        "crawl_id", requests.crawl_request_query.sql(), service_url
    )
    selected_ids, latest_ids, num_crawls = _crawl_selection_sql(catalog)
    captures_sql = (
        _stored_crawls_sql(selected_ids, latest_ids)
        if is_stored
        else _remote_crawls_sql(signature, request_url, selected_ids)
    )
    content_sql = (
        _remote_ranges_sql(warcs, client)
        if isinstance(warcs, str)
        else _stored_ranges_sql(warcs, num_crawls)
    )
    error = f"""CASE WHEN NOT {HAS_POINTER} THEN '{BAD_POINTER}' WHEN bytes IS NULL THEN nvl(error, '{MISSING_FILE}')
                     WHEN bytes = X'' THEN '{NO_DATA}' WHEN inflated.size IS NULL THEN '{BAD_GZIP}'
                     WHEN inflated.content IS NULL THEN '{TOO_LARGE}' END"""
    return f"""
        CREATE OR REPLACE TEMPORARY FUNCTION crawl_index({signature.declaration()}) RETURNS TABLE RETURN
        WITH returned AS ({signature.checked(captures_sql, len(CRAWL_COLUMNS))}),
             served AS ({content_sql})
        SELECT {_CRAWL}, nvl2(inflated.content, warc, NULL) AS warc,
               struct(response.body, response.headers, response.http_version, {error} AS error) AS response,
               if({argument("debug")}, {request_url}, NULL) AS request_url
        FROM (SELECT *, {", ".join(parse_record_fields("inflated.content"))}
              FROM (SELECT *, capturelake_inflate_member(bytes) AS inflated, {signature.lookup()} FROM served))"""


def _crawl_selection_sql(catalog: DataFrame) -> tuple[str, str, int]:
    """Return SQL for the selected crawl IDs, SQL for the latest crawl IDs, and the number of catalog entries.

    The catalog is a single small document, so it is inlined in the function definition.
    """
    entries_df = aggregate_catalog_entries(catalog)
    latest_ids_expr = "filter(entries, entry -> entry.is_latest).crawl_id"
    json_expr = "to_json(entries, map('timeZone', 'UTC'))"
    catalog_json, latest_ids, num_crawls = entries_df.selectExpr(
        json_expr, latest_ids_expr, "size(entries)"
    ).first()
    entries_expr = f"from_json({quote(catalog_json)}, {quote(entries_df.dtypes[0][1])})"
    return (
        chosen_crawl_ids.sql(entries_expr, argument("crawl_ids"), _FROM, _TO),
        quote_all(latest_ids) or "NULL",
        num_crawls,
    )


def _stored_history_sql(index: DataFrame | PublishedIndex) -> str:
    is_table = isinstance(index, DataFrame)
    captures, order_by = (
        ("capturelake_history", HISTORY_ORDER)
        if is_table
        else (_published_captures_sql(), [cdx_line.sql()])
    )
    with_recency = f"(SELECT *, if({_LATEST}, -unix_micros(captured_at), 0) AS recency FROM thinned)"
    return f"""
        WITH selected AS (SELECT {_HISTORY} FROM (SELECT {_HISTORY}, {_SCOPE_COLUMNS_SQL} FROM {captures}) WHERE {_IS_SELECTED}),
             thinned AS ({collapse_sql("selected", HISTORY_COLUMNS, order_by, COLLAPSES)})
        {limit_offset_sql(with_recency, HISTORY_COLUMNS, "''", ["recency", *order_by], _SKIP, _LIMIT)}"""


def _published_captures_sql() -> str:
    """Build SQL that reads captures from only the blocks needed for the key and time range; see ``sources.index_blocks``."""
    first_second = f"timestamp_micros(unix_micros({_FROM}) + 999999)"
    lookup = f"""struct({line_prefixes.sql("scope", "field")} AS prefixes, {FILTERS} AS filters,
                        {time_digits.sql(first_second)} AS least_time, {time_digits.sql(_TO)} AS greatest_time,
                        transform({COLLAPSES}, entry -> {collapse_parts.sql("entry")}) AS collapses,
                        {_LATEST} AS latest, try_add({_SKIP}, {_LIMIT}) AS depth)"""
    prefixes = (f"lookup.prefixes[{i}]" for i in range(3))
    range_predicates = (
        f"last_line >= {prefix} AND left(first_line, length({prefix})) <= {prefix}"
        for prefix in prefixes
    )
    with_scope = f"SELECT *, {as_field.sql('stem')} AS field FROM (SELECT *, {_SCOPE_COLUMNS_SQL} FROM capturelake_history)"
    blocks = f"""
        SELECT * FROM (SELECT *, {lookup} AS lookup FROM ({with_scope}))
        WHERE ({" OR ".join(range_predicates)})
              AND (greatest_time < lookup.least_time OR least_time > lookup.greatest_time) IS NOT TRUE
        ORDER BY if(lookup.latest AND size(lookup.collapses) = 0, greatest_time, NULL) DESC, first_line"""
    read_expr = "capturelake_needed_lines(struct(filename, block_offset, block_length, greatest_time), to_json(lookup))"
    lines = f"SELECT explode(needed) AS line FROM (SELECT {read_expr} AS needed FROM ({blocks}))"
    return f"(SELECT {', '.join(parse_cdx_line('line'))} FROM ({lines}))"


def _stored_crawls_sql(selected_ids: str, latest_ids: str) -> str:
    use_latest = "crawl_ids IS NULL AND from_ts IS NULL AND to_ts IS NULL"
    crawl_predicate = f"if({use_latest}, crawl_id IN ({latest_ids}), array_contains({selected_ids}, crawl_id))"
    return f"""
        WITH selected AS (SELECT urlkey, {_CRAWL} FROM (SELECT *, {_SCOPE_COLUMNS_SQL} FROM capturelake_crawls)
                          WHERE {_IS_SELECTED} AND {crawl_predicate})
        {limit_offset_sql("selected", CRAWL_COLUMNS, "crawl_id", CRAWL_ORDER, "0", _LIMIT)}"""


def _response_lines_sql(lookups: str, request_url: str) -> str:
    """Build SQL that sends the ``request`` for each row of ``lookups`` and explodes the response into ``raw_line`` rows."""
    content = "nvl2(answer.error, raise_error('The index request failed: ' || answer.error), answer.content)"
    return f"""
        SELECT *, encode(line, 'ISO-8859-1') AS raw_line
        FROM (SELECT *, capturelake_download(request, NULL, NULL, {argument("timeout")}) AS answer
              FROM (SELECT *, {request_url} AS request FROM ({lookups})))
        LATERAL VIEW explode(split(decode({content}, 'ISO-8859-1'), '\\n')) AS line"""


def _remote_history_sql(signature: Signature, request_url: str) -> str:
    lines = _response_lines_sql(
        f"SELECT {signature.lookup()} FROM range(1)", request_url
    )
    parts_expr = index_lines.split_history_line.sql(
        "raw_line", requests.requested_fields.sql("request")
    )
    parsed = f"SELECT {', '.join(index_lines.build_history_field_exprs('parts'))} FROM (SELECT {parts_expr} AS parts FROM ({lines}))"
    return f"SELECT {_HISTORY} FROM ({parsed}) WHERE problem IS NULL"


def _remote_crawls_sql(
    signature: Signature, request_url: str, selected_ids: str
) -> str:
    lines = _response_lines_sql(
        f"SELECT *, {signature.lookup()} FROM (SELECT explode({selected_ids}) AS crawl_id)",
        request_url,
    )
    split_lines = f"SELECT *, {index_lines.split_crawl_line.sql('raw_line')} AS parts FROM ({lines})"
    parsed = f"SELECT crawl_id, {', '.join(index_lines.build_crawl_field_exprs('parts'))} FROM ({split_lines})"
    return f"SELECT {_CRAWL} FROM ({parsed}) WHERE problem IS NULL"


def _prefilter_sql(
    view: str, key_source: str, keys: Sequence[str], table: BucketedTable | None = None
) -> str:
    """Build SQL that prefilters ``view`` at scan time with a Bloom filter of the keys in ``key_source``.

    As in ``relational.maybe_matching``, false positives are possible. A bucketed ``table`` is pruned to the required
    buckets, provided Spark can tell that ``key_source`` is deterministic. It cannot for calls with collapses or a large
    offset plus limit.
    """
    word = filter_word.sql(*keys)
    bits = filter_bits.sql(*keys)
    if table:
        buckets = f"(SELECT collect_set({table.bucket_of_keys()}) FROM {key_source})"
        view = (
            f"(SELECT * FROM {view} WHERE array_contains({buckets}, {BUCKET_COLUMN}))"
        )
    return f"""
        SELECT /*+ BROADCAST(noted) */ * FROM {view}
        LEFT SEMI JOIN (SELECT {word} AS word, bit_or({bits}) AS bits FROM {key_source} GROUP BY word) AS noted
        ON word = {word} AND bits | {bits} = bits"""


def _splittable_join_sql(left: str, right: str, join_keys: Sequence[str]) -> str:
    """Build a left join on the keys and their hash, so Spark can split a skewed key; see ``relational.splittable_join``.

    ``right`` is always grouped by the join keys, so Spark knows the join adds no rows and eliminates it when unused.
    """
    hash_condition = " = ".join(
        f"xxhash64({', '.join(f'{side}.{key}' for key in join_keys)})"
        for side in ("wanted", "held")
    )
    key_condition = " AND ".join(f"wanted.{key} = held.{key}" for key in join_keys)
    return f"{left} AS wanted LEFT JOIN ({right}) AS held ON {hash_condition} AND {key_condition}"


def _stored_bodies_sql(bodies: DataFrame | BucketedBodyStore) -> str:
    table = bodies.table if isinstance(bodies, BucketedBodyStore) else None
    deduplicated = f"""SELECT url, captured_at, first(body) AS bytes
               FROM ({_prefilter_sql("capturelake_bodies", "returned", SNAPSHOT_KEY_COLUMNS, table)})
               WHERE {HAS_ADDRESS} GROUP BY url, captured_at"""
    error = f"nvl2(bytes, NULL, '{NOT_STORED}')"
    return f"SELECT wanted.*, bytes, {error} AS error FROM {_splittable_join_sql('returned', deduplicated, SNAPSHOT_KEY_COLUMNS)}"


def _stored_ranges_sql(warcs: DataFrame | WarcBlockStore, num_crawls: int) -> str:
    """Build SQL that reads stored WARC byte ranges. For a plain table, Spark prunes one branch based on the arguments."""
    if isinstance(warcs, WarcBlockStore):
        return _ranges_from_blocks_sql(warcs.table)
    can_broadcast = f"{_LIMIT} <= {_BROADCAST_RANGES} DIV greatest(size(crawl_ids), {num_crawls}, 1)"
    return f"""SELECT *, string(NULL) AS error
               FROM (SELECT * FROM ({_ranges_at_scan_sql()}) WHERE {can_broadcast}
                     UNION ALL SELECT * FROM ({_ranges_from_joined_files_sql()}) WHERE ({can_broadcast}) IS NOT TRUE)"""


def _byte_range_sql(file_bytes: str) -> str:
    return f"substring({file_bytes}, int(least(byte_offset, length({file_bytes}))) + 1, int(least(length, length({file_bytes}))))"


def _ranges_at_scan_sql() -> str:
    """Build SQL that broadcasts the byte ranges to the file scan, so only the extracted bytes are shuffled."""
    keys = ("filename", "byte_offset", "length")
    key_list = ", ".join(keys)
    extracted = f"""SELECT /*+ BROADCAST(ranges) */ {key_list}, {_byte_range_sql("file_bytes")} AS bytes FROM capturelake_warcs
              JOIN (SELECT DISTINCT {key_list} FROM returned WHERE {HAS_POINTER}) AS ranges USING (filename)"""
    deduplicated = f"SELECT {key_list}, first(bytes) AS bytes FROM ({extracted}) GROUP BY {key_list}"
    return f"SELECT wanted.*, bytes FROM {_splittable_join_sql('returned', deduplicated, keys)}"


def _ranges_from_joined_files_sql() -> str:
    candidate_files = _prefilter_sql("capturelake_warcs", "returned", ["filename"])
    files = f"SELECT filename, first(file_bytes) AS whole FROM ({candidate_files}) GROUP BY filename"
    bytes_expr = f"if({HAS_POINTER}, {_byte_range_sql('whole')}, NULL)"
    return f"""SELECT {_CRAWL}, {bytes_expr} AS bytes
               FROM (SELECT wanted.*, whole FROM {_splittable_join_sql("returned", files, ["filename"])})"""


def _ranges_from_blocks_sql(table: BucketedTable) -> str:
    """Build SQL that joins each range to its file's first block for the file size, then to the block at its offset."""
    block_index = f"byte_offset DIV {BLOCK_BYTES}"
    required_blocks = (
        f"(SELECT filename, explode(array(0L, {block_index})) AS block FROM returned)"
    )
    blocks = f"""SELECT filename, block, first(file_size) AS file_size, first(members) AS members
                 FROM ({_prefilter_sql("capturelake_warcs", required_blocks, BLOCK_KEY_COLUMNS, table)}) GROUP BY filename, block"""
    with_first_block = _splittable_join_sql(
        "(SELECT *, 0L AS block FROM returned)", blocks, BLOCK_KEY_COLUMNS
    )
    with_file_size = f"(SELECT wanted.* EXCEPT (block), file_size, {block_index} AS block FROM {with_first_block})"
    error = f"CASE WHEN byte_offset >= file_size THEN '{NO_DATA}' WHEN byte_offset < file_size THEN '{BAD_GZIP}' END"
    return f"""SELECT *, if({HAS_POINTER} AND length(member) <= length, member, NULL) AS bytes, {error} AS error
               FROM (SELECT wanted.*, members[byte_offset] AS member FROM {_splittable_join_sql(with_file_size, blocks, BLOCK_KEY_COLUMNS)})"""


def _fetch_sql(fetch_expr: str, num_partitions: int, *keys: str) -> str:
    repartitioned = f"SELECT /*+ REPARTITION({num_partitions}, {', '.join(keys)}) */ * FROM returned"
    fetched = f"SELECT *, {fetch_expr} AS answer FROM (SELECT * FROM ({repartitioned}) SORT BY {', '.join(keys)})"
    return f"SELECT *, answer.content AS bytes, answer.error FROM ({fetched})"


def _remote_bodies_sql(service_url: str, client: Client) -> str:
    url = f"if({HAS_ADDRESS}, {requests.replay_url.sql(*SNAPSHOT_KEY_COLUMNS, service_url)}, NULL)"
    return _fetch_sql(
        f"capturelake_download({url}, NULL, NULL, {argument('timeout')})",
        client.tasks,
        *SNAPSHOT_KEY_COLUMNS,
    )


def _remote_ranges_sql(location: str, client: Client) -> str:
    filename = f"if({HAS_POINTER}, filename, NULL)"
    if is_http_url(location):
        url = f"{quote(location.rstrip('/'))} || '/' || {filename}"
        fetch_expr = (
            f"capturelake_download({url}, byte_offset, length, {argument('timeout')})"
        )
    else:
        fetch_expr = f"capturelake_read_range({filename}, byte_offset, length)"
    return _fetch_sql(fetch_expr, client.tasks, "filename", "byte_offset")
