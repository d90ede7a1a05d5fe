"""Jobs that validate batches of lookups, build their request manifests, run them and fetch the matching content."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, expr, lit

from capturelake.functions.requests import (
    CRAWL_SERVICE,
    HISTORY_SERVICE,
    REPLAY_SERVICE,
)
from capturelake.operators.content import (
    attach_records,
    attach_snapshots,
    decoded_body,
    size_and_sha256,
    with_record_fields,
)
from capturelake.operators.crawls import select_crawls
from capturelake.operators.lookups import (
    answer_crawl_lookups,
    answer_history_lookups,
    has_risky_filter,
    unsafe_lookups,
)
from capturelake.operators.manifests import crawl_manifest, history_manifest
from capturelake.operators.matching import latest_matches
from capturelake.operators.merging import find_new_captures
from capturelake.operators.validation import (
    filter_valid_lookups,
    check_crawl_lookups,
    check_history_lookups,
    refused,
)
from capturelake.schemas import CRAWL_COLUMNS, HISTORY_COLUMNS, SNAPSHOT_KEY_COLUMNS
from capturelake.session import materialize
from capturelake.sinks.tables import overwrite_table
from capturelake.sources.catalog import read_catalog
from capturelake.sources.datasets import read_table, repartition_small_input
from capturelake.sources.http import Client, is_http_url
from capturelake.sources.index_lines import filter_valid_lines
from capturelake.sources.index_services import (
    fetch_response_lines,
    parse_crawl_responses,
    parse_history_responses,
    unanswered,
)
from capturelake.sources.recordings import NOT_RECORDED_ERROR
from capturelake.sources.stores import open_bodies, open_index, open_warcs
from capturelake.sources.transport import FetchError

NO_CAPTURE = "no_capture"
UNSAFE_FILTER = "unsafe_filter"


def _read_lookups(spark: SparkSession, lookups: str, archive: str) -> DataFrame:
    return repartition_small_input(
        read_table(spark, lookups, f"{archive}_lookups"), "lookup_id"
    )


def _load_valid_history_lookups(
    spark: SparkSession, lookups: str, output: str, captures_df: DataFrame | None = None
) -> DataFrame:
    """Read history lookups and write the invalid ones to ``refused``."""
    return _quarantine_invalid_lookups(
        _read_lookups(spark, lookups, "history"),
        check_history_lookups,
        output,
        captures_df,
    )


def _load_valid_crawl_lookups(
    spark: SparkSession, lookups: str, output: str, captures_df: DataFrame | None = None
) -> DataFrame:
    """Read crawl lookups and write the invalid ones to ``refused``."""
    return _quarantine_invalid_lookups(
        _read_lookups(spark, lookups, "crawl"), check_crawl_lookups, output, captures_df
    )


def _quarantine_invalid_lookups(
    lookups: DataFrame,
    validate: Callable[[DataFrame], DataFrame],
    output: str,
    captures_df: DataFrame | None,
) -> DataFrame:
    """Write invalid lookups, and those with a filter that is unsafe to run on ``captures_df``, to ``refused``.

    Only the unsafe lookups are dropped from the returned DataFrame.
    """
    validated_df = validate(lookups)
    if captures_df is not None and not lookups.filter(has_risky_filter()).isEmpty():
        unsafe_df = materialize(
            unsafe_lookups(filter_valid_lookups(validated_df), captures_df)
        )
        validated_df = validated_df.unionByName(
            lookups.join(unsafe_df, "lookup_id").withColumn(
                "problem", lit(UNSAFE_FILTER)
            )
        )
        lookups = lookups.join(unsafe_df, "lookup_id", "left_anti")
    overwrite_table(refused(validated_df), f"{output}/refused")
    return lookups


def validate_lookups(
    spark: SparkSession, history_lookups: str, crawl_lookups: str, output: str
) -> DataFrame:
    """Return all history and crawl lookups with a ``problem`` column (null if valid); invalid ones go to ``refused``."""
    history_df = check_history_lookups(
        read_table(spark, history_lookups, "history_lookups")
    )
    crawl_df = check_crawl_lookups(read_table(spark, crawl_lookups, "crawl_lookups"))
    validated_df = history_df.selectExpr("'history' AS archive", "*").unionByName(
        crawl_df.selectExpr("'crawl' AS archive", "*"), allowMissingColumns=True
    )
    overwrite_table(refused(validated_df), f"{output}/refused")
    return validated_df


def write_history_requests(
    spark: SparkSession, lookups: str, output: str, service: str = HISTORY_SERVICE
) -> DataFrame:
    """Write the ``manifest`` table with one request to ``service`` per valid history lookup."""
    return overwrite_table(
        history_manifest(_read_lookups(spark, lookups, "history"), service),
        f"{output}/manifest",
    )


def write_crawl_requests(
    spark: SparkSession,
    lookups: str,
    catalog: str,
    output: str,
    service: str = CRAWL_SERVICE,
) -> DataFrame:
    """Write the ``manifest`` table with one request to ``service`` per valid crawl lookup and selected crawl."""
    manifest_df = crawl_manifest(
        _read_lookups(spark, lookups, "crawl"), read_catalog(spark, catalog), service
    )
    return overwrite_table(manifest_df, f"{output}/manifest")


def look_up_history(
    spark: SparkSession, lookups: str, index: str, output: str
) -> DataFrame:
    """Run history lookups against a stored index and write the results to ``captures``.

    Lookups that are invalid, or whose regex cannot be evaluated in bounded time, are written to ``refused``.
    """
    captures_df = read_table(spark, index, "history_captures")
    lookups_df = _load_valid_history_lookups(spark, lookups, output, captures_df)
    return overwrite_table(
        answer_history_lookups(lookups_df, captures_df), f"{output}/captures"
    )


def look_up_crawls(
    spark: SparkSession, lookups: str, index: str, catalog: str, output: str
) -> DataFrame:
    """Run crawl lookups against a stored index and write the results to ``captures``.

    Lookups that are invalid, or whose regex cannot be evaluated in bounded time, are written to ``refused``.
    """
    captures_df = read_table(spark, index, "crawl_captures")
    lookups_df = _load_valid_crawl_lookups(spark, lookups, output, captures_df)
    return overwrite_table(
        answer_crawl_lookups(lookups_df, captures_df, read_catalog(spark, catalog)),
        f"{output}/captures",
    )


def look_up_history_live(
    spark: SparkSession,
    lookups: str,
    service: str,
    output: str,
    client: Client = Client(),
    recordings: str = "",
) -> DataFrame:
    """Send history lookups to an index service, writing results to ``captures`` and invalid lookups to ``refused``.

    Malformed response lines go to ``skipped``, and a permanent request failure fails the job. If ``recordings`` is set,
    responses are replayed from that table, and requests with no recording go to ``unrecorded``.
    """
    manifest_df = materialize(
        history_manifest(_load_valid_history_lookups(spark, lookups, output), service)
    )
    responses_df = _require_no_failures(
        fetch_response_lines(manifest_df, open_index(spark, client, recordings)), output
    )
    return _publish_lines(
        parse_history_responses(responses_df), HISTORY_COLUMNS, output
    )


def look_up_crawls_live(
    spark: SparkSession,
    lookups: str,
    catalog: str,
    service: str,
    output: str,
    client: Client = Client(),
    recordings: str = "",
) -> DataFrame:
    """Send crawl lookups to an index service, writing results to ``captures`` and invalid lookups to ``refused``.

    Malformed lines, failures and ``recordings`` are handled as in ``look_up_history_live``.
    """
    lookups_df = _load_valid_crawl_lookups(spark, lookups, output)
    manifest_df = materialize(
        crawl_manifest(lookups_df, read_catalog(spark, catalog, client), service)
    )
    responses_df = _require_no_failures(
        fetch_response_lines(manifest_df, open_index(spark, client, recordings)), output
    )
    return _publish_lines(parse_crawl_responses(responses_df), CRAWL_COLUMNS, output)


def _publish_lines(
    parsed_df: DataFrame, columns: tuple[str, ...], output: str
) -> DataFrame:
    malformed_df = parsed_df.filter("problem IS NOT NULL").select(
        "lookup_id", "request_url", "line_no", "raw_line", "problem"
    )
    overwrite_table(malformed_df, f"{output}/skipped")
    return overwrite_table(
        filter_valid_lines(parsed_df).select("lookup_id", "line_no", *columns),
        f"{output}/captures",
    )


def _require_no_failures(responses_df: DataFrame, output: str) -> DataFrame:
    """Raise ``FetchError`` if any request failed, since a partial index would look complete once published.

    Requests that only lack a recording are written to ``unrecorded`` instead.
    """
    errors_df = unanswered(responses_df)
    for failure in errors_df.filter(col("error") != NOT_RECORDED_ERROR).take(1):
        raise FetchError(f"The request {failure.request_url} failed: {failure.error}")
    overwrite_table(errors_df.drop("error"), f"{output}/unrecorded")
    return responses_df


def sync_history(
    spark: SparkSession,
    lookups: str,
    index: str,
    output: str,
    index_service: str = HISTORY_SERVICE,
    replay_service: str = REPLAY_SERVICE,
    client: Client = Client(),
    index_recordings: str = "",
    content_recordings: str = "",
) -> DataFrame:
    """Incrementally sync a stored history: query the remote index and download the captures missing from ``index``.

    New captures go to ``captures`` with a count of the matching ``lookups``, and their decoded content to ``bodies``.
    Invalid lookups go to ``refused``, lookups with no response to ``unanswered``, and failed downloads to ``failed``,
    which can serve as the index for a retry. Returns one row per new capture.
    """
    if not is_http_url(replay_service):
        raise ValueError(
            f"Bodies are downloaded from an HTTP address, not from {replay_service}"
        )
    manifest_df = materialize(
        history_manifest(
            _load_valid_history_lookups(spark, lookups, output), index_service
        )
    )
    responses_df = fetch_response_lines(
        manifest_df, open_index(spark, client, index_recordings)
    )
    overwrite_table(unanswered(responses_df), f"{output}/unanswered")
    existing_df = read_table(spark, index, "history_captures")
    new_df = overwrite_table(
        find_new_captures(
            filter_valid_lines(parse_history_responses(responses_df)), existing_df
        ),
        f"{output}/captures",
    )

    body_store = open_bodies(
        spark, replay_service, client, recordings=content_recordings
    )
    join_keys = list(SNAPSHOT_KEY_COLUMNS)
    fetched_df = materialize(
        body_store.fetch(new_df.select(*join_keys)).select(
            *join_keys, "tries", "error", "body"
        )
    )
    decoded_df = (
        fetched_df.filter("error IS NULL")
        .withColumn("body", decoded_body("body"))
        .withColumns(size_and_sha256("body"))
    )
    bodies_df = overwrite_table(decoded_df.drop("error"), f"{output}/bodies")
    failed_df = overwrite_table(
        new_df.join(fetched_df.filter("error IS NOT NULL").drop("body"), join_keys),
        f"{output}/failed",
    )
    return new_df.join(bodies_df.drop("body"), join_keys).unionByName(
        failed_df, allowMissingColumns=True
    )


def look_up_history_content(
    spark: SparkSession,
    lookups: str,
    index: str,
    bodies: str,
    output: str,
    client: Client = Client(),
) -> DataFrame:
    """Run the history lookups that request ``response``, fetching bodies only for the returned captures."""
    captures_df = read_table(spark, index, "history_captures")
    lookups_df = _load_valid_history_lookups(
        spark, lookups, output, captures_df
    ).filter(array_contains("field_names", "response"))
    results_df = materialize(answer_history_lookups(lookups_df, captures_df))
    return overwrite_table(
        attach_snapshots(results_df, open_bodies(spark, bodies, client)),
        f"{output}/captures",
    )


def look_up_crawl_content(
    spark: SparkSession,
    lookups: str,
    index: str,
    catalog: str,
    warcs: str,
    output: str,
    client: Client = Client(),
) -> DataFrame:
    """Run the crawl lookups that request ``response`` or ``warc``, fetching records only for the returned captures."""
    captures_df = read_table(spark, index, "crawl_captures")
    requests_content = "arrays_overlap(field_names, array('response', 'warc'))"
    lookups_df = _load_valid_crawl_lookups(spark, lookups, output, captures_df).filter(
        requests_content
    )
    results_df = answer_crawl_lookups(
        lookups_df, captures_df, read_catalog(spark, catalog)
    )
    return overwrite_table(
        attach_records(materialize(results_df), open_warcs(spark, warcs, client)),
        f"{output}/captures",
    )


def download_latest_records(
    spark: SparkSession,
    lookups: str,
    index: str,
    catalog: str,
    warcs: str,
    output: str,
    client: Client = Client(),
) -> DataFrame:
    """Find the newest capture in the latest crawl for each lookup's URL pattern; write its full WARC record to ``records``."""
    latest_crawl_df = select_crawls(
        read_table(spark, index, "crawl_captures"), read_catalog(spark, catalog)
    )
    matches_df = materialize(
        latest_matches(_read_lookups(spark, lookups, "crawl"), latest_crawl_df)
    )
    records_df = with_record_fields(
        matches_df, open_warcs(spark, warcs, client), record=col("record")
    )
    return overwrite_table(
        records_df.withColumn("error", expr(f"nvl2(url, error, '{NO_CAPTURE}')")),
        f"{output}/records",
    )
