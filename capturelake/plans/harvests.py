"""Harvest all results for each lookup by paginating through a remote history index.

The job runs in batches (waves), each fetching more pages per lookup. A batch is first staged in raw form, and only
then appended idempotently to the result tables. The job can therefore be interrupted at any point: the next run
commits the staged batch and resumes each lookup from its first missing page.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, zeroifnull

from capturelake.functions.requests import (
    DEFAULT_MAX_RESULTS,
    HISTORY_SERVICE,
    history_request_url,
    requested_fields,
)
from capturelake.operators.relational import splittable_join
from capturelake.operators.validation import (
    filter_valid_lookups,
    check_history_lookups,
    refused,
)
from capturelake.schemas import HISTORY_COLUMNS, HISTORY_INDEX_SCHEMA
from capturelake.session import materialize, materialize_with_metrics
from capturelake.sinks.tables import Table, overwrite_table
from capturelake.sources.datasets import read_table
from capturelake.sources.http import Client
from capturelake.sources.index_lines import parse_history_lines
from capturelake.sources.index_services import RESPONSE_LINES_SCHEMA, IndexSource
from capturelake.sources.recordings import NOT_RECORDED_ERROR
from capturelake.sources.stores import open_index

_PAGE = "lookup_id bigint, page bigint"
_SCHEMAS = {
    "last_wave": f"{_PAGE}, page_size bigint, {RESPONSE_LINES_SCHEMA}",
    "captures": f"{_PAGE}, line_no bigint, {HISTORY_INDEX_SCHEMA}",
    "skipped": f"{_PAGE}, line_no bigint, raw_line binary, problem string",
    "pages": f"{_PAGE}, wave int, request_url string, lines bigint, captures bigint, outcome string, error string",
}
_FIRST_WAVE_PAGES = 4


def harvest_history(
    spark: SparkSession,
    lookups: str,
    output: str,
    service: str = HISTORY_SERVICE,
    client: Client = Client(),
    recordings: str = "",
    wave_pages: int = 256,
) -> DataFrame:
    """Fetch all results for each lookup from a history index service, using ``max_results`` as the page size.

    Lines are written to ``captures`` or ``skipped`` with their lookup and page, and every request is logged in
    ``pages``. Lookups that are invalid or have a page size of 0 go to ``refused``. Those that fail, or reach a page
    missing from ``recordings``, go to ``unfinished``; rerun with the same lookups and output to resume them. Each
    lookup fetches at most ``wave_pages`` pages per batch. The result contains each lookup's ``outcome``, counts and
    ``resume_url``.
    """
    if wave_pages < 1:
        raise ValueError(f"A wave reads at least one page: {wave_pages}")
    validated = check_history_lookups(read_table(spark, lookups, "history_lookups"))
    validated = materialize(
        validated.withColumn(
            "problem", expr("nvl(problem, if(max_results = 0, 'no_rows', NULL))")
        )
    )
    overwrite_table(refused(validated), f"{output}/refused")
    valid_lookups = filter_valid_lookups(validated).fillna(
        {"max_results": DEFAULT_MAX_RESULTS, "skip_rows": 0}
    )

    harvest = _Harvest(spark, output)
    source = open_index(spark, client, recordings)
    harvest.finish_last_wave()
    pending_filter = "NOT outcome <=> 'complete'"
    batch_pages = min(_FIRST_WAVE_PAGES, wave_pages)
    while True:
        progress = valid_lookups.join(harvest.progress(), "lookup_id", "left")
        progress, (pending_count,) = materialize_with_metrics(
            progress, f"count_if({pending_filter})"
        )
        if not pending_count:
            break
        harvest.store_wave(
            _fetch_next_pages(
                progress.filter(pending_filter), source, service, batch_pages
            )
        )
        pending_filter = "outcome IS NULL"
        batch_pages = min(2 * batch_pages, wave_pages)

    report = progress.select(
        "lookup_id",
        "outcome",
        "pages",
        "captures",
        "skipped_lines",
        "resume_url",
        "error",
    )
    overwrite_table(report.filter("outcome != 'complete'"), f"{output}/unfinished")
    return report.drop("error")


def _fetch_next_pages(
    pending_lookups: DataFrame, source: IndexSource, service: str, max_pages: int
) -> DataFrame:
    """Fetch up to ``max_pages`` pages per lookup after its stored ``pages``, deduplicating identical requests."""
    page_numbers = f"sequence(first_page, first_page + {max_pages - 1})"
    offsets = f"transform({page_numbers}, page -> skip_rows + CAST(page AS DECIMAL(18)) * max_results)"
    # The lambda parameter deliberately shadows the ``skip_rows`` column.
    urls = f"transform({offsets}, skip_rows -> {history_request_url.sql(service)})"
    requests = pending_lookups.withColumn("first_page", zeroifnull("pages")).selectExpr(
        "lookup_id", "first_page", "max_results AS page_size", f"{urls} AS request_urls"
    )
    requests = materialize(requests.withColumn("first_url", col("request_urls")[0]))
    lines = source.pages(
        requests.select("first_url", "request_urls", "page_size").distinct()
    )
    responses = splittable_join(requests.drop("request_urls"), lines, ["first_url"])
    return responses.withColumn("page", expr("first_page + ahead")).drop(
        "first_url", "first_page", "ahead"
    )


@dataclass(frozen=True)
class _Harvest:
    """The staging and result tables in one output directory. Each write is tagged with its batch ID."""

    spark: SparkSession
    output: str

    def store_wave(self, lines: DataFrame) -> None:
        staging_table = self._table("last_wave")
        staging_table.replace(
            lines,
            tag=str(int(staging_table.last_tag()) + 1 if staging_table.exists() else 1),
        )
        self.finish_last_wave()

    def finish_last_wave(self) -> None:
        staging_table = self._table("last_wave")
        if not staging_table.exists():
            return
        batch_id = staging_table.last_tag()
        key_cols = ("lookup_id", "page", "line_no")
        parsed = parse_history_lines(
            staging_table.read().withColumn(
                "field_names", requested_fields("request_url")
            )
        )
        lines = parsed.filter("line_no IS NOT NULL")
        self._table("captures").append(
            lines.filter("problem IS NULL").select(*key_cols, *HISTORY_COLUMNS),
            batch_id,
        )
        self._table("skipped").append(
            lines.filter("problem IS NOT NULL").select(
                *key_cols, "raw_line", "problem"
            ),
            batch_id,
        )

        outcome = f"""CASE WHEN error = '{NOT_RECORDED_ERROR}' THEN 'unanswered' WHEN error IS NOT NULL THEN 'failed'
                           WHEN lines < page_size THEN 'complete' END"""
        pages = parsed.groupBy(
            "lookup_id", "page", lit(int(batch_id)).alias("wave"), "request_url"
        ).agg(
            expr("max(lines) AS lines"),
            expr("count_if(line_no IS NOT NULL AND problem IS NULL) AS captures"),
            expr(f"max({outcome}) AS outcome"),
            expr("max(error) AS error"),
        )
        self._table("pages").append(pages, batch_id)

    def progress(self) -> DataFrame:
        """Return each lookup's stored totals and the ``outcome`` of its last request (null after a full page)."""
        totals = (
            self._table("pages")
            .read_or_empty()
            .groupBy("lookup_id")
            .agg(
                expr("count(lines) AS pages"),
                expr("sum(captures) AS captures"),
                expr("zeroifnull(sum(lines - captures)) AS skipped_lines"),
                expr("max(struct(wave, page, outcome, request_url, error)) AS last"),
            )
        )
        resume_url = (
            "if(last.outcome = 'complete', NULL, last.request_url) AS resume_url"
        )
        return totals.selectExpr(
            "* EXCEPT (last)", "last.outcome", "last.error", resume_url
        )

    def _table(self, name: str) -> Table:
        return Table(self.spark, f"{self.output}/{name}", _SCHEMAS[name])
