"""Sources backed by tables of recorded responses, for rerunning a job without calling the archive services.

Requests are joined to their recordings. An unmatched request gets an error, never an empty response.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, lit, min_by

from capturelake.functions.requests import REPLAY_SERVICE, WARC_SERVICE, replay_url
from capturelake.operators.downloads import UNFINISHED, evaluate_retry_policy
from capturelake.operators.relational import maybe_matching
from capturelake.schemas import SNAPSHOT_KEY_COLUMNS
from capturelake.session import materialize
from capturelake.sources.http import DEFAULT_TIMEOUT_SECONDS
from capturelake.sources.warc import read_members_from_responses

NOT_RECORDED_ERROR = "Not recorded"

_INDEX_REQUEST_KEYS = ["endpoint", "params"]
_CONTENT_REQUEST_KEYS = ["request_url", "byte_range"]


@dataclass(frozen=True)
class RecordedIndex:
    """An index source backed by an ``index_answers`` table, using the latest recording of each request."""

    answers: DataFrame

    def pages(self, runs_df: DataFrame) -> DataFrame:
        """Look up all pages of each run at once, then drop those after the first failed or partial page."""
        requests_df = runs_df.selectExpr(
            "first_url", "page_size", "posexplode(request_urls) AS (ahead, request_url)"
        )
        responses_df = self._answered(requests_df).selectExpr(
            *requests_df.columns,
            f"nvl2(answer, answer.failure, '{NOT_RECORDED_ERROR}') AS error",
            "if(answer.failure IS NULL, split(decode(answer.body, 'ISO-8859-1'), '\\n'), NULL) AS pieces",
            "bigint(array_size(pieces) - int(element_at(pieces, -1) = '')) AS lines",
        )
        last_page_offset = expr(
            "min(if(lines >= page_size, NULL, ahead)) OVER (PARTITION BY first_url)"
        )
        pages_df = responses_df.withColumn("last", last_page_offset).filter(
            "ahead <= last IS NOT FALSE"
        )
        lines_df = pages_df.withColumn(
            "number", expr("explode(sequence(0, zeroifnull(lines)))")
        ).selectExpr(
            "first_url",
            "ahead",
            "request_url",
            "nullif(number, 0) AS line_no",
            "encode(get(pieces, int(number) - 1), 'ISO-8859-1') AS raw_line",
            "if(number = 0, lines, NULL) AS lines",
            "error",
        )
        return materialize(lines_df)

    def _answered(self, requests_df: DataFrame) -> DataFrame:
        """Join each request to its latest recording on endpoint and decoded query parameters, stably sorted by name."""
        params_expr = "split(substr(request_url, instr(request_url, '?') + 1), '&')"
        parse_param_lambda = "(part, place) -> struct(substring_index(part, '=', 1) AS name, place, url_decode(part) AS text)"
        keyed_df = requests_df.selectExpr(
            "*",
            "substring_index(request_url, '?', 1) AS endpoint",
            f"sort_array(transform({params_expr}, {parse_param_lambda})).text AS params",
        )
        latest_df = self.answers.groupBy(*_INDEX_REQUEST_KEYS).agg(
            expr("max_by(struct(failure, body), answer_id) AS answer")
        )
        return keyed_df.join(latest_df, _INDEX_REQUEST_KEYS, "left")


@dataclass(frozen=True)
class RecordedReplay:
    """Serves page bodies from a ``content_answers`` table, applying the retry policy to the recorded attempts."""

    answers: DataFrame
    service: str = REPLAY_SERVICE
    timeout: int = DEFAULT_TIMEOUT_SECONDS

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Return the recorded bodies, including each download's attempt count in ``tries``."""
        request_columns = {
            "request_url": replay_url(*SNAPSHOT_KEY_COLUMNS, self.service),
            "byte_range": lit(""),
        }
        downloads_df = _replay_downloads(
            keys_df.withColumns(request_columns), self.answers, self.timeout
        )
        return downloads_df.select(*SNAPSHOT_KEY_COLUMNS, "body", "error", "tries")


@dataclass(frozen=True)
class RecordedWarcs:
    """Serves byte ranges from a ``content_answers`` table, applying the retry policy to the recorded attempts."""

    answers: DataFrame
    service: str = WARC_SERVICE
    timeout: int = DEFAULT_TIMEOUT_SECONDS

    def read(self, ranges_df: DataFrame, inflate: bool = True) -> DataFrame:
        request_columns = {
            "request_url": concat(lit(f"{self.service.rstrip('/')}/"), "filename"),
            "byte_range": expr(
                "concat('bytes=', byte_offset, '-', decimal(0) + byte_offset + length - 1)"
            ),
        }
        return read_members_from_responses(
            _replay_downloads(
                ranges_df.withColumns(request_columns), self.answers, self.timeout
            ),
            inflate,
        )


def _replay_downloads(
    requests_df: DataFrame, responses_df: DataFrame, timeout: int
) -> DataFrame:
    """Add ``tries`` and either a ``body`` or an ``error`` to each request.

    The retry policy does not need the bodies, so only those of successful attempts are shuffled.
    """
    requests_df = materialize(requests_df)
    attempts_df = maybe_matching(responses_df, requests_df, _CONTENT_REQUEST_KEYS)
    outcomes_df = requests_df.join(
        evaluate_retry_policy(attempts_df, _CONTENT_REQUEST_KEYS, timeout),
        _CONTENT_REQUEST_KEYS,
        "left",
    ).selectExpr(
        *requests_df.columns,
        "coalesce(attempts, 0) AS tries",
        f"nvl2(attempts, error, '{UNFINISHED}') AS error",
    )
    successes_by_request = attempts_df.filter(
        "failure IS NULL AND attempt >= 1"
    ).groupBy(*_CONTENT_REQUEST_KEYS)
    bodies_df = successes_by_request.agg(min_by("body", "attempt").alias("body"))
    return outcomes_df.join(bodies_df, _CONTENT_REQUEST_KEYS, "left").withColumn(
        "body", expr("if(error IS NULL, body, NULL)")
    )
