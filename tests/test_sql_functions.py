"""Tests for the SQL table functions over stored tables."""

from functools import reduce
from itertools import groupby
from operator import itemgetter
from random import Random

import pytest
from pyspark.errors import PySparkException

from capturelake.plans.sql_functions import (
    call_table_function,
    register_data_folder,
    register_history_function,
    register_table_functions,
)
from capturelake.sources.catalog import read_catalog_from_data_dir
from capturelake.sources.datasets import load
from tests.support.brute_force.content import record, read_snapshot
from tests.support.brute_force.lookups import crawl_answer, history_answer
from tests.support.brute_force.tables import (
    CRAWL,
    HISTORY_COLUMN_NAMES,
    select_fields,
    table,
)
from tests.support.rows import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_tuples,
    utc,
    values,
)

pytestmark = pytest.mark.usefixtures("cluster_like")

FILTERS = (
    ("statuscode", "ne", "404"),
    ("mimetype", "regex", "text/.*|unk"),
    ("urlkey", "not_regex", ".*docs.*"),
    ("url", "ne", "http://portal.example/"),
    ("statuscode", "regex", "[23].."),
)
COLLAPSES = (
    "timestamp",
    "length",
    "timestamp:6",
    "original",
    "digest",
    "mimetype:6",
    "statuscode",
)
FILTER_SETTINGS = {
    "filters": [dict(zip(("field", "op", "operand"), entry)) for entry in FILTERS]
}


@pytest.fixture(scope="module", autouse=True)
def registered(spark, awkward_dir):
    register_data_folder(spark, awkward_dir)


def test_zero_limit_returns_empty_result_with_full_schema(spark):
    history_df, crawl_df = (
        spark.sql(f"FROM {name}('portal.example', max_results => 0)")
        for name in ("history_index", "crawl_index")
    )
    assert history_df.schema.simpleString() == (
        "struct<url:string,captured_at:timestamp,urlkey:string,mimetype:string,statuscode:int,digest:string,"
        "length:bigint,response:struct<body:binary,error:string>,year:int,month:int,request_url:string>"
    )
    assert crawl_df.schema.simpleString() == (
        "struct<url:string,captured_at:timestamp,mimetype:string,statuscode:int,digest:string,filename:string,"
        "byte_offset:bigint,length:bigint,crawl_id:string,warc:struct<version:string,headers:map<string,string>>,"
        "response:struct<body:binary,headers:map<string,string>,http_version:string,error:string>,request_url:string>"
    )
    assert collect_tuples(history_df) == collect_tuples(crawl_df) == []


@pytest.mark.parametrize(
    ("arguments", "lookup"),
    [
        (
            "'*.example', collapse => 'digest', max_results => 5000",
            {"collapses": ["digest"], "max_results": 5000},
        ),
        ("'*.example', max_results => NULL", {"max_results": 10**9}),
        (
            "'*.example', collapse => 'timestamp:4', collapses => array('digest', 'statuscode'), skip_rows => 7",
            {"collapses": ["timestamp:4", "digest", "statuscode"], "skip_rows": 7},
        ),
        (
            f"'*.example', collapses => array{COLLAPSES}, latest => true, skip_rows => 2, max_results => 1000",
            {
                "collapses": COLLAPSES,
                "latest": True,
                "skip_rows": 2,
                "max_results": 1000,
            },
        ),
        (
            f"'*.example', filters => array{FILTERS}, skip_rows => 3",
            FILTER_SETTINGS | {"skip_rows": 3},
        ),
        (
            "'*.example', latest => true, status => 404, to_ts => '2024-01-01T00:00:00Z'",
            {
                "latest": True,
                "to_ts": utc("2024-01-01"),
                "filters": [{"field": "statuscode", "op": "eq", "operand": "404"}],
            },
        ),
    ],
)
def test_history_index_matches_brute_force_lookup(
    spark, awkward_dir, arguments, lookup
):
    result_df = spark.sql(
        f"SELECT {HISTORY_COLUMN_NAMES.replace(' ', ', ')}, response FROM history_index({arguments})"
    )
    rows = history_answer(awkward_dir, {"url_pattern": "*.example", **lookup})
    assert_same_rows(
        result_df,
        [
            (*select_fields(row, HISTORY_COLUMN_NAMES), read_snapshot(awkward_dir, row))
            for row in rows
        ],
    )


@pytest.mark.parametrize(
    ("arguments", "lookup"),
    [
        (
            "crawl_ids => array('', 'CRAWL-2024-31'), max_results => 2000",
            {"crawl_ids": ["", "CRAWL-2024-31"], "max_results": 2000},
        ),
        (
            "from_ts => '2021-01-01T00:00:00Z', max_results => 9",
            {"from_ts": utc("2021-01-01"), "max_results": 9},
        ),
        (f"filters => array{FILTERS}, field_names => array('url')", FILTER_SETTINGS),
    ],
)
def test_crawl_index_matches_brute_force_lookup(spark, awkward_dir, arguments, lookup):
    result_df = spark.sql(
        f"SELECT {CRAWL.replace(' ', ', ')}, response.body, response.error FROM crawl_index('*.example', {arguments})"
    )
    rows = [
        (row, *record(awkward_dir, row))
        for row in crawl_answer(awkward_dir, {"url_pattern": "*.example", **lookup})
    ]
    assert_same_rows(
        result_df,
        [
            (*select_fields(row, CRAWL), parsed.get("body"), error)
            for row, parsed, error in rows
        ],
    )


def test_debug_populates_request_url(spark):
    def query_history(**kwargs):
        return call_table_function(
            spark,
            "history_index",
            "portal.example/*",
            max_results=1,
            status=200,
            **kwargs,
        )

    assert values(
        spark.sql("SELECT request_url FROM crawl_index('*.example', max_results => 1)")
    ) == [None]
    assert query_history(debug=True).columns == [
        *query_history().columns,
        "request_url",
    ]
    assert values(query_history(debug=True).select("request_url")) == [
        "https://history.example/search?url=portal.example%2F*&output=csv"
        "&fl=urlkey,timestamp,original,mimetype,statuscode,digest,length&limit=1&filter=statuscode%3A200"
    ]
    projected_df = query_history(
        debug=True,
        field_names=["url"],
        skip_rows=2,
        filters=[("url", "ne", "'")],
        collapses=["digest"],
    )
    assert values(projected_df.select("request_url"))[0].endswith(
        "&fl=original&limit=1&offset=2&filter=statuscode%3A200&filter=%21original%3A%27&collapse=digest"
    )
    with pytest.raises(PySparkException, match="latest must be of type BOOLEAN"):
        get_physical_plan(query_history(latest=1))


@pytest.mark.parametrize(
    ("function", "content"),
    [("history_index", "body:binary"), ("crawl_index", "file_bytes")],
)
def test_content_is_read_only_if_selected(spark, function, content):
    assert content in get_physical_plan(
        spark.sql(f"SELECT response FROM {function}('portal.example')")
    )
    metadata_plan = get_physical_plan(
        spark.sql(f"SELECT url, statuscode FROM {function}('portal.example')")
    )
    assert content not in metadata_plan and "Python" not in metadata_plan


@pytest.mark.parametrize(
    ("call", "message"),
    [
        ("history_index()", "url_pattern|WRONG_NUM_ARGS"),
        ("history_index('*')", "A URL pattern is required"),
        ("crawl_index(NULL)", "A URL pattern is required"),
        ("history_index(25)", "url_pattern must be of type STRING"),
        ("crawl_index(url_pattern => true)", "url_pattern must be of type STRING"),
        ("history_index('a.test', size => 3)", "UNRECOGNIZED_PARAMETER_NAME"),
        ("crawl_index('a.test', collapse => 'digest')", "UNRECOGNIZED_PARAMETER_NAME"),
        ("crawl_index('a.test', max_results => 'many')", "many"),
        ("crawl_index('a.test', timeout => 'soon')", "soon"),
        ("crawl_index('a.test', max_results => -1)", "cannot be negative"),
        ("history_index('a.test', collapse => 'month')", "collapse must be"),
        (
            "history_index('a.test', collapses => array('digest', NULL))",
            "collapse must be",
        ),
        (
            "history_index('a.test', collapses => array(4))",
            "collapses must hold values of type STRING",
        ),
        (
            "crawl_index('a.test', crawl_ids => array(1))",
            "crawl_ids must hold values of type STRING",
        ),
        (
            "crawl_index('a.test', field_names => array(true))",
            "field_names must hold values of type STRING",
        ),
        (
            "history_index('a.test', filters => array(('statuscode', 'eq', 404.0)))",
            "filters must hold values of type",
        ),
        ("history_index('a.test', skip_rows => -1)", "skip_rows cannot be negative"),
        (
            "crawl_index('a.test', max_results => true)",
            "max_results must be of type BIGINT",
        ),
        (
            "crawl_index('a.test', max_results => 2.7)",
            "max_results must be of type BIGINT",
        ),
        ("crawl_index('a.test', debug => 7)", "debug must be of type BOOLEAN"),
        ("crawl_index('a.test', to_ts => 'later')", "to_ts must be of type TIMESTAMP"),
        (
            "crawl_index('a.test', field_names => array('year'))",
            "field_names must be among",
        ),
        (
            "crawl_index('a.test', filters => array(('url', 'regex', '(a')))",
            "A filter must be",
        ),
        (
            "crawl_index('a.test', filters => array(('size', 'eq', '1')))",
            "A filter must be",
        ),
    ],
)
def test_rejects_invalid_arguments_during_planning(spark, call, message):
    with pytest.raises(PySparkException, match=message):
        get_physical_plan(spark.sql(f"SELECT url FROM {call}"))


@pytest.mark.parametrize(
    "call",
    ["history_index('*.example', collapse => 'digest',", "crawl_index('*.example',"],
)
def test_plan_avoids_single_partition_and_scans_index_at_most_twice(spark, call):
    for columns, expected_scans in (("url", 1), ("response", 3)):
        plan = get_physical_plan(
            spark.sql(f"SELECT {columns} FROM {call} max_results => 1000000)")
        )
        assert (
            plan.count("FileScan") == expected_scans and "SinglePartition" not in plan
        )


@pytest.mark.parametrize(
    ("call", "shuffles"),
    [
        ("history_index('*.example')", 3),
        ("crawl_index('*.example')", 3),
        ("history_index('*.example', collapse => 'digest')", 7),
        (f"history_index('*.example', collapses => array{COLLAPSES})", 7),
    ],
)
def test_unused_options_add_no_shuffles_or_windows(spark, call, shuffles):
    plan = get_physical_plan(spark.sql(f"SELECT url FROM {call}"))
    assert (
        plan.count("Exchange") <= shuffles
        and plan.count("Window [") == 1
        and "100, Partial" in plan
    )


def test_runs_are_collapsed_across_chunks_and_partitions(spark):
    session, rng = spark.newSession(), Random(0)
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    varying_fields = (
        (f"{n:05}", rng.choice("aab"), n // 9_000 % 2, rng.choice("xy"))
        for n in range(40_000)
    )
    rows = [("test,a)/", None, *row) for row in varying_fields]
    register_history_function(session, create_df(session, rows, "history_captures"))
    for column_indices, column_names in (
        ((5, 3), ["digest", "mimetype"]),
        ((3, 5, 4), ["mimetype", "digest", "statuscode"]),
    ):
        collapsed_rows = reduce(
            lambda acc, index: [
                next(run) for _, run in groupby(acc, itemgetter(index))
            ],
            column_indices,
            rows,
        )
        result_df = call_table_function(
            session,
            "history_index",
            "a.test",
            collapses=column_names,
            max_results=10**6,
        )
        assert_same_rows(result_df.select("url"), [row[2:3] for row in collapsed_rows])


@pytest.mark.parametrize("harmless", [FILTERS[:1], FILTERS])
def test_backtracking_prone_regexes_combine_with_safe_filters(
    spark, awkward_dir, harmless
):
    filters = (
        *harmless,
        ("urlkey", "regex", "(?:[a-z]+,)+portal[),].*"),
        ("mimetype", "not_regex", "(?:u|n|k)+"),
    )
    filter_specs = [dict(zip(("field", "op", "operand"), entry)) for entry in filters]
    rows = list(
        history_answer(
            awkward_dir, {"url_pattern": "*.example", "filters": filter_specs}
        )
    )
    result_df = call_table_function(
        spark, "history_index", "*.example", filters=filters
    )
    assert rows
    assert_same_rows(
        result_df.select(HISTORY_COLUMN_NAMES.split()),
        [select_fields(row, HISTORY_COLUMN_NAMES) for row in rows],
    )


def test_safe_regexes_are_evaluated_in_jvm(spark):
    result_df = call_table_function(
        spark, "crawl_index", "*.example", filters=FILTERS[:4]
    )
    assert "Python" not in get_physical_plan(result_df.select("url"))


def test_catastrophic_backtracking_fails_query_instead_of_hanging(spark):
    session = spark.newSession()
    rows = [("test,a)/", None, "a" * 5_000 + "!b"), ("test,b)/", None, "ab")]
    register_history_function(session, create_df(session, rows, "history_captures"))
    unsafe_filters = [("url", "regex", "(a|aa|.a)+b")]
    assert values(
        call_table_function(
            session, "history_index", "b.test", filters=unsafe_filters
        ).select("url")
    ) == ["ab"]
    with pytest.raises(PySparkException, match="Unsafe filters"):
        call_table_function(
            session, "history_index", "a.test", filters=unsafe_filters
        ).select("url").collect()


def test_crawl_index_reads_warc_records_from_directory(spark, awkward_dir, tmp_path):
    for row in table(awkward_dir, "warc_files"):
        (tmp_path / row["filename"]).parent.mkdir(exist_ok=True)
        (tmp_path / row["filename"]).write_bytes(row["file_bytes"])
    session = spark.newSession()
    tables = (
        load(session, awkward_dir, name)
        for name in ("history_captures", "replay_bodies", "crawl_captures")
    )
    register_table_functions(
        session,
        *tables,
        str(tmp_path),
        read_catalog_from_data_dir(session, awkward_dir),
    )
    result_df = session.sql(
        "SELECT response.body, response.error FROM crawl_index('*.example', max_results => 5000)"
    )
    rows = crawl_answer(awkward_dir, {"url_pattern": "*.example", "max_results": 5000})
    expected = (record(awkward_dir, row) for row in rows)
    assert_same_rows(
        result_df, [(parsed.get("body"), error) for parsed, error in expected]
    )


def test_limited_query_extracts_byte_ranges_map_side(spark):
    plan = get_physical_plan(spark.sql("SELECT response FROM crawl_index('*.example')"))
    assert "partial_first(bytes" in plan and "first(file_bytes" not in plan


def test_unlimited_query_does_not_broadcast_byte_ranges(spark, awkward_dir):
    result_df = spark.sql(
        "SELECT response.body, response.error FROM crawl_index('*.example', max_results => NULL)"
    )
    assert "first(bytes" not in get_physical_plan(result_df)
    rows = crawl_answer(awkward_dir, {"url_pattern": "*.example", "max_results": 10**9})
    expected = (record(awkward_dir, row) for row in rows)
    assert_same_rows(
        result_df, [(parsed.get("body"), error) for parsed, error in expected]
    )
