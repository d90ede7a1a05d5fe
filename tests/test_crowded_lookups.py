"""Tests for many distinct lookups on one scope, a few lookups on a very large scope, and catastrophic backtracking."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import length, struct

from capturelake.functions.guarded_patterns import (
    make_timeout_matcher,
    is_risky_filter,
    respelled,
)
from capturelake.operators import frontier
from capturelake.operators.lookups import answer_crawl_lookups, answer_history_lookups
from capturelake.operators.slices import Slices
from capturelake.plans.lookups import look_up_history
from capturelake.sinks.tables import Table
from capturelake.sources.catalog import read_catalog_from_data_dir
from capturelake.sources.datasets import load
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
    collect_tuples,
    utc,
    values,
    write_parquet,
)

BACKTRACKING_REGEX = r"(a|aa)+\1[cd]"


def make_filter(field: str, op: str, operand: object) -> dict:
    return {"field": field, "op": op, "operand": str(operand)}


def generate_random_lookups(captures: list[dict], count: int) -> list[dict]:
    """Generate lookups with random options. Most target two nested scopes; a few use a separate scope."""
    rng, lookups = Random(3), []
    for lookup_id in range(count):
        capture = rng.choice(captures)
        filters = [
            make_filter(field, "eq", capture.get(field))
            for field in ("url", "urlkey", "mimetype", "statuscode")
        ]
        filters += [
            make_filter("statuscode", "eq", 200),
            make_filter("url", "ne", capture["url"]),
        ]
        filters += [
            make_filter("urlkey", "not_regex", ".*portal.*"),
            make_filter("url", "regex", "(?:[^/]*/)+about"),
        ]
        lookups.append(
            {
                "lookup_id": lookup_id,
                "url_pattern": (
                    "forge.example/*"
                    if lookup_id < 5
                    else rng.choice(["*.example", "*.portal.example"])
                ),
                "filters": rng.sample(filters, rng.choice([0, 1, 1, 2])),
                "from_ts": rng.choice([None, None, capture["captured_at"]]),
                "max_results": rng.choice([1, 2, 10, 2**63 - 1]),
                "skip_rows": rng.choice([None, 0, 4]),
                "latest": rng.choice([None, False, True]),
                "collapses": rng.choice(
                    [None, [], ["urlkey"], ["timestamp:4", "digest"]]
                ),
                "crawl_ids": rng.choice(
                    [None, [capture.get("crawl_id"), "CRAWL-2024-31"]]
                ),
            }
        )
    return lookups


def force_cutoff_pruning(
    monkeypatch: pytest.MonkeyPatch, ranked_whole: int, one_in: int
) -> None:
    """Patch thresholds so a small index triggers cutoff pruning and no scope exceeds the lookup count threshold."""
    for name, value in {
        "_RANKED_WHOLE": ranked_whole,
        "_SAMPLED_ONE_IN": one_in,
        "_QUESTIONS_PAIRED": 1000,
    }.items():
        monkeypatch.setattr(f"capturelake.operators.lookups.{name}", value)


@pytest.mark.parametrize("way", ["lists", "horizons"])
def test_history_lookups_on_shared_scopes_match_brute_force(
    spark, awkward_dir, cluster_like, monkeypatch, way
):
    if way == "horizons":
        force_cutoff_pruning(
            monkeypatch, len(table(awkward_dir, "history_captures")) // 3, one_in=2
        )
    lookups = generate_random_lookups(table(awkward_dir, "history_captures"), 150)
    captures_df = load(spark, awkward_dir, "history_captures")
    result_df = answer_history_lookups(
        create_df(spark, lookups, "history_lookups"), captures_df
    )
    expected = (
        (lookup["lookup_id"], row)
        for lookup in lookups
        for row in history_answer(awkward_dir, lookup)
    )
    assert_same_rows(
        result_df,
        [
            (lookup_id, *select_fields(row, f"row_no {HISTORY_COLUMN_NAMES}"))
            for lookup_id, row in expected
        ],
    )


@pytest.mark.parametrize("way", ["lists", "horizons"])
def test_crawl_lookups_on_shared_scopes_match_brute_force(
    spark, awkward_dir, monkeypatch, way
):
    if way == "horizons":
        force_cutoff_pruning(
            monkeypatch, len(table(awkward_dir, "crawl_captures")) // 3, one_in=3
        )
    lookups = generate_random_lookups(table(awkward_dir, "crawl_captures"), 60)
    captures_df = load(spark, awkward_dir, "crawl_captures")
    result_df = answer_crawl_lookups(
        create_df(spark, lookups, "crawl_lookups"),
        captures_df,
        read_catalog_from_data_dir(spark, awkward_dir),
    )
    expected = [
        (lookup["lookup_id"], row)
        for lookup in lookups
        for row in crawl_answer(awkward_dir, lookup)
    ]
    assert expected
    assert_same_rows(
        result_df,
        [
            (lookup_id, *select_fields(row, f"row_no {CRAWL}"))
            for lookup_id, row in expected
        ],
    )


def test_lookups_join_only_enough_captures_to_reach_their_limits(spark, monkeypatch):
    join_counts = []
    original_join = frontier._within_reach

    def join_spy(*args):
        join_counts.append(original_join(*args).count())
        return original_join(*args)

    monkeypatch.setattr(frontier, "_within_reach", join_spy)
    timestamps = [utc("2024-01-01") + timedelta(seconds=n) for n in range(20_000)]
    rows = [
        ("test,a)/", ts, f"u{n}", f"t{n % 50}", 200, None, n)
        for n, ts in enumerate(timestamps)
    ]
    cases = {
        **{
            n: (make_filter("url", "ne", f"u{n}"), [m for m in range(4) if m != n][:3])
            for n in range(200)
        },
        **{n: (make_filter("url", "eq", f"u{n}"), [n]) for n in range(19_800, 20_000)},
        -1: (make_filter("mimetype", "regex", "t49"), [49, 99, 149]),
    }
    lookups = [
        (n, "a.test", None, [predicate], None, None, 3)
        for n, (predicate, _) in cases.items()
    ]
    result_df = answer_history_lookups(
        create_df(spark, lookups, "history_lookups"),
        create_df(spark, rows, "history_captures"),
    )
    assert_same_rows(
        result_df.select("lookup_id", "length"),
        [(n, m) for n, (_, expected) in cases.items() for m in expected],
    )
    assert len(join_counts) == 2 and sum(join_counts) < 1.1 * len(rows)


def test_few_lookups_on_large_scope_prune_captures_before_shuffle(spark, monkeypatch):
    shuffle_counts = []
    original_distribute = Slices.distribute

    def distribute_spy(slices, df):
        shuffle_counts.append(df.count())
        return original_distribute(slices, df)

    monkeypatch.setattr(Slices, "distribute", distribute_spy)
    force_cutoff_pruning(monkeypatch, ranked_whole=2000, one_in=32)
    timestamps = [utc("2024-01-01") + timedelta(seconds=n) for n in range(30_000)]
    url_keys = [f"test,a)/{n % 1000 if n % 3 else ''}" for n in range(len(timestamps))]
    rows = [
        (url_keys[n], ts, "u", f"t{n % 2}", 200, None, n)
        for n, ts in enumerate(timestamps)
    ]
    cases = [
        ({}, [0, 3, 6]),
        ({"latest": True, "skip_rows": 1}, [29_998, 29_997, 29_996]),
        ({"filters": [make_filter("mimetype", "regex", ".1")]}, [3, 9, 15]),
        ({"collapses": ["timestamp:12"]}, [0, 60, 120]),
    ]
    lookups = [
        {"lookup_id": n, "url_pattern": "*.test", "max_results": 3, **options}
        for n, (options, _) in enumerate(cases)
    ]
    result_df = answer_history_lookups(
        create_df(spark, lookups, "history_lookups"),
        create_df(spark, rows, "history_captures"),
    )
    assert_same_rows(
        result_df.select("lookup_id", "length"),
        [(n, m) for n, case in enumerate(cases) for m in case[1]],
    )
    assert len(shuffle_counts) == 2 and sum(shuffle_counts) < len(rows) / 5


@pytest.mark.parametrize(
    ("patterns", "risky"),
    [
        (
            [
                "text/.*",
                "https?://[^/]*/.*/.*",
                "(200|301)",
                r".*\.(html?|php)(\?.*)?",
                r"\Qa.b",
            ],
            False,
        ),
        (
            [
                BACKTRACKING_REGEX,
                "(a|aa)+",
                ".*a.*a.*a.*a.*b",
                "a?" * 30,
                "(?x)(a+) +",
                r"(a+)\Q\E+",
            ],
            True,
        ),
    ],
)
def test_only_backtracking_prone_patterns_are_flagged_as_risky(spark, patterns, risky):
    filters_df = create_df(
        spark, [("regex", pattern) for pattern in patterns], "op string, operand string"
    )
    assert set(
        values(filters_df.select(struct("*").alias("f")).select(is_risky_filter("f")))
    ) == {risky}


def test_timeout_matcher_follows_java_regex_semantics(spark):
    tokens = r". a B é \d \w \s \S [^a] [a-c\d] (a|b) (?:.) (?=a) (?<!a) (?i:b) \. \Q.\E $ ^ \z \Z \r \x61".split()
    rng = Random(5)
    quantified = [
        token + quantifier
        for token in tokens
        for quantifier in ("", "*", "+?", "{1,2}")
        if token[0] not in "$^"
    ]
    patterns = {
        "".join(rng.choices(tokens + quantified, k=rng.randint(1, 3)))
        for _ in range(400)
    } | {"(?i)bÉ"}
    texts = {
        "".join(rng.choices("aabB1.é \r\n\v\x85", k=size % 4)) for size in range(150)
    } | {"Bé", "BÉ"}
    cases_df = create_df(
        spark,
        [(pattern, text) for pattern in patterns for text in texts],
        "pattern string, text string",
    )
    java_results = collect_tuples(
        cases_df.selectExpr("*", r"text RLIKE r'\A(?:' || pattern || r')\z'")
    )
    matches = make_timeout_matcher(5)
    assert [case for case in java_results if matches(*case[:2]) != case[2]] == []
    assert not any(
        map(
            respelled,
            [r"\p{Alpha}", "[a&&b]", "[a[b]]", "(?s).", "a(?i)b", r"\b", r"\011"],
        )
    )


def test_unsafe_regex_is_rejected_without_failing_other_lookups(
    spark, tmp_path, monkeypatch
):
    rows = [{"urlkey": "test,a)/", "url": url} for url in ("a" * 200, "ab" * 5_000)]
    patterns = [
        ("a.test", BACKTRACKING_REGEX),
        ("a.test", "(a|b)*b"),
        ("a.test", "a*"),
        ("b.test", BACKTRACKING_REGEX),
        ("*", "a"),
    ]
    lookups = [
        (n, scope, None, [make_filter("url", "regex", pattern)])
        for n, (scope, pattern) in enumerate(patterns)
    ]
    lookups_path = write_parquet(tmp_path / "lookups", lookups, "history_lookups")
    input_paths = lookups_path, write_parquet(
        tmp_path / "index", rows, "history_captures"
    )
    result_df = look_up_history(spark, *input_paths, f"{tmp_path}/out")
    assert_same_rows(
        result_df.select("lookup_id", length("url")), [(1, 10_000), (2, 200)]
    )
    rejected_df = Table(
        spark, f"{tmp_path}/out/refused", "lookup_id bigint, problem string"
    ).read()
    assert_same_rows(rejected_df, [(0, "unsafe_filter"), (4, "no_url")])

    monkeypatch.setattr("capturelake.operators.lookups.SECONDS_PER_TEXT", 0.01)
    with pytest.raises(PySparkException, match="Unsafe filters"):
        answer_history_lookups(*map(spark.read.parquet, input_paths)).collect()
