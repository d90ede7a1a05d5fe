"""Tests for point-in-time word search and wildcard search with trigram-based file skipping."""

from capturelake.plans import searches
from capturelake.sinks.tables import Table
from tests.support.rows import assert_same_rows, corrupt_files, utc, write_parquet


def test_word_search_returns_pages_containing_all_words_as_of_timestamp(
    spark, tmp_path
):
    pages = {
        (
            "a",
            2020,
        ): "<title>Caf&eacute;</title><!-- no --><script>never</script>open<b>now</b>".encode(),
        ("a", 2021): b"\0 binary caf\xe9 open",
        ("a", 2022): b"CAF\xc9 open",
        ("a", 2023): b"<p>",
        ("a", 2024): "café, open!".encode(),
        ("b", 2020): b"open",
    }
    bodies = [(url, utc(f"{year}-01-01"), body) for (url, year), body in pages.items()]
    captures = [
        (url, captured_at, url, "text/html", 200) for url, captured_at, _ in bodies
    ]
    index_path = write_parquet(tmp_path / "index", captures, "history_captures")
    bodies_path = write_parquet(tmp_path / "bodies", bodies, "replay_bodies")
    words_df = searches.index_page_words(spark, index_path, bodies_path, str(tmp_path))
    expected_runs = [
        ("café", 2),
        ("café", 1),
        ("open", 2),
        ("open", 1),
        ("open", 1),
        ("now", 1),
    ]
    assert_same_rows(words_df.select("word", "snapshots"), expected_runs)
    assert_same_rows(
        Table(spark, f"{tmp_path}/binary", "captured_at timestamp").read(),
        [(utc("2021-01-01"),)],
    )

    expected_by_date = {
        "2022-12-31": [("a", utc("2020-01-01"), utc("2023-01-01"))],
        "2023-01-01": [],
    }
    for as_of, expected in (
        expected_by_date | {"2030-01-01": [("a", utc("2024-01-01"), None)]}
    ).items():
        hits_df = searches.search_page_words(
            spark, f"{tmp_path}/words", "Open café", as_of, str(tmp_path)
        )
        assert_same_rows(hits_df, expected)


def test_wildcard_search_skips_files_that_cannot_match(spark, tmp_path):
    index_dir = tmp_path / "the index é"
    urls_by_file = {
        "a": ["x/docs/é.html", "y"],
        "b": ["x/blog/1.html"],
        "c": ["x/docs/", "z.html"],
        "d": ["", None],
    }
    for name, urls in urls_by_file.items():
        write_parquet(
            index_dir / f"{name}.parquet",
            [{"url": url} for url in urls],
            "history_captures",
        )
    searches.summarize_index(spark, str(index_dir), str(tmp_path))
    write_parquet(
        index_dir / "later.parquet", [{"url": "/docs/new.htmx"}], "history_captures"
    )

    def search_urls(pattern: str):
        return searches.search_index(
            spark, str(index_dir), f"{tmp_path}/trigrams", pattern, str(tmp_path)
        ).select("url")

    assert_same_rows(search_urls("_"), [("y",)])
    corrupt_files(index_dir.glob("[bd].parquet"))
    assert_same_rows(
        search_urls("%/docs/%.htm_"), [("x/docs/é.html",), ("/docs/new.htmx",)]
    )
    write_parquet(
        index_dir / "b.parquet", [{"url": "s/é.htm rewritten"}], "history_captures"
    )
    assert_same_rows(
        search_urls("%s/é.%"), [("x/docs/é.html",), ("s/é.htm rewritten",)]
    )
