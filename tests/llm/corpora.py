"""Small test corpora. All text, including every address and credential, is synthetic."""

import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path
from random import Random
from zlib import crc32

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from tests.support.rows import create_df, collect_tuples, values, write_parquet

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"
# Names that collide with the operators' internal and output columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "stats",
    "scope",
    "estimate",
    "kept",
    "distance",
    "key",
    "draw",
    "size",
    "count",
    "target",
    "copies",
    "col",
    "head",
    "digest",
    "content",
    "position",
    "run",
    "group",
    "identity",
    "fingerprint",
    "first",
    "length",
    "piece",
    "offset",
    "rank",
    "block",
    "score",
    "found",
    "marks",
    "matches",
    "span",
    "held_out",
    "a.b c",
)

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing tion".split(),
    "de": "sch ein ung keit ch ver ü ö ge be tz pf".split(),
    "fi": "kk aa ää ssa lla uu yt ki nen ii".split(),
}


def generate_prose(seed: object, num_words: int = 120, lang: str = "en") -> str:
    """Generate lines of synthetic words. The output is deterministic for the given arguments."""
    rng = Random(str(seed))
    words = [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return ".\n".join(
        " ".join(words[start : start + 12]).capitalize()
        for start in range(0, num_words, 12)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_lowercase_words(text: str | None) -> list[bytes]:
    return [word.encode().lower() for word in words_of(text)]


def is_held_out(doc_id: int | None, num_folds: int) -> bool:
    return doc_id is not None and crc32(str(doc_id).encode()) % num_folds == 2


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


def evaluate_on_texts(
    spark: SparkSession, column: Column, texts: Iterable[str | None]
) -> list:
    """Evaluate an expression over the ``text`` column and return one value per input text."""
    return values(create_df(spark, zip(texts), "text string").select(column))


@cache
def stored(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(statement: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register(
            "documents",
            pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"]),
        )
        return collect_tuples(connection.sql(statement).to_arrow_table())


def make_edge_case_documents() -> list[tuple]:
    """Build rows with nulls in every column, blank and very long texts, unusual whitespace, and duplicate texts and rows."""
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "one",
        "Two WORDS",
        "two words",
        "12 34 !?",
        "no\xa0break space \x1c\x85 <|endoftext|> \U0001f600 É\0",
        "line\r\nline\nline\n\n \nline\r\n \n",
        "x" * 100_000,
        generate_prose("long", 70_000),
        "echo " * 5_000,
        f"{generate_prose(1, 40)} \U0001f600 ann@mail.test 4111 1111 1111 1111 token = 'abcdef0123456789abcdef0123'",
        *[generate_prose("copied")] * 12,
        *(generate_prose("nearly", 900) + f" {i}" for i in range(4)),
    ]
    rows = [
        (i, text, "en", f"source {i % 3}", len(text or ""))
        for i, text in enumerate(texts)
    ]
    rows += [
        (100 + i, generate_prose(i, lang="de"), "de", "Ümlaut", None) for i in range(12)
    ]
    rows += [
        (-5, generate_prose("unlabelled"), None, None, None),
        (2**63 - 1, "", "", "without words", 0),
        (None, generate_prose("nameless"), "en", "", 1),
        (None, generate_prose("copied"), "en", None, 1),
        (None, None, None, None, None),
    ]
    return rows + [rows[-6]] * 2 + [rows[0]]


def write_corpus(output_dir: Path, rows: list[tuple]) -> str:
    """Write the rows as multi-file documents and pages tables with conflicting column names. Return the directory."""
    extra_fields = "".join(f", `{name}` string" for name in CONFLICTING_COLUMN_NAMES)
    pages = [(doc_id, source, text) for doc_id, text, _, source, _ in rows]
    for name, table, schema in (
        ("documents", rows, DOCUMENTS_SCHEMA),
        ("pages", pages, PAGES_SCHEMA),
    ):
        for part in range(3):
            part_rows = [(*row, *CONFLICTING_COLUMN_NAMES) for row in table[part::3]]
            write_parquet(
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
                part_rows,
                schema + extra_fields,
            )
    return str(output_dir)
