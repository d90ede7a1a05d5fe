"""Group rare spelling variants under much more frequent words at edit distance 1."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    translate,
    when,
    zeroifnull,
)

from capturelake.llm.corpus import null_to_empty
from capturelake.llm.variable_grams import GramSettings, find_near_pairs
from capturelake.operators.graphs import resolve_chains
from capturelake.session import materialize

LATIN_LETTERS = r"A-Za-zÀ-ÿ"


def extract_word_occurrences(
    documents: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of at least ``min_length`` letters, lowercasing only A-Z.

    Null and empty texts produce no rows. Duplicate input rows are not deduplicated.
    """
    runs = regexp_extract_all(
        null_to_empty("text"), lit(f"[{letters}]{{{max(min_length, 1)},}}"), 0
    )
    is_ascii = octet_length("run") == length("run")
    word = when(is_ascii, lower("run")).otherwise(
        translate("run", ascii_uppercase, ascii_lowercase)
    )
    return documents.select("doc_id", explode(runs).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    dominance: int = 5,
    settings: GramSettings = GramSettings(),
) -> DataFrame:
    """Return a row per distinct ``word`` with at least ``min_length`` code points and ``min_count`` occurrences ``n``.

    Two such words are neighbours if they differ by one code point insertion, deletion or substitution; ``n_near``
    counts a word's neighbours. Its canonical ``form`` is the most frequent neighbour, with ties going to the first in
    code-point order, provided it occurs at least ``dominance`` times as often; otherwise ``form`` and ``form_n`` are
    null. ``root`` is the word reached by following ``form`` transitively. Null words and other columns are ignored, and
    empty input produces empty output.
    """
    if dominance <= 1:
        raise ValueError(
            f"A form must be more frequent than its variant, or forms could run in a circle: {dominance}"
        )
    counts_df = occurrences.groupBy(make_valid_utf8("word").alias("word")).agg(
        count("*").alias("n")
    )
    # A single predicate on both columns prevents pushdown below the aggregation, which would compute every word twice.
    words_df = materialize(
        counts_df.filter(when(col("n") >= min_count, length("word")) >= min_length)
    )

    edges_df = find_near_pairs(words_df, settings).selectExpr(
        "stack(2, word, other, other, word) AS (word, near)"
    )
    neighbour_stats_df = (
        edges_df.join(words_df.selectExpr("word AS near", "n"), "near")
        .groupBy("word")
        .agg(
            count("*").alias("n_near"),
            expr("min(struct(-n AS rarity, near, n)) AS best"),
        )
    )
    form = when(col("best.n") >= dominance * col("n"), col("best"))
    forms_df = words_df.join(neighbour_stats_df, "word", "left").select(
        "word",
        form["near"].alias("form"),
        "n",
        zeroifnull("n_near").alias("n_near"),
        form["n"].alias("form_n"),
    )
    return _with_roots(materialize(forms_df))


def _with_roots(words: DataFrame) -> DataFrame:
    roots_df = resolve_chains(
        words.filter("form IS NOT NULL").selectExpr("word AS node", "form AS target")
    )
    joined_df = words.join(roots_df.withColumnRenamed("node", "word"), "word", "left")
    return joined_df.selectExpr(
        "word", "form", "coalesce(target, word) AS root", "n", "n_near", "form_n"
    )
