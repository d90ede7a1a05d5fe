"""Predefined queries, one per operator, over the full ``documents`` or ``pages`` table of a data directory.

Where a query's result or its exact columns can be expressed in plain SQL, ``sql/`` has the DuckDB equivalent.
"""

from collections.abc import Iterable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from capturelake.llm import recipe, secret_scan
from capturelake.llm.corpus import in_fold, null_to_empty
from capturelake.llm.exact_dedup import find_exact_duplicates
from capturelake.llm.language_id import train_language_identifier
from capturelake.llm.language_model import score_documents
from capturelake.llm.main_text import extract_main_text
from capturelake.llm.mixing import allocate_mix
from capturelake.llm.near_dedup import find_near_duplicates
from capturelake.llm.personal_data import find_personal_data
from capturelake.llm.quality import evaluate_quality
from capturelake.llm.substring_dedup import remove_repeated_passages
from capturelake.llm.vocabularies import read_token_bytes, resolve_tokenizer_path
from capturelake.sources.datasets import (
    load,
    get_table_location,
    repartition_small_input,
)


def equivalent_sql(name: str) -> str:
    """Read the SQL statement in ``sql/<name>.sql``."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table of a data directory, with all its columns."""
    return spark.read.parquet(get_table_location(data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it is kept, too short, too repetitive or an outlier in its group."""
    quality_df = evaluate_quality(_spread_documents(spark, data_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, including repeats."""
    allocated_df = allocate_mix(read_documents(spark, data_dir), recipe.source_mix())
    return allocated_df.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece in the packed 2,048-token training sequences."""
    return recipe.build_packing_manifest(_spread_documents(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained with a quarter of the documents held out."""
    held_out = in_fold(4, 2)
    pieces = read_token_bytes(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    identifier = train_language_identifier(
        read_documents(spark, data_dir).filter(~held_out), pieces
    )
    predictions_df = _spread_documents(spark, data_dir).select(
        "doc_id", held_out.alias("held_out"), identifier.identify("text").alias("guess")
    )
    return predictions_df.selectExpr(
        "doc_id", "held_out", "guess.language AS lang_pred", "guess.score"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credentials in each document. Negative training samples are built from English and corpus words."""
    pieces = read_token_bytes(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    english_words = [
        piece.strip().decode()
        for piece in pieces
        if piece[:1] == b" " and piece[1:].isalpha()
    ]
    words = [
        *english_words,
        *secret_scan.find_common_words(read_documents(spark, data_dir)),
    ]
    model = secret_scan.train_randomness_model(
        secret_scan.generate_labelled_samples(spark, words)
    )
    return _build_span_report(
        _spread_documents(spark, data_dir),
        secret_scan.find_secrets("text", model),
        secret_scan.SECRET_PATTERNS,
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect personal data (PII) in each document."""
    texts_df = read_documents(spark, data_dir).select(
        "doc_id", null_to_empty("text").alias("text")
    )
    return _build_span_report(
        texts_df, find_personal_data("text"), ["email", "ip", "card", "phone"]
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return the last document with identical text and the size of that duplicate group."""
    return find_exact_duplicates(read_documents(spark, data_dir), keep=recipe.KEPT_COPY)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing menus, ads and other boilerplate."""
    texts_df = repartition_small_input(
        load(spark, data_dir, "pages"), "page_id"
    ).select("page_id", "url", extract_main_text("html").alias("text"))
    return texts_df.withColumn("n_chars", length("text").cast("bigint"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the first document in its near-duplicate cluster."""
    clusters_df = find_near_duplicates(
        _spread_documents(spark, data_dir),
        recipe.SHINGLE_WORDS,
        recipe.MAX_BIT_DISTANCE,
    )
    return clusters_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with a seventh of them held out."""
    scored_df = score_documents(
        _spread_documents(spark, data_dir), training=~in_fold(7, 2)
    )
    count_cols = ["n_tokens", "n_known", "train_tokens"]
    score_exprs = [
        "unigram_score AS base_score",
        "score",
        "score / n_tokens AS score_per_token",
    ]
    return scored_df.selectExpr(
        "doc_id", "NOT trained_on AS held_out", *count_cols, *score_exprs
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return each document's removed word count and a hash of the rest."""
    cleaned_df = remove_repeated_passages(_spread_documents(spark, data_dir), window=35)
    normalized_text = trim(regexp_replace("text", r"[\t-\r]\s*| \s+", " "))
    return cleaned_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _spread_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_documents(spark, data_dir), "doc_id")


def _build_span_report(
    documents: DataFrame, spans: Column, base_kinds: Iterable[str]
) -> DataFrame:
    """Return, per document, the span count of each base kind, a hash of those spans, and all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(array: Column) -> Column:
        return array_join(
            transform(
                array, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return documents.select("doc_id", spans.alias("found")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )
