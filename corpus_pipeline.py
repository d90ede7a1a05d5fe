"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All stages except the last return input
rows with every column unchanged, regardless of column name. Empty input produces empty output. Very long texts are
loaded in full, one at a time per task, and need tens of bytes of memory per byte of text.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from capturelake.llm import recipe
from capturelake.llm.exact_dedup import drop_exact_duplicates
from capturelake.llm.mixing import mix_sources
from capturelake.llm.near_dedup import drop_near_duplicates
from capturelake.llm.quality import drop_low_quality
from capturelake.llm.queries import read_documents
from capturelake.session import IterationCheckpointer, build_session
from capturelake.sinks.tables import overwrite_table
from capturelake.sources.datasets import repartition_small_input


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers per language and source. Duplicates pass or fail together."""
    return drop_low_quality(repartition_small_input(docs, "doc_id"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs, keep=recipe.KEPT_COPY)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest id. Texts without words are one group."""
    return drop_near_duplicates(
        repartition_small_input(docs, "doc_id"),
        recipe.SHINGLE_WORDS,
        recipe.MAX_BIT_DISTANCE,
    )


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice so that every source, including null, approximates its target share of words."""
    return mix_sources(docs, recipe.source_mix())


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document pieces into sequences, with repeats in separate sequences. Null text yields only the end token."""
    return recipe.build_packing_manifest(
        repartition_small_input(docs, "doc_id"), copies=recipe.MAX_PASSES
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("best_fit_packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to the shared directory."""
    docs = read_documents(spark, sf_dir)
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write the packing manifest to the ``manifest`` table."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "--data-dir", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    overwrite_table(
        run(SparkSession.getActiveSession() or build_session(), args.data_dir),
        f"{args.output}/manifest",
    )


if __name__ == "__main__":
    main()
