"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    regexp_count,
    struct,
    to_json,
    xxhash64,
)

from capturelake.operators.relational import splittable_join
from capturelake.session import materialize


def null_to_empty(text: Column | str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("string"), lit("")
    )


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words."""
    return regexp_count(null_to_empty(text), lit(r"\S+")).cast("bigint")


def group_key(*columns: str) -> Column:
    """Build a readable, non-null join key from nullable columns, such as ``["en",null]``."""
    return to_json(array(*(col(name).cast("string") for name in columns)))


def wrap_in_struct(documents: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid collisions with helper columns; ``row.*`` restores them."""
    return documents.select(struct("*").alias("row"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids never match."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def bounded_sample(
    documents: DataFrame, size: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Deterministically sample the ``text`` of at most ``size`` documents per ``group_cols`` group.

    Selects the documents with the lowest hashes. A prefilter limits the shuffle to about twice the sample size.
    """
    if size < 1:
        raise ValueError(f"A sample holds at least one document: {size}")
    df = documents.select(
        *group_cols, "text", (xxhash64("doc_id", "text") / 2.0**64 + 0.5).alias("draw")
    )
    oversample_size = 2 * size + 50
    if not group_cols:
        return (
            df.filter(col("draw") * df.count() <= oversample_size)
            .orderBy("draw")
            .limit(size)
            .select("text")
        )

    df = df.withColumn("stratum", group_key(*group_cols))
    with_counts_df = splittable_join(
        df, materialize(df.groupBy("stratum").count()), ["stratum"]
    )
    candidates_df = with_counts_df.filter(col("draw") * col("count") <= oversample_size)
    row_number = F.row_number().over(Window.partitionBy("stratum").orderBy("draw"))
    return (
        candidates_df.withColumn("place", row_number)
        .filter(col("place") <= size)
        .select(*group_cols, "text")
    )
