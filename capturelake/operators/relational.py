"""Aggregations and joins that stay balanced under key skew.

An *order* is a sequence of column names or SQL expressions, each sorted ascending with nulls last, as in an index.
"""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    min_by,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    substring,
    to_json,
    unhex,
    unix_micros,
    xxhash64,
)

from capturelake.functions.expression import sql_expression
from capturelake.session import materialize, get_shuffle_partitions

_KEY_HASH = "_key_hash"
_SAMPLES_PER_PARTITION = 100
_MAX_SAMPLE_ROWS = 200_000
# Log2 of the maximum number of 64-bit words in a Bloom filter, which takes 64 MB including the word indexes.
_FILTER_WORD_BITS = 22
# For a filter sized by key count: log2 of the minimum number of words, and the number of keys per word.
_LEAST_WORD_BITS, _KEYS_PER_WORD = 12, 7


def ascending(*order: str) -> list[Column]:
    """Convert an order to ascending, nulls-last columns for ``orderBy``."""
    return [F.expr(expr).asc_nulls_last() for expr in order]


def newest(time_col: str = "captured_at") -> str:
    """Return a sort expression that puts the latest timestamp first."""
    return f"-unix_micros({time_col})"


def sort_key(*order: str) -> Column:
    """Build a single struct that sorts the same way as ``order``."""
    return F.expr(f"struct({', '.join(f'isnull({expr}), {expr}' for expr in order)})")


def fingerprint(settings: DataFrame) -> Column:
    """Return a 16-byte hash of the values in all columns of ``settings``."""
    values = [
        unix_micros(name) if dtype == "timestamp" else name
        for name, dtype in settings.dtypes
    ]
    return unhex(substring(sha2(to_json(struct(*values)), 256), 1, 32))


def partitioning_sample(
    df: DataFrame, row_count: int | None = None, num_partitions: int = 0
) -> DataFrame:
    """Take a bounded random sample for estimating how a table would be distributed across shuffle partitions.

    If only ``row_count`` of the rows will be shuffled, the sample is scaled to include enough of those. Pass
    ``num_partitions`` for a shuffle that does not use the session's partition count.
    """
    sample_size = min(
        (num_partitions or get_shuffle_partitions(df.sparkSession))
        * _SAMPLES_PER_PARTITION,
        _MAX_SAMPLE_ROWS,
    )
    return df.sample(
        sample_size / max(df.count() if row_count is None else row_count, sample_size),
        seed=0,
    )


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters and joins reuse the result instead of recomputing it.

    The optimizer inlines a plain projection into every predicate that it pushes down, but does not inline a generator.
    Predicates on other columns are still pushed down to the scan.
    """
    return df.withColumn(name, value).withColumn(
        name, F.expr(f"explode_outer(array({name}))")
    )


def group_by_hashed(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys`` with a leading hash to speed up sort-based aggregation. The result includes the hash column.

    URLs and keys share long prefixes, so a leading hash lets the sort resolve most comparisons from eight bytes.
    """
    return df.groupBy(xxhash64(*keys).alias(_KEY_HASH), *keys)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key in ``order``.

    This is an aggregation, so each task shuffles one row per key regardless of how many it reads.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if not value_cols:
        return df.distinct()
    first_row = min_by(
        struct(*value_cols), sort_key(*(expr for expr in order if expr not in keys))
    )
    output_cols = (name if name in keys else f"_first.{name}" for name in df.columns)
    return group_by_hashed(df, keys).agg(first_row.alias("_first")).select(*output_cols)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows for each key in ``order``, numbered from 1 in ``rank_col``.

    The task that ranks a key receives at most ``n`` of its rows from each input partition.
    """
    if n < 0:
        raise ValueError(f"The number of rows cannot be negative: {n}")

    def keep_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(xxhash64(*keys), *partition_cols).orderBy(
            *ascending(*order)
        )
        return candidates.withColumn(rank_col, row_number().over(window)).filter(
            col(rank_col) <= n
        )

    # Up to this threshold Spark itself applies the limit before the shuffle.
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = keep_top_n(
            df.withColumn("_salt", spark_partition_id()), *keys, "_salt"
        ).drop("_salt")
    return keep_top_n(df, *keys)


def splittable_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two tables so that adaptive query execution (AQE) can split hot keys across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle, which is not the case when one was
    just aggregated by the join keys. Also joining on a hash of the keys reintroduces that shuffle and speeds up the
    sort. Spark still broadcasts a side that turns out to be small at runtime.
    """
    if mismatched_keys := [
        key for key in keys if left.schema[key].dataType != right.schema[key].dataType
    ]:
        raise TypeError(
            f"Join keys need the same type on both sides to hash alike: {', '.join(mismatched_keys)}"
        )
    key_hash = F.expr(f"xxhash64('join', {', '.join(keys)})")
    hashed_right = right.withColumn(_KEY_HASH, key_hash)
    return (
        left.withColumn(_KEY_HASH, key_hash)
        .join(hashed_right, [_KEY_HASH, *keys], how)
        .drop(_KEY_HASH)
    )


@sql_expression
def filter_word(*keys: str, word_bits: int = _FILTER_WORD_BITS) -> str:
    """Return the Bloom filter word index for a key."""
    return f"shiftright(xxhash64({', '.join(keys)}), {64 - word_bits})"


@sql_expression
def filter_bits(*keys: str) -> str:
    """Return the mask of the three bits that a key sets in its Bloom filter word."""
    return " | ".join(
        f"shiftleft(1L, shiftright(hash({', '.join(keys)}), {shift}) & 63)"
        for shift in (0, 6, 12)
    )


def maybe_matching(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    how: str = "left_semi",
    most_keys: int | None = None,
) -> DataFrame:
    """Return all rows whose keys occur in ``keys_df``, plus some false positives, without shuffling ``df``.

    The keys are broadcast as a Bloom filter of bounded size, so the plan is the same for any key count. The false
    positive rate is about 2.5% at 30 million keys and rises from there. With ``left_anti`` the result is only the rows
    that the filter rejects.

    If ``most_keys`` gives an upper bound on the key count, the filter is sized just large enough for that rate.
    Underestimating the bound only raises the false positive rate.
    """
    word_bits = (
        _FILTER_WORD_BITS
        if most_keys is None
        else (most_keys // _KEYS_PER_WORD).bit_length()
    )
    word_index = filter_word.sql(
        *keys, word_bits=min(max(word_bits, _LEAST_WORD_BITS), _FILTER_WORD_BITS)
    )
    bloom_filter = keys_df.groupBy(F.expr(word_index).alias("_word")).agg(
        bit_or(filter_bits(*keys)).alias("_bits")
    )
    might_contain = f"_word = {word_index} AND _bits | {filter_bits.sql(*keys)} = _bits"
    return df.join(broadcast(bloom_filter), F.expr(might_contain), how)


def anti_join_keys(
    df: DataFrame, excluded: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a materialized anti-join that evaluates ``df`` once and shuffles only rows that may match ``excluded``."""
    flagged = materialize(maybe_matching(df, excluded, keys, "left").drop("_bits"))
    false_positives = materialize(
        flagged.filter("_word IS NOT NULL").join(
            excluded.select(*keys), list(keys), "left_anti"
        )
    )
    return flagged.filter("_word IS NULL").unionByName(false_positives).drop("_word")


def join_large_deduplicated(
    df: DataFrame, large_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join one row of ``large_df`` per key, shuffling it once for both deduplication and the join.

    AQE cannot split such a join, so keys estimated from a sample to fill half a partition or more are salted.
    """
    key_counts = Counter(
        partitioning_sample(df.select(xxhash64(*keys))).toArrow()[0].to_pylist()
    )
    half_partition = key_counts.total() / get_shuffle_partitions(df.sparkSession) / 2
    hot_keys = {
        key: math.ceil(n / half_partition)
        for key, n in key_counts.items()
        if 2 * n > _SAMPLES_PER_PARTITION
    }
    num_salts = f"map({', '.join(f'{key}L, {count}' for key, count in hot_keys.items())})[{_KEY_HASH}]"
    num_salts = (
        f"if({_KEY_HASH} IN ({', '.join(f'{key}L' for key in hot_keys)}), {num_salts}, 1)"
        if hot_keys
        else "1"
    )

    def add_salt(side: DataFrame, salt_sql: str) -> DataFrame:
        return side.withColumn(_KEY_HASH, xxhash64(*keys)).withColumn(
            "_salt", F.expr(salt_sql)
        )

    join_keys = [_KEY_HASH, *keys, "_salt"]
    deduped = (
        add_salt(large_df, f"explode(sequence(0, {num_salts} - 1))")
        .repartition(*join_keys)
        .dropDuplicates(join_keys)
    )
    joined = add_salt(df, f"spark_partition_id() % {num_salts}").join(
        deduped.hint("merge"), join_keys, "left"
    )
    return joined.drop(_KEY_HASH, "_salt")
