"""Joins that handle key skew in a large table or avoid shuffling it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# Maximum number of lookup rows that ``join_small_lookup`` broadcasts.
FEW_ROWS = 100_000
# Maximum number of 64-bit words, one per row, in the bitmap that ``bloom_prefilter`` broadcasts.
SIEVE_WORDS = 1 << 20


def skew_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table that was aggregated by the join key.

    Spark would reuse the aggregation's partitioning for the join, which stops it from splitting
    skewed partitions. Rebalancing the lookup table prevents that reuse and provides its size: Spark
    broadcasts it if it is under the broadcast threshold, and otherwise splits the hot key's rows
    across as many tasks as needed. Joins to plain tables get this optimization automatically.
    """
    return df.join(lookup_df.hint("rebalance"), list(key), how)


def join_small_lookup(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left join a small lookup table, such as one row per run or day, without shuffling ``df``.

    ``skew_join`` detects a small lookup table only after shuffling ``df``. This checks the row
    count first, and falls back to ``skew_join`` if the table is too large to broadcast.
    """
    arrow_table = lookup_df.limit(FEW_ROWS + 1).toArrow()
    if len(arrow_table) > FEW_ROWS:
        return skew_join(df, lookup_df, key)
    small_df = df.sparkSession.createDataFrame(arrow_table, lookup_df.schema)
    return df.join(broadcast(small_df), list(key), "left")


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose key is in ``keys_df``, plus false positives, without shuffling ``df``.

    Uses a single-hash Bloom filter of bounded size. With ten million keys, the false positive rate
    is about one in seven. The key columns must have the same types on both sides.
    """
    hash_sql = f"xxhash64({', '.join(key)})"
    word_index = f"({hash_sql} >> 6) & {SIEVE_WORDS - 1}"
    bit_mask = f"shiftleft(1L, int({hash_sql} & 63))"
    bitmap = keys_df.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    is_set = expr(f"_word = ({word_index}) AND (_bits & {bit_mask}) <> 0")
    return df.join(broadcast(bitmap), is_set, "left_semi")


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Run an exact semi join to ``keys_df``, shuffling only rows that pass ``bloom_prefilter``."""
    return skew_join(
        bloom_prefilter(df, keys_df, key),
        keys_df.select(*key).distinct(),
        key,
        "left_semi",
    )
