"""Surrogate key generation for new rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, xxhash64

NUM_ID_BUCKETS = 4096


def max_id_subquery(df: DataFrame) -> Column:
    """Return a scalar subquery for the maximum ``id`` in ``df``, or 0 if it is empty."""
    return df.selectExpr("coalesce(max(id), 0)").scalar()


def assign_surrogate_keys(
    df: DataFrame, key: Sequence[str], existing_df: DataFrame | None
) -> DataFrame:
    """Assign each row a unique ``id`` above all those in ``existing_df``. Keys must be unique.

    Keys are hashed into buckets that are numbered in parallel, and the buckets' ids are interleaved.
    Ids are deterministic for a given set of keys, so a retried task or load assigns the same ones.
    They have gaps; ``ordering.with_row_number`` gives consecutive numbers at the cost of a sort.
    """
    bucket = pmod(xxhash64(*key), lit(NUM_ID_BUCKETS))
    row_number = (
        F.row_number().over(Window.partitionBy("_lane").orderBy(*key)).cast("bigint")
    )
    first_id = (
        lit(1)
        if existing_df is None
        else greatest(max_id_subquery(existing_df), lit(0)) + 1
    )
    new_id = first_id + (row_number - 1) * NUM_ID_BUCKETS + col("_lane")
    return df.withColumn("_lane", bucket).withColumn("id", new_id).drop("_lane")
