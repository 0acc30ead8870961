"""Stratified random sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, shiftrightunsigned, xxhash64

from tiffin.operators.joins import skew_join
from tiffin.operators.ordering import sum_preceding

_BAND_BITS = 12


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, one_in_n: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ``sample_size = ceil(stratum_size / one_in_n)`` rows from each stratum.

    Rows are ranked by a seeded hash of their unique ``key``, so the sample is independent of row
    order. The hash's leading bits split each stratum into equal-width buckets. Bucket counts
    identify the few buckets that contain the sample; only those are sorted, each independently.
    """
    hashed = df.withColumn("_draw", xxhash64(lit(seed), key)).withColumn(
        "_band", shiftrightunsigned("_draw", 64 - _BAND_BITS)
    )
    bucket_cols = [*strata, "_band"]
    sample_buckets = (
        hashed.groupBy(*bucket_cols)
        .count()
        .select(
            *bucket_cols,
            sum_preceding("count", strata, "_band").alias("_earlier"),
            F.sum("count").over(Window.partitionBy(*strata)).alias("stratum_size"),
        )
        .withColumn(
            "sample_size", expr(f"(stratum_size + {one_in_n - 1}) DIV {one_in_n}")
        )
        .filter("_earlier < sample_size")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*bucket_cols).orderBy("_draw", key)
    )
    return (
        skew_join(hashed, sample_buckets, bucket_cols, "inner")
        .withColumn("_place", row_number)
        .filter("_earlier + _place <= sample_size")
        .select(*df.columns, "stratum_size", "sample_size")
    )
