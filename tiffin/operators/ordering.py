"""Row numbers and running totals that avoid moving a whole table or group into one task.

Rows are range-partitioned into partitions of similar size. Each partition is processed
independently, and only one total per partition is carried forward to later ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr, lit

from tiffin.storage.scratch import materialize

# ``monotonically_increasing_id`` stores a row's index within its partition in the low 33 bits.
_PARTITION_ROW_INDEX_SQL = f"monotonically_increasing_id() & {2**33 - 1}"


def sum_preceding(value_col: str, group_by: Sequence[str], order_by: str) -> Column:
    """Sum ``value_col`` over the preceding rows of each group. Use only for small groups."""
    window = (
        Window.partitionBy(*group_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_col).over(window), lit(0))


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a consecutive bigint row number starting at 1. ``order_by`` must have no ties."""
    partitioned = _materialize_range_partitions(df, order_by)
    partition_sizes = partitioned.groupBy("_slice").count()
    offsets = partition_sizes.select(
        "_slice", sum_preceding("count", [], "_slice").alias("_offset")
    )
    return (
        partitioned.join(_broadcast_partition_summary(offsets), "_slice")
        .withColumn(output_col, expr("_offset + _place + 1"))
        .drop("_slice", "_place", "_offset")
    )


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running total of ``value_col`` within each group, including the current row.

    ``group_by`` and ``value_col`` must not be null, and ``order_by`` must have no ties in a group.
    """
    partitioned = _materialize_range_partitions(df, [*group_by, *order_by])
    partition_cols = ["_slice", *group_by]
    totals = partitioned.groupBy(*partition_cols).agg(F.sum(value_col).alias("_total"))
    # Only the first group in a partition can have started in an earlier partition.
    offsets = totals.select(
        *partition_cols, sum_preceding("_total", group_by, "_slice").alias("_carried")
    )
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(
            _broadcast_partition_summary(offsets.filter("_carried <> 0")),
            partition_cols,
            "left",
        )
        .withColumn(
            output_col, F.sum(value_col).over(window) + coalesce("_carried", lit(0))
        )
        .select(*df.columns, output_col)
    )


def _materialize_range_partitions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort ``df``, adding each row's partition id and index.

    Range bounds are sampled, so the result is materialized to give all readers the same partitions.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = partitioned.selectExpr(
        "*", "spark_partition_id() AS _slice", f"{_PARTITION_ROW_INDEX_SQL} AS _place"
    )
    return materialize(indexed, "slices")


def _broadcast_partition_summary(summary: DataFrame) -> DataFrame:
    """Broadcast a per-partition summary, whose size is bounded by the shuffle partition count."""
    return broadcast(summary)
