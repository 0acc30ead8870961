"""Deduplication that keeps the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def get_latest_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, plus any ``extra_aggs``.

    Partial aggregation shuffles only one row per key and task, however often a key repeats. All
    columns of ``df`` are shuffled, so select the required ones first.
    """
    value_cols_sql = ", ".join(name for name in df.columns if name not in key)
    latest_row = expr(
        f"max_by(struct({value_cols_sql}), struct({', '.join(order_by)})) AS _latest"
    )
    grouped = df.groupBy(*key).agg(latest_row, *extra_aggs)
    return grouped.select(*key, "_latest.*", *grouped.columns[len(key) + 1 :])
