"""Approximate aggregates from fixed-size sketches, built in one pass without shuffling raw rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    lit,
    percentile_approx,
)

from tiffin.functions.times import settlement_month_columns
from tiffin.plans.settlement import (
    Sales,
    get_dated_orders,
    join_restaurants,
    aggregate_order_totals,
)
from tiffin.tables import MONTH

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_REGISTER_BITS = 14
# Per-task frequent-items sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def build_daily_sketches(sales: Sales) -> DataFrame:
    """Return daily settled line counts and mergeable HyperLogLog sketches of orders and buyers."""
    orders = join_restaurants(get_dated_orders(sales), sales.restaurants)
    # Hash the buyer id because sketches ignore the empty string, which is a valid id.
    buyer_hash = expr("IF(order_user_id IS NULL, NULL, xxhash64(order_user_id))")
    return (
        orders.join(aggregate_order_totals(sales.lines), "order_id")
        .groupBy("settlement_date")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_agg("order_id", _REGISTER_BITS).alias("orders"),
            hll_sketch_agg(buyer_hash, _REGISTER_BITS).alias("buyers"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and buyers per day, per month and overall from daily sketches."""
    estimates = [
        expr("coalesce(sum(line_count), 0) AS line_count"),
        expr("hll_sketch_estimate(hll_union_agg(orders)) AS orders_estimate"),
        expr("hll_sketch_estimate(hll_union_agg(buyers)) AS buyers_estimate"),
    ]
    periods = sketches.selectExpr(
        "*",
        """stack(2, 'day', settlement_date,
                    'month', trunc(settlement_date, 'month')) AS (grain, period_start)""",
    )
    overall = sketches.agg(*estimates).selectExpr("'all'", "CAST(NULL AS DATE)", "*")
    return periods.groupBy("grain", "period_start").agg(*estimates).union(overall)


def estimate_value_quantiles(
    facts: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate monthly percentiles of order values and positive tips, without interpolation."""
    amounts = facts.select(
        *settlement_month_columns("order_ts"),
        expr(
            "stack(2, 'order_sum', order_sum, 'tip_sum', tip_sum) AS (measure, amount)"
        ),
    ).filter("measure = 'order_sum' OR amount > 0")
    percentile_cents = percentile_approx(
        expr("bigint(amount * 100)"),
        [p / 100 for p in percentiles],
        math.ceil(1 / rank_error),
    )
    return (
        amounts.groupBy(*MONTH, "measure")
        .agg(count("*").alias("value_count"), percentile_cents.alias("cents"))
        .withColumn("percentile", lit(list(percentiles)))
        .selectExpr(
            *MONTH, "measure", "value_count", "inline(arrays_zip(percentile, cents))"
        )
        .selectExpr(
            *MONTH,
            "measure",
            "percentile",
            "value_count",
            "CAST(cents * 0.01 AS DECIMAL(14,2)) AS estimate",
        )
    )


def find_frequent_products(lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all products with at least ``min_share`` of the sale lines, and none below half that.

    A frequent-items sketch that tracks ``k`` items has an error of at most ``3.5 / k`` of all
    lines. It is sized for an error of ``min_share / 8``, and the filter threshold is set midway
    between ``min_share / 2`` and ``min_share``.
    """
    max_items_tracked = math.ceil(3.5 / (min_share / 8))
    max_candidates = math.ceil(2 / min_share)
    partial_sketches = (
        lines.filter("product_id IS NOT NULL")
        .selectExpr(
            "product_id", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group"
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(product_id, {max_items_tracked}) AS sketch"),
            count("*").alias("line_count"),
        )
    )
    # Spark cannot combine zero sketches. Grouping by a constant skips the merge on empty input.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("line_count").alias("total_lines"),
    )
    return (
        merged_sketch.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_candidates}))", "total_lines"
        )
        .filter(col("count") >= 0.75 * min_share * col("total_lines"))
        .selectExpr("item AS product_id", "count AS lines_estimate", "total_lines")
    )
