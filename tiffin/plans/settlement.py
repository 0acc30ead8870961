"""Restaurant settlements.

A sale line is *settled* if its order is closed, has a restaurant in the dimension and has a date.
Lines are pre-aggregated by order before joining. This shrinks the largest table first, avoids skew
from orders with many lines, and replaces the distinct order count with a plain count.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    expr,
    first,
    lag,
    row_number,
    trunc,
)

from tiffin.functions import pay
from tiffin.functions.times import moment, settlement_month_columns
from tiffin.operators.joins import skew_join
from tiffin.tables import (
    MONTH,
    ORDERS,
    RESTAURANT_DAY,
    RESTAURANT_STATEMENTS,
    RESTAURANTS,
    SALE_LINES,
    SETTLEMENT_REPORT,
    TIMESTAMPS,
)

# The order status eligible for settlement. Matching is case- and whitespace-sensitive.
CLOSED = "CLOSED"
IS_CLOSED = f"order_status = '{CLOSED}'"

# Maps each report total to the sale-line column it aggregates.
REPORT_SUMS = {
    "orders_total_sum": "total_sum",
    "orders_bonus_payment_sum": "bonus_payment",
    "orders_bonus_granted_sum": "bonus_grant",
}
# Report amounts that are paid or charged, so any later change requires booking a correction.
BOOKED_AMOUNT_COLUMNS = ("restaurant_reward_sum", "order_processing_fee")


class Sales(NamedTuple):
    """The sales fact table and its dimensions. All four grow with business volume."""

    lines: DataFrame
    orders: DataFrame
    restaurants: DataFrame
    timestamps: DataFrame


SALES_TABLES = (SALE_LINES, ORDERS, RESTAURANTS, TIMESTAMPS)


def aggregate_order_totals(sale_lines: DataFrame) -> DataFrame:
    """Compute each order's ``line_count`` and ``<column>_cents`` sums (null for all-null input)."""
    sums = (
        F.sum(pay.cents(name)).alias(f"{name}_cents") for name in REPORT_SUMS.values()
    )
    return sale_lines.groupBy("order_id").agg(F.count("*").alias("line_count"), *sums)


def join_order_timestamps(
    orders: DataFrame, timestamps: DataFrame, statuses: Sequence[str] = (CLOSED,)
) -> DataFrame:
    """Filter orders to ``statuses`` and add their nullable ``ts`` and ``settlement_date``."""
    timestamp_lookup = timestamps.selectExpr(
        "id AS timestamp_id", "ts", "ts_date AS settlement_date"
    )
    filtered_orders = orders.filter(col("order_status").isin(*statuses))
    return filtered_orders.withColumnRenamed("id", "order_id").join(
        timestamp_lookup, "timestamp_id"
    )


def get_dated_orders(sales: Sales, statuses: Sequence[str] = (CLOSED,)) -> DataFrame:
    """Return the orders in one of ``statuses`` that have a settlement date."""
    orders = join_order_timestamps(sales.orders, sales.timestamps, statuses)
    return orders.filter("settlement_date IS NOT NULL")


def join_restaurants(df: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Inner join the restaurant dimension to add names. Cheapest when applied after aggregation."""
    names = restaurants.selectExpr("id AS restaurant_id", "restaurant_name")
    return df.join(names, "restaurant_id")


def aggregate_daily_totals(
    orders: DataFrame, orders_count: Column, *extra_aggs: Column
) -> DataFrame:
    """Aggregate per-order line totals by restaurant and date."""
    sums = (
        pay.from_cents(f"sum({line_column}_cents)").alias(name)
        for name, line_column in REPORT_SUMS.items()
    )
    count = orders_count.cast("int").alias("orders_count")
    return orders.groupBy(*RESTAURANT_DAY).agg(count, *sums, *extra_aggs)


def build_report_rows(daily_totals: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Build report rows by adding the restaurant name, fee and payout to daily totals."""
    reward = pay.restaurant_reward("orders_total_sum", "orders_bonus_payment_sum")
    derived_columns = {
        "order_processing_fee": pay.to_money(pay.fee("orders_total_sum")),
        "restaurant_reward_sum": pay.to_money(reward),
    }
    enriched = join_restaurants(daily_totals, restaurants)
    return enriched.withColumns(derived_columns).select(*SETTLEMENT_REPORT.names)


def daily_report(sales: Sales, statuses: Sequence[str] = (CLOSED,)) -> DataFrame:
    """Compute order totals, bonuses, platform fee and payout per restaurant and date."""
    orders = get_dated_orders(sales, statuses).join(
        aggregate_order_totals(sales.lines), "order_id"
    )
    return build_report_rows(
        aggregate_daily_totals(orders, F.count("*")), sales.restaurants
    )


def filter_sales_before(sales: Sales, cutoff: datetime) -> Sales:
    """Exclude orders placed at or after ``cutoff``. Orders with a null timestamp are kept."""
    keep_condition = col("ts").isNull() | (col("ts") < moment(cutoff))
    return sales._replace(timestamps=sales.timestamps.filter(keep_condition))


def get_orders_on_recent_dates(sales: Sales, since: datetime) -> DataFrame:
    """Return all closed orders on dates that have an order timestamp at or after ``since``."""
    recent_dates = (
        sales.timestamps.filter(col("ts") >= moment(since)).select("ts_date").distinct()
    )
    matching_timestamps = skew_join(
        sales.timestamps, recent_dates, ["ts_date"], "left_semi"
    )
    orders = get_dated_orders(sales._replace(timestamps=matching_timestamps))
    return orders.select("order_id", *RESTAURANT_DAY, "ts")


def build_report_for_affected_days(
    orders: DataFrame, sales: Sales, since: datetime
) -> DataFrame:
    """Recompute full report rows for restaurant-days with a settled line at or after ``since``.

    ``orders`` comes from ``get_orders_on_recent_dates``.
    """
    is_recent = col("ts") >= moment(since)
    affected_days = orders.filter(is_recent).select(*RESTAURANT_DAY).distinct()
    orders = skew_join(orders, affected_days, RESTAURANT_DAY, "left_semi")
    totals = aggregate_order_totals(sales.lines.join(orders, "order_id", "left_semi"))
    daily_totals = aggregate_daily_totals(
        orders.join(totals, "order_id"), F.count("*"), bool_or(is_recent).alias("new")
    )
    return build_report_rows(daily_totals.filter("new"), sales.restaurants)


def get_orders_with_totals(sales: Sales) -> DataFrame:
    """Return the closed, dated orders for a small batch of sale lines, with those lines' totals.

    Starting from the lines lets Spark filter both large dimensions instead of shuffling them.
    """
    totals = aggregate_order_totals(sales.lines).withColumnRenamed("order_id", "id")
    orders = get_dated_orders(sales._replace(orders=sales.orders.join(totals, "id")))
    return orders.select("order_id", *RESTAURANT_DAY, *totals.columns[2:])


def merge_orders_into_report(
    report: DataFrame,
    orders: DataFrame,
    counted_orders: DataFrame,
    restaurants: DataFrame,
) -> DataFrame:
    """Merge ``get_orders_with_totals`` rows into ``report`` without recounting ``counted_orders``.

    Report sums are exact and the fee and payout are recomputed, so rounding errors don't accumulate.
    """
    zero_counts = counted_orders.selectExpr("order_id", "0 AS orders_count")
    increments = orders.join(zero_counts, "order_id", "left").fillna(
        {"orders_count": 1}
    )
    sums = (
        pay.cents(name).alias(f"{line_column}_cents")
        for name, line_column in REPORT_SUMS.items()
    )
    combined = report.select(*RESTAURANT_DAY, "orders_count", *sums).unionByName(
        increments.drop("order_id")
    )
    return build_report_rows(
        aggregate_daily_totals(combined, F.sum("orders_count")), restaurants
    )


def compute_corrections(changes: DataFrame) -> DataFrame:
    """Compute the corrections to book for planned report changes.

    ``changes`` must include the stored values of ``BOOKED_AMOUNT_COLUMNS``.
    """

    def compute_delta(amount: str) -> Column:
        return pay.to_money(f"coalesce({amount}, 0) - coalesce(stored_{amount}, 0)")

    has_changed = " OR ".join(
        f"NOT {amount} <=> stored_{amount}" for amount in BOOKED_AMOUNT_COLUMNS
    )
    change_type = """CASE action WHEN 'inserted' THEN 'added'
                                 WHEN 'deleted' THEN 'removed'
                                 ELSE 'changed' END AS change_type"""
    return changes.filter(f"action IN ('inserted', 'deleted') OR {has_changed}").select(
        *RESTAURANT_DAY,
        expr(change_type),
        col("stored_restaurant_reward_sum").alias("reward_before"),
        col("restaurant_reward_sum").alias("reward_after"),
        compute_delta("restaurant_reward_sum").alias("reward_correction"),
        compute_delta("order_processing_fee").alias("fee_correction"),
    )


def build_monthly_statements(report: DataFrame) -> DataFrame:
    """Sum the rounded daily values by month, so that statements match the report to the cent."""
    return (
        report.groupBy(
            "restaurant_id",
            "restaurant_name",
            *settlement_month_columns("settlement_date"),
        )
        .agg(
            F.count("*").alias("days"),
            expr("count_if(restaurant_reward_sum IS NULL) AS days_without_reward"),
            F.sum("orders_count").alias("orders_count"),
            pay.to_money("sum(orders_total_sum)").alias("orders_total_sum"),
            pay.to_money("sum(order_processing_fee)").alias("fee_sum"),
            pay.to_money("sum(restaurant_reward_sum)").alias("reward_sum"),
        )
        .select(*RESTAURANT_STATEMENTS.names)
    )


def compute_payouts(report: DataFrame) -> DataFrame:
    """Compute daily payouts, carrying negative rewards forward as debt.

    The cumulative payout is the running maximum of cumulative rewards, and the debt is the
    shortfall from that maximum. Each window partition has one row per day.
    """
    date_window = Window.partitionBy("restaurant_id").orderBy("settlement_date")
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        report.selectExpr(*RESTAURANT_DAY, "restaurant_reward_sum AS reward")
        .withColumn("earned", F.sum(expr("coalesce(reward, 0)")).over(running_window))
        .withColumn("paid", F.max(expr("greatest(earned, 0)")).over(running_window))
        .select(
            *RESTAURANT_DAY,
            "reward",
            pay.to_money(col("paid") - lag("paid", 1, 0).over(date_window)).alias(
                "payout"
            ),
            pay.to_money("paid - earned").alias("debt"),
        )
    )


def summarize_exclusions(sales: Sales) -> DataFrame:
    """Summarize all sale lines by order status and outcome (settled or first exclusion reason)."""
    restaurants = sales.restaurants.selectExpr(
        "id AS restaurant_id", "true AS has_restaurant"
    )
    dates = sales.timestamps.selectExpr("id AS timestamp_id", "ts_date")
    outcome = f"""CASE WHEN NOT coalesce({IS_CLOSED}, false) THEN 'not_closed'
                       WHEN has_restaurant IS NULL THEN 'no_restaurant'
                       WHEN ts_date IS NULL THEN 'no_date'
                       ELSE 'settled' END AS outcome"""
    orders = (
        sales.orders.join(restaurants, "restaurant_id", "left")
        .join(dates, "timestamp_id", "left")
        .selectExpr("id AS order_id", "order_status", outcome)
    )
    return (
        aggregate_order_totals(sales.lines)
        .join(orders, "order_id", "left")
        .groupBy(expr("coalesce(outcome, 'no_order') AS outcome"), "order_status")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count("order_id").alias("orders_count"),
            pay.from_cents("coalesce(sum(total_sum_cents), 0)").alias("total_sum"),
            pay.from_cents("coalesce(sum(bonus_payment_cents), 0)").alias(
                "bonus_payment"
            ),
        )
    )


def get_top_products(sales: Sales, top_n: int = 3) -> DataFrame:
    """Return the top products by settled revenue per restaurant and month, with the monthly total.

    Each task sees most restaurants and produces many partial aggregates, so rows are kept narrow.
    """
    group_keys = ["month", "restaurant_id"]
    orders = get_dated_orders(sales).withColumn(
        "month", trunc("settlement_date", "month")
    )
    sale_lines = sales.lines.filter("product_id IS NOT NULL AND total_sum IS NOT NULL")
    order_product_totals = (
        sale_lines.join(orders.select("order_id", *group_keys), "order_id")
        .groupBy("order_id", "product_id", *group_keys)
        .agg(F.sum(pay.cents("total_sum")).alias("cents"))
    )
    # The row with a null product holds the monthly total. Grouping sets would add an extra column.
    totals = (
        order_product_totals.withColumn(
            "product_id", expr("explode(array(product_id, NULL))")
        )
        .groupBy(*group_keys, "product_id")
        .agg(F.sum("cents").alias("cents"), F.count("product_id").alias("orders_count"))
        .withColumn("is_product", col("product_id").isNotNull())
    )
    # Rank the monthly total first so that the per-task window limit before the shuffle keeps it.
    rank_window = Window.partitionBy(*group_keys).orderBy(
        "is_product", desc("cents"), "product_id"
    )
    top_products = (
        totals.withColumn("rank", row_number().over(rank_window))
        .filter(f"rank <= {top_n + 1}")
        .withColumn("month_cents", first("cents").over(rank_window))
        .filter("is_product")
    )
    return join_restaurants(top_products, sales.restaurants).select(
        "restaurant_id",
        *settlement_month_columns("month"),
        expr("rank - 1 AS place"),
        "product_id",
        pay.from_cents("cents").alias("revenue"),
        "orders_count",
        pay.from_cents("month_cents").alias("month_revenue"),
    )
