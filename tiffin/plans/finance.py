"""Platform accounting reports that combine courier and restaurant data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, min_by, trunc

from tiffin.functions import pay
from tiffin.functions.times import settlement_month_columns
from tiffin.operators.joins import skew_join
from tiffin.operators.ordering import with_row_number
from tiffin.plans.ledger import LEDGER_INPUT_COLUMNS, aggregate_courier_months
from tiffin.tables import COURIER_MONTH, MONTH


def with_restaurant(facts: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``restaurant_id`` from each delivery's first-loaded matching order, or null if none."""
    restaurant_lookup = orders.groupBy(col("order_key").alias("order_id")).agg(
        min_by("restaurant_id", "id").alias("restaurant_id")
    )
    return facts.join(restaurant_lookup, "order_id", "left")


def compute_accruals(facts: DataFrame) -> DataFrame:
    """Aggregate the amounts booked in the order month for orders delivered in another month."""
    return (
        facts.withColumns(
            {
                "order_month": trunc("order_ts", "month"),
                "delivery_month": trunc("delivery_ts", "month"),
            }
        )
        .filter("order_month <> delivery_month")
        .groupBy("order_month", "delivery_month")
        .agg(
            count("*").alias("orders_count"),
            count_distinct("courier_id").alias("couriers"),
            pay.total("order_sum").alias("orders_total_sum"),
            pay.total("tip_sum").alias("tips_sum"),
            pay.to_money(pay.fee("sum(order_sum)")).alias("order_processing_fee"),
        )
    )


def margin(settlement_report: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute the monthly margin as settlement report fees minus courier rewards."""
    fees = settlement_report.select(
        *settlement_month_columns("settlement_date"), "order_processing_fee"
    )
    rewards = aggregate_courier_months(facts).select(*MONTH, "courier_reward_sum")
    return (
        fees.unionByName(rewards, allowMissingColumns=True)
        .groupBy(*MONTH)
        .agg(
            pay.total("order_processing_fee").alias("restaurant_fees"),
            pay.total("courier_reward_sum").alias("courier_rewards"),
        )
        .withColumn("margin", pay.to_money("restaurant_fees - courier_rewards"))
    )


def allocate_courier_costs(facts: DataFrame, orders: DataFrame) -> DataFrame:
    """Allocate courier rewards to the restaurants served, with no rounding loss.

    Each courier-month's reward is split evenly across its deliveries, with the remainder cents
    going to the earliest orders. Row numbers come from a single distributed sort, and a delivery's
    position is its offset from the first row number of its courier-month.
    """
    deliveries = facts.select(
        "order_id", *LEDGER_INPUT_COLUMNS, *settlement_month_columns("order_ts")
    )
    numbered_deliveries = with_row_number(
        with_restaurant(deliveries, orders),
        [*COURIER_MONTH, "order_ts", "order_id"],
        "number",
    )
    courier_months = aggregate_courier_months(
        numbered_deliveries, F.min("number").alias("first_number")
    ).select(
        *COURIER_MONTH,
        "first_number",
        "orders_count",
        pay.cents("courier_reward_sum").alias("cents"),
    )
    allocated_cents = "cents DIV orders_count + IF(number - first_number < cents % orders_count, 1, 0)"
    return (
        skew_join(numbered_deliveries, courier_months, COURIER_MONTH, "inner")
        .groupBy("restaurant_id", *MONTH)
        .agg(
            count("*").alias("deliveries"),
            pay.from_cents(f"sum({allocated_cents})").alias("courier_cost"),
        )
    )
