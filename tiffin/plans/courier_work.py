"""Reports on how couriers work: ratings, delivery times and shifts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, lag, row_number, when

from tiffin.functions import pay
from tiffin.functions.times import (
    MICROS_PER_DAY,
    EPOCH,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    settlement_month_columns,
    whole_units_between,
)
from tiffin.plans.ledger import aggregate_courier_months
from tiffin.tables import COURIER_MONTH, MONTH


def build_leaderboard(
    facts: DataFrame, couriers: DataFrame, top_n: int = 10, min_ratings: int = 5
) -> DataFrame:
    """Return each month's ``top_n`` couriers by mean rating, ignoring out-of-range ratings."""
    rank_window = Window.partitionBy(*MONTH).orderBy(
        pay.mean_rating("rate_sum", "orders_count").desc(),
        desc("orders_count"),
        "courier_id",
    )
    return (
        aggregate_courier_months(facts.filter(pay.RATE_IN_RANGE))
        .filter(col("orders_count") >= min_ratings)
        .join(couriers.selectExpr("id AS courier_id", "courier_name"), "courier_id")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .selectExpr(
            *MONTH,
            "place",
            "courier_id",
            "courier_name",
            "orders_count",
            "CAST(rate_avg AS DECIMAL(3,2)) AS rate_avg",
        )
    )


def compute_duration_percentiles(facts: DataFrame) -> DataFrame:
    """The exact median and 90th-percentile delivery time of each courier-month.

    Durations are whole seconds and usable up to a day, so a month is first reduced to a histogram
    of at most 86,401 rows however many deliveries it has.
    """
    seconds = whole_units_between("order_ts", "delivery_ts", MICROS_PER_SECOND)
    valid_seconds = when(
        seconds.between(1, MICROS_PER_DAY // MICROS_PER_SECOND), seconds
    ).alias("seconds")
    histogram = facts.groupBy(
        "courier_id", *settlement_month_columns("order_ts"), valid_seconds
    ).count()
    month_window = Window.partitionBy(*COURIER_MONTH)
    valid_count = F.sum(expr("IF(seconds IS NULL, 0, count)"))
    cumulative = histogram.withColumns(
        {
            "reached": valid_count.over(month_window.orderBy("seconds")),
            "usable": valid_count.over(month_window),
        }
    )
    return cumulative.groupBy(*COURIER_MONTH, "usable").agg(
        expr("sum(count) - usable AS unusable"),
        *(
            expr(
                f"min(seconds) FILTER (WHERE 100 * reached >= {p} * usable) AS p{p}_seconds"
            )
            for p in (50, 90)
        ),
        expr(
            f"sum(IF(seconds > {MICROS_PER_HOUR // MICROS_PER_SECOND}, count, 0)) AS over_hour"
        ),
    )


def sessionize_shifts(
    facts: DataFrame, max_gap_micros: int = 2 * MICROS_PER_HOUR
) -> DataFrame:
    """Group each courier's deliveries into shifts, splitting on gaps over ``max_gap_micros``.

    Deliveries are pre-aggregated into time buckets of that width, since no longer gap can occur
    within one. A courier's window partition then holds one row per active bucket, even for a
    continuously active account.
    """
    aggregations = [
        F.min("first_delivery_ts").alias("first_delivery_ts"),
        F.max("last_delivery_ts").alias("last_delivery_ts"),
        F.sum("deliveries").alias("deliveries"),
        pay.total("orders_total_sum").alias("orders_total_sum"),
        pay.total("tips_sum").alias("tips_sum"),
    ]
    deliveries = facts.selectExpr(
        "courier_id",
        "delivery_ts AS first_delivery_ts",
        "delivery_ts AS last_delivery_ts",
        "1 AS deliveries",
        "order_sum AS orders_total_sum",
        "tip_sum AS tips_sum",
    )
    time_bucket = whole_units_between(EPOCH, "first_delivery_ts", max_gap_micros).alias(
        "slot"
    )
    courier_window = Window.partitionBy("courier_id").orderBy("slot")
    is_new_shift = micros_between("previous_end", "first_delivery_ts") > max_gap_micros
    return (
        deliveries.groupBy("courier_id", time_bucket)
        .agg(*aggregations)
        .withColumn("previous_end", lag("last_delivery_ts").over(courier_window))
        .withColumn("shift", count_if(is_new_shift).over(courier_window))
        .groupBy("courier_id", "shift")
        .agg(*aggregations)
        .drop("shift")
    )
