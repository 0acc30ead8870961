"""Top-down forecast of daily closed orders per restaurant.

Most restaurants have too few orders to estimate their own trend or weekly seasonality. Both are
therefore fitted at platform level, and each restaurant is allocated its recent share of the total.
"""

from collections.abc import Mapping
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, inline, lit, struct

from tiffin.operators.joins import skew_join
from tiffin.plans.settlement import join_restaurants, join_order_timestamps
from tiffin.storage.scratch import materialize

TREND_HALF_LIFE_WEEKS = 4
SHARE_HALF_LIFE_DAYS = 56


def daily_orders(
    orders: DataFrame, restaurants: DataFrame, timestamps: DataFrame
) -> DataFrame:
    """Count closed ``orders`` per restaurant and ``day``, omitting days with none."""
    counts = (
        join_order_timestamps(orders, timestamps)
        .filter("settlement_date IS NOT NULL")
        .groupBy("restaurant_id", col("settlement_date").alias("day"))
        .agg(count("*").alias("orders"))
    )
    return join_restaurants(counts, restaurants).drop("restaurant_name")


def forecast_orders(
    daily_counts: DataFrame, start_date: date, horizon_days: int = 14
) -> DataFrame:
    """Return forecast and actual orders from ``start_date`` on, training only on earlier days."""
    daily_counts = materialize(daily_counts, "daily-orders")
    history = daily_counts.withColumn("age", datediff(lit(start_date), "day")).filter(
        "age > 0"
    )
    weighted_orders = F.sum(
        col("orders") * F.pow(0.5, col("age") / SHARE_HALF_LIFE_DAYS)
    )

    # Small enough to collect: one row per calendar day.
    platform_daily = history.groupBy("age").agg(F.sum("orders").alias("orders"))
    platform_forecast = forecast_platform_orders(
        dict(platform_daily.collect()), horizon_days
    )

    # Compute each restaurant's share since its first order, to avoid underestimating new ones.
    platform_cumulative = platform_daily.select(
        "age", weighted_orders.over(Window.orderBy("age")).alias("of_platform")
    )
    restaurant_totals = history.groupBy("restaurant_id").agg(
        F.max("age").alias("age"), weighted_orders.alias("own")
    )
    horizon = array(
        *(
            struct(
                lit(start_date + timedelta(days=offset)).alias("day"),
                lit(total).alias("total"),
            )
            for offset, total in enumerate(platform_forecast)
        )
    )
    return (
        skew_join(restaurant_totals, platform_cumulative, ["age"], "inner")
        .select("restaurant_id", "own", "of_platform", inline(horizon))
        .join(
            daily_counts.filter(col("day") >= start_date),
            ["restaurant_id", "day"],
            "left",
        )
        .selectExpr(
            "restaurant_id",
            "day AS forecast_date",
            "coalesce(orders, 0) AS actual_orders",
            "total * coalesce(try_divide(own, of_platform), 0) AS forecast_orders",
        )
    )


def forecast_platform_orders(
    orders_by_age: Mapping[int, int], horizon_days: int
) -> list[float]:
    """Forecast daily totals from a linear trend in weekly totals, split by day-of-week share.

    Age 1 is the day before the first forecast day. All complete weeks are used, with weights that
    decay exponentially with age.
    """
    if not orders_by_age:
        return [0.0] * horizon_days
    max_age = max(orders_by_age)
    ages = range(max_age - max_age % 7, 0, -1)
    weeks = np.array([orders_by_age.get(age, 0) for age in ages], dtype=float).reshape(
        -1, 7
    )
    weights = 0.5 ** (np.arange(len(weeks))[::-1] / TREND_HALF_LIFE_WEEKS)
    weekday_totals = weights @ weeks
    if len(weeks) < 2 or not weekday_totals.any():
        return [sum(orders_by_age.values()) / max_age] * horizon_days
    trend = np.polynomial.Polynomial.fit(
        range(len(weeks)), weeks.sum(axis=1), 1, w=weights**0.5
    )
    shares = weekday_totals / weekday_totals.sum()
    return [
        float(max(trend(len(weeks) + offset // 7), 0) * shares[offset % 7])
        for offset in range(horizon_days)
    ]
