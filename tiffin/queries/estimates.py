"""Queries that return estimates from sketches, models and forecasts."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tiffin.jobs.settlement import store_daily_sketches
from tiffin.models import deliveries, forecast
from tiffin.models.adjusted_ratings import compute_adjusted_ratings
from tiffin.plans import estimates
from tiffin.queries.dry_run import read_sales, create_scratch_warehouse
from tiffin.sources.inputs import read_table, read_tables
from tiffin.storage.scratch import make_scratch_path
from tiffin.tables import (
    DAILY_SKETCHES,
    DELIVERIES,
    ORDERS,
    RESTAURANTS,
    SALE_LINES,
    TIMESTAMPS,
)

TRAINING_CUT_OFF = datetime(2024, 1, 15)
FIRST_FORECAST_DAY = date(2024, 3, 18)


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, monthly and total distinct settled orders and buyers from daily sketches."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    store_daily_sketches(warehouse, read_sales(spark, data_dir))
    return estimates.estimate_distinct_counts(warehouse.read(DAILY_SKETCHES))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of order values and tips, for reviewing the reward minimums."""
    return estimates.estimate_value_quantiles(read_table(spark, data_dir, DELIVERIES))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for approximately 0.2% or more of all sale lines."""
    return estimates.find_frequent_products(read_table(spark, data_dir, SALE_LINES))


def courier_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each courier's rating, controlling for restaurant effects."""
    return compute_adjusted_ratings(*read_tables(spark, data_dir, DELIVERIES, ORDERS))


def low_rating_model(
    spark: SparkSession, data_dir: str, cut_off: datetime = TRAINING_CUT_OFF
) -> DataFrame:
    """Train on orders before ``cut_off`` and predict the low-rating probability for the rest."""
    facts, orders = read_tables(spark, data_dir, DELIVERIES, ORDERS)
    model_path = make_scratch_path(spark, "model")
    return deliveries.backtest(
        deliveries.LOW_RATING_TASK, facts, orders, cut_off, model_path
    )


def delivery_time_model(
    spark: SparkSession, data_dir: str, cut_off: datetime = TRAINING_CUT_OFF
) -> DataFrame:
    """The expected delivery time of each order from ``cut_off`` on, learnt from earlier ones."""
    facts, orders = read_tables(spark, data_dir, DELIVERIES, ORDERS)
    model_path = make_scratch_path(spark, "model")
    return deliveries.backtest(
        deliveries.DELIVERY_TIME_TASK, facts, orders, cut_off, model_path
    )


def restaurant_orders_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Return forecast and actual closed orders per restaurant for two weeks from ``first_day``."""
    daily_df = forecast.daily_orders(
        *read_tables(spark, data_dir, ORDERS, RESTAURANTS, TIMESTAMPS)
    )
    return forecast.forecast_orders(daily_df, first_day)
