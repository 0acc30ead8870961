"""Queries over the order system and bonus system feeds."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.jobs import restaurants
from tiffin.jobs.loyalty import stage_accounts, stage_ranks
from tiffin.plans import loyalty
from tiffin.queries.dry_run import (
    run_with_restart,
    create_scratch_warehouse,
    with_load_action,
)
from tiffin.sources.inputs import read_table, read_tables
from tiffin.storage.warehouse import Warehouse
from tiffin.tables import (
    BONUS_RANK_FEED,
    BONUS_USER_FEED,
    ORDERS,
    PRODUCTS,
    RESTAURANT_FEED,
    RESTAURANTS,
    SALE_LINES,
    STAGED_ACCOUNTS,
    STAGED_RANKS,
    STAGED_RESTAURANTS,
    TIMESTAMPS,
    WORKFLOW_RUNS,
)


def stage_restaurants_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the restaurant feed incrementally by watermark and return the staging table."""
    warehouse = _create_warehouse_with_staged_restaurants(spark, data_dir)
    return warehouse.read(STAGED_RESTAURANTS).selectExpr(
        *STAGED_RESTAURANTS.business_names, "_received.run_ts AS loaded_run_ts"
    )


def workflow_load_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the restaurant feed and return each run's watermarks and row counts by outcome."""
    warehouse = _create_warehouse_with_staged_restaurants(spark, data_dir)
    return warehouse.read(WORKFLOW_RUNS)


def restaurant_dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the restaurant dimension from the feed and return it with each row's load action."""
    warehouse = create_scratch_warehouse(spark, data_dir, RESTAURANTS)
    before = warehouse.read(RESTAURANTS)
    restaurants.refresh_dimension(
        warehouse, read_table(spark, data_dir, RESTAURANT_FEED)
    )
    return with_load_action(
        warehouse.read(RESTAURANTS), before, "restaurant_name"
    ).select("stored_id", "restaurant_ext_id", "id", "restaurant_name", "action")


def product_dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from restaurant menus, retaining discontinued products."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    restaurants.refresh_products(
        warehouse, read_table(spark, data_dir, RESTAURANT_FEED)
    )
    return warehouse.read(PRODUCTS)


def stage_bonus_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load loyalty ranks, applying defaults and validation, and return the staging table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    stage_ranks(warehouse, read_table(spark, data_dir, BONUS_RANK_FEED))
    return warehouse.read(STAGED_RANKS).withColumnsRenamed(
        {"id": "rank_id", "name": "rank_name"}
    )


def stage_bonus_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load loyalty accounts with their customer IDs and return the staging table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    stage_accounts(warehouse, read_table(spark, data_dir, BONUS_USER_FEED))
    return warehouse.read(STAGED_ACCOUNTS).withColumnsRenamed(
        {"id": "user_id", "_times_received": "times_received"}
    )


def user_bonus_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a rank to each loyalty account based on the customer's total spend."""
    account_feed, rank_feed, orders, sale_lines = read_tables(
        spark, data_dir, BONUS_USER_FEED, BONUS_RANK_FEED, ORDERS, SALE_LINES
    )
    accounts = loyalty.get_current_accounts(account_feed)
    ranks = loyalty.get_current_ranks(rank_feed)
    return loyalty.assign_account_ranks(accounts, ranks, orders, sale_lines)


def user_bonus_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's bonus balance and the time it first went negative."""
    return loyalty.compute_bonus_balances(
        *read_tables(spark, data_dir, SALE_LINES, ORDERS, TIMESTAMPS)
    )


def _create_warehouse_with_staged_restaurants(
    spark: SparkSession, data_dir: str
) -> Warehouse:
    """Stage restaurants in a scratch warehouse, restarting halfway from the saved watermark."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    feed = read_table(spark, data_dir, RESTAURANT_FEED)
    run_with_restart(
        warehouse,
        feed,
        lambda target, until: restaurants.stage_restaurants(target, feed, until),
    )
    return warehouse
