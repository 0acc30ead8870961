"""Queries that check data integrity across the warehouse tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tiffin import tables
from tiffin.jobs import couriers, exports, ledger, loyalty, restaurants, settlement
from tiffin.plans import constraints, integrity
from tiffin.plans.settlement import SALES_TABLES
from tiffin.queries.dry_run import read_sales, create_scratch_warehouse
from tiffin.session import run_concurrently
from tiffin.sources.documents import parse_courier_documents
from tiffin.sources.inputs import read_table, read_tables
from tiffin.tables import (
    COURIERS,
    DELIVERIES,
    DELIVERY_PAGES,
    ORDERS,
    SALE_LINES,
    STAGED_DELIVERIES,
)


def warehouse_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the missing tables and return violation counts per table and constraint."""
    seed_tables = (STAGED_DELIVERIES, COURIERS, DELIVERIES, *SALES_TABLES)
    warehouse = create_scratch_warehouse(spark, data_dir, *seed_tables)
    read_input = partial(read_table, spark, data_dir)
    courier_docs = parse_courier_documents(read_input(tables.COURIER_FEED))
    with warehouse.transaction():
        run_concurrently(
            spark,
            lambda: couriers.stage_couriers(warehouse, courier_docs),
            lambda: restaurants.stage_restaurants(
                warehouse, read_input(tables.RESTAURANT_FEED)
            ),
            lambda: loyalty.stage_ranks(warehouse, read_input(tables.BONUS_RANK_FEED)),
            lambda: loyalty.stage_accounts(
                warehouse, read_input(tables.BONUS_USER_FEED)
            ),
            lambda: ledger.upsert_ledger(warehouse),
            lambda: settlement.settle(warehouse, read_sales(spark, data_dir)),
        )
    return constraints.build_constraint_report(warehouse.read)


def warehouse_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, dangling keys and unreferenced parent rows for each foreign key."""
    return constraints.build_foreign_key_report(partial(read_table, spark, data_dir))


def stage_core_drift(
    spark: SparkSession, data_dir: str, stage_start: datetime = datetime(2024, 1, 20)
) -> DataFrame:
    """Find staged corrections not yet loaded and facts retracted by the source."""
    staged, facts, couriers = read_tables(
        spark, data_dir, STAGED_DELIVERIES, DELIVERIES, COURIERS
    )
    return integrity.detect_stage_drift(staged, facts, couriers, stage_start)


def order_delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries included in courier payouts that do not reconcile with the order system."""
    return integrity.find_order_mismatches(
        *read_tables(spark, data_dir, DELIVERIES, ORDERS, SALE_LINES)
    )


def delivery_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with multiple delivery IDs and delivery IDs shared by multiple orders."""
    return integrity.find_key_conflicts(_read_key_links(spark, data_dir))


def delivery_key_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders linked by reused IDs into connected components, one per conflict case."""
    return integrity.cluster_key_conflicts(_read_key_links(spark, data_dir))


def delivery_documents_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the facts as feed documents that can rebuild staging, then read them back."""
    warehouse = create_scratch_warehouse(spark, data_dir, DELIVERIES, COURIERS)
    exports.export_deliveries(warehouse)
    return exports.read_exported_deliveries(warehouse)


def _read_key_links(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = read_tables(
        spark, data_dir, DELIVERIES, STAGED_DELIVERIES, DELIVERY_PAGES
    )
    return integrity.key_links(*sources)
