"""Queries that replay the input tables through a streaming job and return its final output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tiffin.plans.staging import typed_stage
from tiffin.queries.dry_run import (
    read_known_couriers,
    read_sales,
    replay,
    create_scratch_warehouse,
    with_load_action,
)
from tiffin.sources.inputs import read_table
from tiffin.streaming import facts, feeds
from tiffin.streaming.matching import start_order_matching
from tiffin.streaming.orphans import read_orphans, start_orphan_release
from tiffin.tables import (
    COURIER_FEED,
    COURIERS,
    DELIVERIES,
    DELIVERY_PAGES,
    DELIVERY_VERSIONS,
    HOURLY_DELIVERIES,
    LEDGER,
    ORDER_MATCHES,
    ORDERS,
    SALE_LINES,
    SETTLEMENT_REPORT,
    STAGED_DELIVERIES,
    TIMESTAMPS,
)


def stream_courier_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the courier dimension from the courier feed stream and return it."""
    warehouse = create_scratch_warehouse(spark, data_dir, COURIERS)
    before = warehouse.read(COURIERS)
    replay(
        spark,
        data_dir,
        [COURIER_FEED],
        partial(feeds.start_courier_dimension, warehouse),
    )
    return with_load_action(
        warehouse.read(COURIERS), before, "courier_name"
    ).selectExpr(
        "courier_ext_id",
        "id",
        "stored_id",
        "courier_name",
        "_received.run_ts AS last_run_ts",
    )


def stream_stage_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the delivery staging table from the page stream and return it."""
    warehouse = create_scratch_warehouse(spark, data_dir, STAGED_DELIVERIES)
    known_couriers = read_known_couriers(spark, data_dir)
    job = partial(feeds.start_delivery_stage, warehouse, known=lambda: known_couriers)
    replay(spark, data_dir, [DELIVERY_PAGES], job)
    return typed_stage(warehouse.read(STAGED_DELIVERIES))


def stream_courier_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ledger from the page stream, handling orders whose courier or month changes."""
    warehouse = create_scratch_warehouse(spark, data_dir, DELIVERIES, COURIERS)
    replay(
        spark,
        data_dir,
        [DELIVERY_PAGES],
        partial(feeds.start_courier_ledger, warehouse),
    )
    return warehouse.read(LEDGER).drop("id", "courier_name")


def stream_new_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the heavily overlapping pages, emitting each distinct delivery version once."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    replay(
        spark, data_dir, [DELIVERY_PAGES], partial(feeds.start_new_versions, warehouse)
    )
    return warehouse.read(DELIVERY_VERSIONS)


def stream_release_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries that arrived before their courier record, marked released or waiting."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    job = partial(
        start_orphan_release, warehouse, dimension=read_table(spark, data_dir, COURIERS)
    )
    replay(spark, data_dir, [DELIVERY_PAGES, COURIER_FEED], job)
    return read_orphans(warehouse)


def stream_settlement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the settlement report incrementally from the stream of sale lines."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    sales = read_sales(spark, data_dir)
    replay(
        spark,
        data_dir,
        [SALE_LINES],
        lambda lines: facts.start_settlement_stream(
            warehouse, sales._replace(lines=lines)
        ),
    )
    return warehouse.read(SETTLEMENT_REPORT)


def stream_hourly_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery counts, revenue and low ratings over sliding one-hour windows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    replay(
        spark, data_dir, [DELIVERIES], partial(facts.start_hourly_monitor, warehouse)
    )
    return warehouse.read(HOURLY_DELIVERIES)


def stream_order_delivery_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the streams of closed orders and deliveries, regardless of arrival order."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    timestamps = read_table(spark, data_dir, TIMESTAMPS)
    job = partial(start_order_matching, warehouse, timestamps=timestamps)
    replay(spark, data_dir, [ORDERS, DELIVERIES], job)
    return warehouse.read(ORDER_MATCHES)
