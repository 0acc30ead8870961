"""Streaming aggregations over sale lines and delivery facts. Late data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, window
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions import pay
from tiffin.operators.joins import bloom_prefilter
from tiffin.plans import settlement
from tiffin.plans.settlement import Sales
from tiffin.session import run_concurrently, settings
from tiffin.storage.upsert import find_target_partitions, upsert
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming.runner import start
from tiffin.tables import (
    COUNTED_ORDERS,
    HOURLY_DELIVERIES,
    SETTLEMENT_REPORT,
    SETTLEMENT_REPORT_BY_DAY,
)

SLOW_THRESHOLD = "INTERVAL 60 MINUTES"


def start_settlement_stream(
    warehouse: Warehouse, sales: Sales, every: str | None = None
) -> StreamingQuery:
    """Upsert streaming ``sales.lines`` into the report. The stream must be its only writer.

    If the stream creates the report, it is partitioned by day and each micro-batch rewrites only
    the affected days. ``COUNTED_ORDERS`` prevents double-counting orders whose lines span batches.
    The other tables are snapshots taken at startup, so lines of orders that close later are left
    to the batch job.
    """

    def process_batch(target: Warehouse, lines_df: DataFrame) -> None:
        target.create(SETTLEMENT_REPORT_BY_DAY)
        orders_df = bloom_prefilter(
            sales.orders, lines_df.selectExpr("order_id AS id"), ["id"]
        )
        timestamps_df = bloom_prefilter(
            sales.timestamps, orders_df.selectExpr("timestamp_id AS id"), ["id"]
        )
        # Force sort-merge joins for the tables with one row per order. Spark estimates from file
        # sizes, and IDs compress so well that it would otherwise broadcast millions of them.
        batch_sales = Sales(
            lines_df,
            orders_df.hint("merge"),
            sales.restaurants,
            timestamps_df.hint("merge"),
        )
        order_totals_df = target.hold(
            settlement.get_orders_with_totals(batch_sales), "orders"
        )
        counted_partitions = find_target_partitions(
            target, COUNTED_ORDERS, order_totals_df
        )
        counted_df = target.read(COUNTED_ORDERS, counted_partitions).hint("merge")
        report_partitions = find_target_partitions(
            target, SETTLEMENT_REPORT, order_totals_df
        )
        report_df = settlement.merge_orders_into_report(
            target.read(SETTLEMENT_REPORT, report_partitions),
            order_totals_df,
            counted_df,
            sales.restaurants,
        )
        run_concurrently(
            target.spark,
            lambda: target.write(
                SETTLEMENT_REPORT, report_df, replacing=report_partitions
            ),
            lambda: target.write(
                COUNTED_ORDERS,
                order_totals_df.join(counted_df, "order_id", "left_anti"),
            ),
        )

    return start(warehouse, "settlement_report", sales.lines, process_batch, every)


def start_hourly_monitor(
    warehouse: Warehouse, facts: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Keep volume, takings, poor ratings and slow deliveries per sliding hour of delivery time."""
    metrics_df = (
        facts.groupBy(window("delivery_ts", "1 hour", "30 minutes"))
        .agg(
            count("*").alias("deliveries"),
            pay.total("order_sum").alias("orders_total_sum"),
            pay.total("tip_sum").alias("tips_sum"),
            expr(f"count_if({pay.RATE_IS_POOR}) AS low_ratings"),
            expr(f"count_if(delivery_ts > order_ts + {SLOW_THRESHOLD}) AS slow"),
        )
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .select(*HOURLY_DELIVERIES.names)
    )
    # State grows by only 48 rows a day regardless of input volume, so few partitions are needed.
    with settings(warehouse.spark, {"spark.sql.shuffle.partitions": "4"}):
        return start(
            warehouse,
            "hourly_deliveries",
            metrics_df,
            lambda target, batch_df: upsert(target, HOURLY_DELIVERIES, batch_df),
            every,
            output_mode="update",
        )
