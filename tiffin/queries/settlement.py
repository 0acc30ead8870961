"""Queries for the daily restaurant settlement report and its downstream reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tiffin.jobs import settlement as jobs
from tiffin.jobs.exports import export_restaurant_statements
from tiffin.plans import settlement
from tiffin.queries.dry_run import read_sales, create_scratch_warehouse
from tiffin.session import run_concurrently
from tiffin.storage.scratch import materialize
from tiffin.tables import (
    RESTAURANT_DAY,
    RESTAURANT_STATEMENTS,
    SETTLEMENT_CORRECTIONS,
    SETTLEMENT_REPORT,
    SETTLEMENT_REPORT_BY_DAY,
)

# Order statuses used to reconstruct the report as it was before any cancellations.
_BEFORE_CANCELLATIONS = (settlement.CLOSED, "CANCELLED")


def settlement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the settlement job and return each restaurant's daily totals, fee and payout."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    jobs.settle(warehouse, read_sales(spark, data_dir))
    return warehouse.read(SETTLEMENT_REPORT)


def settlement_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current report into the pre-cancellation report and flag stale rows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    sales = read_sales(spark, data_dir)
    pre_cancellation_report = settlement.daily_report(sales, _BEFORE_CANCELLATIONS)
    _, current_report = run_concurrently(
        spark,
        lambda: jobs.merge_report(warehouse, pre_cancellation_report),
        lambda: materialize(settlement.daily_report(sales), "report"),
    )
    jobs.merge_report(warehouse, current_report)
    current_keys = current_report.selectExpr(*RESTAURANT_DAY, "false AS stale")
    merged = warehouse.read(SETTLEMENT_REPORT).join(
        current_keys, list(RESTAURANT_DAY), "left"
    )
    return merged.fillna({"stale": True})


def settlement_replace_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the pre-cancellation report and return the resulting accounting corrections."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    sales = read_sales(spark, data_dir)
    jobs.merge_report(warehouse, settlement.daily_report(sales, _BEFORE_CANCELLATIONS))
    jobs.replace_report(warehouse, settlement.daily_report(sales))
    return warehouse.read(SETTLEMENT_CORRECTIONS).select(
        *SETTLEMENT_CORRECTIONS.business_names
    )


def settlement_incremental_refresh(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2024, 3, 30, 17)
) -> DataFrame:
    """Settle orders before ``since``, add the rest incrementally and return the affected rows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    sales = read_sales(spark, data_dir)
    warehouse.create(SETTLEMENT_REPORT_BY_DAY)
    jobs.settle(warehouse, settlement.filter_sales_before(sales, since))
    return jobs.settle_recent(warehouse, sales, since)


def restaurant_monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return monthly restaurant statements that reconcile with the daily report."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    export_restaurant_statements(
        warehouse, settlement.daily_report(read_sales(spark, data_dir))
    )
    return warehouse.read(RESTAURANT_STATEMENTS)


def restaurant_payout_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily payouts, carrying negative balances forward as debt."""
    return settlement.compute_payouts(
        settlement.daily_report(read_sales(spark, data_dir))
    )


def settlement_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all sales amounts by outcome: settled, or the reason for exclusion."""
    return settlement.summarize_exclusions(read_sales(spark, data_dir))


def restaurant_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by settled revenue for each restaurant and month."""
    return settlement.get_top_products(read_sales(spark, data_dir))
