"""Reports on courier pay and platform margin."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.jobs import exports
from tiffin.plans import courier_pay, finance
from tiffin.plans.settlement import daily_report
from tiffin.queries.dry_run import read_sales, create_scratch_warehouse
from tiffin.sources.documents import parse_valid_page_documents
from tiffin.sources.inputs import read_table, read_tables
from tiffin.sources.runs import get_distinct_runs
from tiffin.tables import COURIERS, DELIVERIES, DELIVERY_PAGES, ORDERS


def reward_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize courier counts, pay and minimum-pay top-ups by month and tier."""
    return courier_pay.summarize_tiers(read_table(spark, data_dir, DELIVERIES))


def reward_tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month tier transitions, including couriers becoming active or inactive."""
    return courier_pay.count_tier_transitions(read_table(spark, data_dir, DELIVERIES))


def reward_next_tier_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many more five-star ratings each courier-month needed to reach the next tier."""
    return courier_pay.compute_next_tier_gaps(read_table(spark, data_dir, DELIVERIES))


def rating_range_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact of ratings outside the 1-5 range on courier pay."""
    return courier_pay.compute_rating_range_impact(
        read_table(spark, data_dir, DELIVERIES)
    )


def courier_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export pay statements with year-to-date totals to CSV and read them back."""
    warehouse = create_scratch_warehouse(spark, data_dir, DELIVERIES, COURIERS)
    exports.export_courier_statements(warehouse)
    return exports.read_courier_statements(warehouse)


def ledger_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate courier pay by courier and year, by month, by year and overall."""
    return courier_pay.build_ledger_rollup(read_table(spark, data_dir, DELIVERIES))


def ledger_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute run-to-run changes in monthly pay from late-arriving and corrected deliveries."""
    pages, facts, couriers = read_tables(
        spark, data_dir, DELIVERY_PAGES, DELIVERIES, COURIERS
    )
    return courier_pay.compute_restatements(
        parse_valid_page_documents(pages), get_distinct_runs(pages), facts, couriers
    )


def payout_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 2% of deliveries for manual audit, stratified by month and tier."""
    return courier_pay.sample_for_audit(read_table(spark, data_dir, DELIVERIES))


def month_cutoff_accruals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accruals for orders booked in one month and delivered in another."""
    return finance.compute_accruals(read_table(spark, data_dir, DELIVERIES))


def platform_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly margin as restaurant fees minus courier rewards."""
    report = daily_report(read_sales(spark, data_dir))
    return finance.margin(report, read_table(spark, data_dir, DELIVERIES))


def courier_cost_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate monthly courier rewards to restaurants, preserving totals to the cent."""
    return finance.allocate_courier_costs(
        *read_tables(spark, data_dir, DELIVERIES, ORDERS)
    )
