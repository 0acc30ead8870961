"""Settlement job: aggregate the sales facts into the daily restaurant report."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tiffin.plans import estimates, settlement
from tiffin.plans.settlement import BOOKED_AMOUNT_COLUMNS, Sales
from tiffin.session import run_concurrently
from tiffin.storage.scratch import materialize
from tiffin.storage.upsert import (
    UpsertCounts,
    apply_changes,
    find_target_partitions,
    plan_changes,
    upsert,
    with_deletions,
)
from tiffin.storage.warehouse import Warehouse
from tiffin.tables import DAILY_SKETCHES, SETTLEMENT_CORRECTIONS, SETTLEMENT_REPORT

log = logging.getLogger(__name__)


def settle(warehouse: Warehouse, sales: Sales) -> UpsertCounts:
    """Rebuild the report from all closed orders and merge it into the report table."""
    return merge_report(warehouse, settlement.daily_report(sales))


def merge_report(warehouse: Warehouse, report: DataFrame) -> UpsertCounts:
    """Upsert report rows on restaurant and date. Days that no longer have orders are retained."""
    with warehouse.transaction():
        has_rows = bool(warehouse.partitions(SETTLEMENT_REPORT))
        n_existing = warehouse.read(SETTLEMENT_REPORT).count() if has_rows else 0
        counts = upsert(warehouse, SETTLEMENT_REPORT, report)
    n_unmatched = n_existing - counts.updated - counts.unchanged
    log.info(
        "%s: %d stored rows left without a new version",
        SETTLEMENT_REPORT.name,
        n_unmatched,
    )
    return counts


def replace_report(warehouse: Warehouse, report: DataFrame) -> UpsertCounts:
    """Replace the stored report with ``report`` and record payout and fee corrections.

    Corrections are appended to those of earlier loads; a load with no changes appends none.
    """
    with warehouse.transaction():
        rows = with_deletions(
            SETTLEMENT_REPORT, report, warehouse.read(SETTLEMENT_REPORT)
        )
        planned = plan_changes(
            warehouse, SETTLEMENT_REPORT, rows, remember=BOOKED_AMOUNT_COLUMNS
        )
        changes = warehouse.hold(planned, "report-changes")
        corrections = settlement.compute_corrections(changes).withColumn(
            "_corrects_version", lit(warehouse.manifest.version)
        )
        counts, _ = run_concurrently(
            warehouse.spark,
            lambda: apply_changes(warehouse, SETTLEMENT_REPORT, changes),
            lambda: warehouse.write(SETTLEMENT_CORRECTIONS, corrections),
        )
    return counts


def settle_recent(warehouse: Warehouse, sales: Sales, since: datetime) -> DataFrame:
    """Recompute only the restaurant-days with orders at or after ``since``.

    Returns the recomputed rows with their ``action``. Other report partitions are neither read nor
    written; for date-level partition pruning, create the table as ``SETTLEMENT_REPORT_BY_DAY``.
    """
    with warehouse.transaction():
        # Materialize the orders so Spark knows their size. If they are small enough, it
        # broadcasts them to filter the sale lines instead of shuffling the lines.
        orders = warehouse.hold(
            settlement.get_orders_on_recent_dates(sales, since), "recent-orders"
        )
        planned = plan_changes(
            warehouse,
            SETTLEMENT_REPORT,
            settlement.build_report_for_affected_days(orders, sales, since),
            replaces="true",
            partitions=find_target_partitions(warehouse, SETTLEMENT_REPORT, orders),
        )
        changes = materialize(planned, "touched-days")
        apply_changes(warehouse, SETTLEMENT_REPORT, changes)
    return changes.select(*SETTLEMENT_REPORT.names, "action")


def store_daily_sketches(warehouse: Warehouse, sales: Sales) -> UpsertCounts:
    """Upsert mergeable sketches for each day in ``sales``, which must contain complete days."""
    return upsert(
        warehouse,
        DAILY_SKETCHES,
        estimates.build_daily_sketches(sales),
        replaces="true",
    )
