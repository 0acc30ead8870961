"""Queries that read and audit the paginated delivery feed."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.jobs import staging
from tiffin.jobs.orphans import quarantine_orphans, restage_orphans
from tiffin.plans import delivery_history, feed_audits
from tiffin.plans.staging import typed_stage
from tiffin.queries.dry_run import (
    read_known_couriers,
    create_scratch_warehouse,
    round_trip_through_landing,
)
from tiffin.sources.documents import ALL_FIELDS, VALID_DELIVERY, parse_page_documents
from tiffin.sources.inputs import read_table, read_tables
from tiffin.sources.paging import paging_audit
from tiffin.sources.runs import get_distinct_runs
from tiffin.storage.warehouse import Warehouse
from tiffin.tables import (
    DELIVERY_PAGES,
    ORDERS,
    ORPHANS,
    STAGED_DELIVERIES,
    TIMESTAMPS,
    Table,
)


def delivery_files_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed pages into one typed row per document and quarantine malformed pages."""
    pages = round_trip_through_landing(spark, data_dir, DELIVERY_PAGES)
    staging.quarantine_broken_pages(create_scratch_warehouse(spark, data_dir), pages)
    return parse_page_documents(pages).selectExpr(
        "page_id", "doc_index", "run_ts", *ALL_FIELDS, f"{VALID_DELIVERY} AS is_valid"
    )


def delivery_paged_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents from each complete paginated fetch, in read order."""
    pages = read_table(spark, data_dir, DELIVERY_PAGES)
    fields = ["delivery_id", "order_id", "delivery_ts"]
    return staging.read_whole_fetches(
        create_scratch_warehouse(spark, data_dir), pages, fields
    )


def delivery_paging_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fetch's completeness and its malformed, duplicate and missing page counts."""
    return paging_audit(read_table(spark, data_dir, DELIVERY_PAGES))


def extraction_window_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents inside and outside each run's seven-day extraction window."""
    return feed_audits.audit_extraction_windows(
        read_table(spark, data_dir, DELIVERY_PAGES)
    )


def extraction_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between consecutive extraction windows and count the closed orders in each."""
    pages, orders, timestamps = read_tables(
        spark, data_dir, DELIVERY_PAGES, ORDERS, TIMESTAMPS
    )
    return feed_audits.find_coverage_gaps(get_distinct_runs(pages), orders, timestamps)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in each run to detect schema drift."""
    return feed_audits.detect_schema_drift(read_table(spark, data_dir, DELIVERY_PAGES))


def feed_quality_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that violate each data quality rule, per run."""
    pages = read_table(spark, data_dir, DELIVERY_PAGES)
    return feed_audits.summarize_quality_by_run(
        pages, read_known_couriers(spark, data_dir)
    )


def delivery_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each delivery in the feed."""
    return delivery_history.get_latest_versions(
        read_table(spark, data_dir, DELIVERY_PAGES)
    )


def delivery_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change log of delivery corrections, ignoring records resent unchanged."""
    return delivery_history.build_change_log(
        read_table(spark, data_dir, DELIVERY_PAGES)
    )


def retracted_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries dropped from the feed early that would remain payable in the fact table."""
    return delivery_history.find_retractions(
        read_table(spark, data_dir, DELIVERY_PAGES)
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's arrival lag to check whether the extraction window is long enough."""
    return delivery_history.compute_arrival_lags(
        read_table(spark, data_dir, DELIVERY_PAGES)
    )


def orphan_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine deliveries skipped due to an unknown courier and return their current status."""
    return (
        _create_warehouse_with_orphans(spark, data_dir)
        .read(ORPHANS)
        .drop("payload", "_received")
    )


def restage_orphan_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge orphan deliveries with late-arriving courier records into staging, unless retracted."""
    warehouse = _create_warehouse_with_orphans(spark, data_dir, STAGED_DELIVERIES)
    restage_orphans(warehouse, read_table(spark, data_dir, DELIVERY_PAGES))
    return typed_stage(warehouse.read(STAGED_DELIVERIES))


def _create_warehouse_with_orphans(
    spark: SparkSession, data_dir: str, *stored: Table
) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, data_dir, *stored)
    pages = read_table(spark, data_dir, DELIVERY_PAGES)
    quarantine_orphans(warehouse, pages, read_known_couriers(spark, data_dir))
    return warehouse
