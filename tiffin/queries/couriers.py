"""Queries on the courier feed and courier activity."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.jobs import couriers as jobs
from tiffin.plans import courier_work
from tiffin.plans.couriers import count_roster_changes
from tiffin.queries.dry_run import (
    create_scratch_warehouse,
    round_trip_through_landing,
    with_load_action,
)
from tiffin.sources.documents import parse_courier_documents
from tiffin.sources.inputs import read_table, read_tables
from tiffin.sources.runs import get_distinct_runs
from tiffin.tables import COURIER_FEED, COURIER_NAMES, COURIERS, DELIVERIES


def stage_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all landed courier rosters and return the latest raw document for each courier."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    feed = round_trip_through_landing(spark, data_dir, COURIER_FEED)
    jobs.stage_couriers(warehouse, parse_courier_documents(feed))
    return jobs.read_staged_courier_documents(warehouse).selectExpr(
        "courier_ext_id", "id", "payload", "courier_name", "run_ts AS last_run_ts"
    )


def load_courier_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into the courier dimension and return each row with its load action."""
    warehouse = create_scratch_warehouse(spark, data_dir, COURIERS)
    before = warehouse.read(COURIERS)
    jobs.load_dimension(
        warehouse, parse_courier_documents(read_table(spark, data_dir, COURIER_FEED))
    )
    return _build_dimension_load_result(warehouse.read(COURIERS), before)


def courier_dimension_from_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the feed, then load the dimension from staging only, simulating an unavailable feed."""
    warehouse = create_scratch_warehouse(spark, data_dir, COURIERS)
    before = warehouse.read(COURIERS)
    jobs.stage_couriers(
        warehouse, parse_courier_documents(read_table(spark, data_dir, COURIER_FEED))
    )
    jobs.load_dimension(warehouse, jobs.read_staged_courier_documents(warehouse))
    return _build_dimension_load_result(warehouse.read(COURIERS), before)


def courier_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each courier's name history (SCD Type 2) for use in historical statements."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    feed = read_table(spark, data_dir, COURIER_FEED)
    jobs.extend_name_history(warehouse, parse_courier_documents(feed))
    return warehouse.read(COURIER_NAMES)


def courier_roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the couriers who joined, returned, left or were renamed between consecutive rosters."""
    feed = read_table(spark, data_dir, COURIER_FEED)
    return count_roster_changes(parse_courier_documents(feed), get_distinct_runs(feed))


def courier_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated couriers per month, among those with at least five ratings."""
    return courier_work.build_leaderboard(
        *read_tables(spark, data_dir, DELIVERIES, COURIERS)
    )


def delivery_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact median and 90th-percentile delivery time per courier and month."""
    return courier_work.compute_duration_percentiles(
        read_table(spark, data_dir, DELIVERIES)
    )


def courier_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize deliveries into shifts, split at gaps over two hours, with order and tip totals."""
    return courier_work.sessionize_shifts(read_table(spark, data_dir, DELIVERIES))


def _build_dimension_load_result(after: DataFrame, before: DataFrame) -> DataFrame:
    return with_load_action(after, before, "courier_name").select(
        "courier_ext_id", "id", "stored_id", "courier_name", "action"
    )
