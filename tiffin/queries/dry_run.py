"""Shared query helpers: scratch warehouse setup, common input readers and streaming replay."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, monotonically_increasing_id, pmod
from pyspark.sql.streaming import StreamingQuery

from tiffin.plans.couriers import known_couriers
from tiffin.plans.settlement import SALES_TABLES, Sales
from tiffin.session import run_concurrently
from tiffin.sources.documents import parse_courier_documents
from tiffin.sources.inputs import read_table, read_tables, get_table_location
from tiffin.sources.landing import write_landing, read_landing, read_landing_stream
from tiffin.storage.files import Folder
from tiffin.storage.scratch import materialize, make_scratch_path
from tiffin.storage.warehouse import Warehouse
from tiffin.tables import COURIER_FEED, COURIERS, Table

REPLAY_BATCHES = 3


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *seed_tables: Table
) -> Warehouse:
    """Create a scratch warehouse seeded with the given input tables, without copying their data."""
    warehouse = Warehouse(spark, make_scratch_path(spark, "warehouse"))
    with warehouse.transaction():
        for table in seed_tables:
            warehouse.adopt(table, get_table_location(data_dir, table))
    return warehouse


def run_with_restart(
    warehouse: Warehouse,
    feed: DataFrame,
    job: Callable[[Warehouse, datetime | None], object],
) -> None:
    """Run ``job(warehouse, until)`` to the feed's ``run_ts`` midpoint, then restart to finish."""
    min_run_ts, max_run_ts = feed.agg(F.min("run_ts"), F.max("run_ts")).first()
    if min_run_ts is not None:
        job(warehouse, min_run_ts + (max_run_ts - min_run_ts) / 2)
        job(Warehouse(warehouse.spark, warehouse.root), None)


def read_sales(spark: SparkSession, data_dir: str) -> Sales:
    """Read the sales fact table and its dimensions."""
    return Sales(*read_tables(spark, data_dir, *SALES_TABLES))


def read_known_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each courier in the dimension or feed with the time it first became known."""
    dimension, feed = read_tables(spark, data_dir, COURIERS, COURIER_FEED)
    return materialize(
        known_couriers(dimension, parse_courier_documents(feed)), "known-couriers"
    )


def round_trip_through_landing(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    """Write a feed table to a landing directory as JSON and read it back."""
    landing_path = make_scratch_path(spark, "landing")
    write_landing(read_table(spark, data_dir, table), landing_path)
    return read_landing(spark, landing_path, table)


def replay(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[Table],
    start_query: Callable[..., StreamingQuery],
) -> None:
    """Replay full tables, unchanged, through the streaming job from ``start_query(*streams)``.

    Rows are split into ``REPLAY_BATCHES`` batches regardless of event time. To simulate scheduled
    runs, the job starts after each batch lands, resumes from its checkpoint and terminates.
    """
    folder = Folder(spark, make_scratch_path(spark, "replay"))

    def write_batches(table: Table) -> None:
        batch_id = pmod(monotonically_increasing_id(), lit(REPLAY_BATCHES))
        batched_df = read_table(spark, data_dir, table).withColumn("batch", batch_id)
        batched_df.write.partitionBy("batch").parquet(f"{folder.location}/{table.name}")

    run_concurrently(spark, *(partial(write_batches, table) for table in tables))
    streams = [
        read_landing_stream(
            spark, f"{folder.location}/{table.name}/landed-*", table, "parquet"
        )
        for table in tables
    ]
    for batch_id in range(REPLAY_BATCHES):
        for table in tables:
            if folder.exists(f"{table.name}/batch={batch_id}"):
                folder.move(
                    f"{table.name}/batch={batch_id}", f"{table.name}/landed-{batch_id}"
                )
        start_query(*streams).awaitTermination()


def with_load_action(
    after_df: DataFrame, before_df: DataFrame, name_column: str
) -> DataFrame:
    """Add ``stored_id`` and ``action`` to a dimension by diffing ``name_column`` across a load."""
    existing_df = before_df.selectExpr(
        "id", "id AS stored_id", f"{name_column} AS stored_name"
    )
    action_sql = f"""CASE WHEN stored_id IS NULL THEN 'inserted'
                      WHEN {name_column} <=> stored_name THEN 'kept'
                      ELSE 'updated' END"""
    return after_df.join(existing_df, "id", "left").withColumn(
        "action", expr(action_sql)
    )
