"""Courier feed load jobs. They take parsed documents and accept runs in any order."""

from pyspark.sql import DataFrame

from tiffin.operators.rules import check
from tiffin.plans import couriers
from tiffin.session import run_concurrently
from tiffin.sources.documents import parse_courier_payloads
from tiffin.sources.runs import filter_by_run_range, get_latest_run
from tiffin.storage.quarantine import CONTENT, quarantine
from tiffin.storage.upsert import RECEIVED_LATER, UpsertCounts, upsert
from tiffin.storage.warehouse import Warehouse
from tiffin.tables import COURIER_NAMES, COURIERS, STAGED_COURIERS


def stage_couriers(warehouse: Warehouse, documents_df: DataFrame) -> UpsertCounts:
    """Upsert each courier's latest raw document into staging; quarantine those without an id."""
    latest_df = couriers.get_latest_documents(documents_df)
    checked_df = check(documents_df, couriers.STAGING_RULES)
    with warehouse.transaction():
        counts, _ = run_concurrently(
            warehouse.spark,
            lambda: upsert(
                warehouse, STAGED_COURIERS, latest_df, replaces=RECEIVED_LATER
            ),
            lambda: quarantine(
                warehouse, "stage_couriers", checked_df, "feed_id", same=CONTENT
            ),
        )
    return counts


def read_staged_courier_documents(warehouse: Warehouse) -> DataFrame:
    """Read the staged couriers as parsed documents, each with its staging ``id``."""
    staged_df = warehouse.read(STAGED_COURIERS).selectExpr(
        "id", "_received.arrival AS feed_id", "_received.run_ts", "payload", "_received"
    )
    return parse_courier_payloads(staged_df)


def load_dimension(warehouse: Warehouse, documents_df: DataFrame) -> UpsertCounts:
    """Upsert the courier dimension (SCD type 1), preserving ids; quarantine invalid documents."""
    latest_df = couriers.get_latest_names(documents_df)
    checked_df = check(documents_df, couriers.DIMENSION_RULES)
    with warehouse.transaction():
        counts, _ = run_concurrently(
            warehouse.spark,
            lambda: upsert(warehouse, COURIERS, latest_df, replaces=RECEIVED_LATER),
            lambda: quarantine(
                warehouse, "courier_dimension", checked_df, "feed_id", same=CONTENT
            ),
        )
    return counts


def get_courier_first_seen(warehouse: Warehouse, documents_df: DataFrame) -> DataFrame:
    """Return when each courier was first seen, reading only feed runs newer than the dimension."""
    dimension_df = warehouse.read(COURIERS)
    last_loaded_ts = get_latest_run(dimension_df.select("_received.run_ts"))
    return couriers.known_couriers(
        dimension_df, filter_by_run_range(documents_df, last_loaded_ts, None)
    )


def extend_name_history(warehouse: Warehouse, documents_df: DataFrame) -> UpsertCounts:
    """Upsert the name changes from a set of complete runs into the name history.

    Unlike the other loads, this requires new runs in chronological order because it only reads
    runs after the last recorded change. Reloading a run is therefore a no-op.
    """
    with warehouse.transaction():
        existing_df = warehouse.read(COURIER_NAMES)
        last_change_ts = get_latest_run(existing_df.selectExpr("valid_from AS run_ts"))
        history_df = couriers.update_name_history(
            filter_by_run_range(documents_df, last_change_ts, None), existing_df
        )
        return upsert(warehouse, COURIER_NAMES, history_df)
