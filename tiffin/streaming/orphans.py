"""Buffer orphan deliveries until their late-arriving courier is listed, instead of dropping them.

``HELD_DELIVERIES`` tracks each delivery that arrived before its courier was listed, as ``waiting``
or ``released``. ``RELEASED_DELIVERIES`` contains the latter with their payloads, ready to load.
Other delivery records whose courier is missing from the dimension are only appended to
``TIMELY_SIGHTINGS``, which is read if a late batch reveals an earlier arrival of such a delivery.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tiffin.operators.joins import bloom_semi_join, skew_join
from tiffin.operators.latest import get_latest_by_key
from tiffin.plans.couriers import get_first_listings
from tiffin.session import run_concurrently
from tiffin.sources.documents import (
    VALID_DELIVERY,
    parse_courier_documents,
    parse_page_documents,
)
from tiffin.storage.upsert import (
    apply_changes,
    find_partitions_with_keys,
    plan_changes,
    upsert,
)
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming.runner import start
from tiffin.tables import (
    COURIER_FEED,
    COURIER_LISTINGS,
    DELETE,
    DELIVERY_PAGES,
    HELD_DELIVERIES,
    RELEASED_DELIVERIES,
    TIMELY_SIGHTINGS,
    Table,
)

_PAIR_KEY = list(HELD_DELIVERIES.key)
_OBSERVATION_COLUMNS = (*_PAIR_KEY, "first_run_ts", "order_sum", "payload", "_received")
_UPDATE_CONDITION = """
    new.first_run_ts <> stored.first_run_ts OR new._received <> stored._received
    OR new.status <> stored.status OR new.released_run_ts <> stored.released_run_ts"""


def start_orphan_release(
    warehouse: Warehouse,
    pages: DataFrame,
    courier_feed: DataFrame,
    dimension: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Process both feeds as one stream, skipping deliveries by couriers in static ``dimension``."""
    known_couriers_df = dimension.select("courier_ext_id")

    def process_batch(target: Warehouse, batch_df: DataFrame) -> None:
        couriers_df = parse_courier_documents(
            batch_df.filter("feed_id IS NOT NULL").select(*COURIER_FEED.names)
        )
        deliveries_df = parse_page_documents(
            batch_df.filter("page_id IS NOT NULL").select(*DELIVERY_PAGES.names),
            payload=True,
        )
        unmatched_df = (
            deliveries_df.filter(VALID_DELIVERY)
            .join(known_couriers_df, "courier_ext_id", "left_anti")
            .withColumnRenamed("run_ts", "first_run_ts")
            .select(*_OBSERVATION_COLUMNS)
        )
        materialized_dfs = run_concurrently(
            target.spark,
            lambda: target.hold(unmatched_df, "sightings"),
            lambda: _update_listings(target, get_first_listings(couriers_df)),
        )
        _update_held_deliveries(target, *materialized_dfs)

    combined_df = pages.unionByName(courier_feed, allowMissingColumns=True)
    return start(warehouse, "orphan_release", combined_df, process_batch, every)


def read_orphans(warehouse: Warehouse) -> DataFrame:
    """Return deliveries that arrived before their courier was listed, both released and waiting."""
    return warehouse.read(HELD_DELIVERIES).drop("payload", "_received")


def _update_listings(warehouse: Warehouse, listings_df: DataFrame) -> DataFrame:
    """Upsert each courier's earliest listing and return the inserted or updated rows."""
    is_earlier = "new.known_from < stored.known_from"
    planned_df = plan_changes(
        warehouse, COURIER_LISTINGS, listings_df, replaces=is_earlier
    )
    changes_df = warehouse.hold(planned_df, "listings")
    apply_changes(warehouse, COURIER_LISTINGS, changes_df)
    return changes_df.filter("action <> 'unchanged'")


def _update_held_deliveries(
    warehouse: Warehouse, unmatched_df: DataFrame, listing_changes_df: DataFrame
) -> None:
    """Update the status of the batch's delivery-courier pairs and orphans whose listing changed."""
    orphans_df = warehouse.read(HELD_DELIVERIES)
    listings_df = warehouse.read(COURIER_LISTINGS)
    history_dfs = [
        bloom_semi_join(orphans_df, unmatched_df, _PAIR_KEY),
        bloom_semi_join(orphans_df, listing_changes_df, ["courier_ext_id"]),
    ]
    late_listed_df = skew_join(unmatched_df, listings_df, ["courier_ext_id"]).filter(
        "known_from > first_run_ts"
    )
    if warehouse.partitions(TIMELY_SIGHTINGS) and not late_listed_df.isEmpty():
        history_dfs.append(
            bloom_semi_join(warehouse.read(TIMELY_SIGHTINGS), late_listed_df, _PAIR_KEY)
        )
    observations_df = reduce(
        DataFrame.union,
        (df.select(*_OBSERVATION_COLUMNS) for df in history_dfs),
        unmatched_df,
    )
    status_df = warehouse.hold(
        _resolve_orphan_status(observations_df, listings_df), "decided"
    )

    def sync_table(table: Table, condition: str) -> None:
        source_df = status_df.withColumn(DELETE, ~expr(condition))
        partitions = find_partitions_with_keys(warehouse, table, status_df)
        upsert(
            warehouse,
            table,
            source_df,
            replaces=_UPDATE_CONDITION,
            partitions=partitions,
        )

    run_concurrently(
        warehouse.spark,
        lambda: sync_table(HELD_DELIVERIES, "status <> 'on_time'"),
        lambda: sync_table(RELEASED_DELIVERIES, "status = 'released'"),
        lambda: warehouse.write(
            TIMELY_SIGHTINGS, status_df.filter("status = 'on_time'")
        ),
    )


def _resolve_orphan_status(
    observations_df: DataFrame, listings_df: DataFrame
) -> DataFrame:
    latest_df = get_latest_by_key(
        observations_df,
        _PAIR_KEY,
        ["_received"],
        F.min("first_run_ts").alias("earliest"),
    )
    return latest_df.join(listings_df, "courier_ext_id", "left").selectExpr(
        *_PAIR_KEY,
        "earliest AS first_run_ts",
        "IF(known_from > earliest, known_from, NULL) AS released_run_ts",
        """CASE WHEN known_from IS NULL THEN 'waiting'
                WHEN known_from > earliest THEN 'released'
                ELSE 'on_time' END AS status""",
        "order_sum",
        "payload",
        "_received",
    )
