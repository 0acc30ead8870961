"""Match closed orders with their deliveries, regardless of arrival order.

Lateness is unbounded, so state cannot be evicted on either side. A stream-stream join would keep
the full history on the executors and could not split a hot key. Instead, both sides are buffered in
a state table partitioned by day, and each micro-batch is joined with only the affected partitions.
"""

from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, expr, unix_date
from pyspark.sql.streaming import StreamingQuery

from tiffin.operators.joins import bloom_prefilter
from tiffin.plans.settlement import IS_CLOSED, join_order_timestamps
from tiffin.session import run_concurrently, settings
from tiffin.storage.upsert import find_target_partitions
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming.runner import start
from tiffin.tables import MATCH_SIDES, ORDER_MATCHES

# A delivery matches if it falls within this interval after the order time, both bounds inclusive.
MATCH_WINDOW = "INTERVAL 3 HOURS"

_JOIN_KEY = ["order_key", "order_day"]


def start_order_matching(
    warehouse: Warehouse,
    orders: DataFrame,
    facts: DataFrame,
    timestamps: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append each closed order and its delivery to ``ORDER_MATCHES`` once both have arrived."""

    def process_batch(target: Warehouse, batch_df: DataFrame) -> None:
        # Materialize the batch, or every use would re-read both sources regardless of projection.
        batch_df = target.hold(
            batch_df.filter(f"{IS_CLOSED} OR delivery_id IS NOT NULL"), "batch"
        )
        incoming_df, days_df = _materialize_with_days(
            target, _build_join_sides(batch_df, timestamps)
        )
        state_partitions = find_target_partitions(target, MATCH_SIDES, days_df)
        state_df = target.read(MATCH_SIDES, state_partitions)
        # Join new orders to new and buffered deliveries, and new deliveries to buffered orders.
        new_df = (
            incoming_df
            if state_partitions
            else incoming_df.filter("dm_order_id IS NOT NULL")
        )
        candidates_df = state_df.unionByName(
            incoming_df.filter("delivery_id IS NOT NULL")
        )
        with _double_shuffle_partitions(new_df.sparkSession):
            run_concurrently(
                target.spark,
                lambda: target.write(
                    ORDER_MATCHES, _match_orders_and_deliveries(new_df, candidates_df)
                ),
                lambda: target.write(MATCH_SIDES, incoming_df),
            )

    deliveries_df = facts.selectExpr(
        "order_id AS order_key", "delivery_id", "courier_id", "delivery_ts"
    )
    combined_df = orders.drop("order_user_id").unionByName(
        deliveries_df, allowMissingColumns=True
    )
    return start(
        warehouse,
        "order_matches",
        combined_df.filter("order_key IS NOT NULL"),
        process_batch,
        every,
    )


def _build_join_sides(batch_df: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Union closed orders, keyed by order day, with deliveries exploded by candidate order day."""
    order_times_df = bloom_prefilter(
        timestamps, batch_df.filter(IS_CLOSED).selectExpr("timestamp_id AS id"), ["id"]
    )
    closed_orders_df = join_order_timestamps(
        batch_df, order_times_df.filter("ts IS NOT NULL")
    ).selectExpr(
        "order_key",
        "date(ts) AS order_day",
        "order_id AS dm_order_id",
        "restaurant_id",
        "ts AS ordered_ts",
    )
    order_days_expr = (
        f"array_distinct(array(date(delivery_ts - {MATCH_WINDOW}), date(delivery_ts)))"
    )
    deliveries_df = batch_df.filter("delivery_id IS NOT NULL").selectExpr(
        "order_key",
        f"explode({order_days_expr}) AS order_day",
        "delivery_id",
        "courier_id",
        "delivery_ts",
    )
    return closed_orders_df.unionByName(deliveries_df, allowMissingColumns=True)


def _materialize_with_days(
    target: Warehouse, df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize ``df`` and return it with the distinct order days observed during the write."""
    observation = Observation()
    df = df.observe(observation, collect_set(unix_date("order_day")).alias("days"))
    materialized_df = target.hold(df, "arrived")
    days_table = pa.table({"order_day": pa.array(observation.get["days"], pa.date32())})
    return materialized_df, target.spark.createDataFrame(days_table)


def _match_orders_and_deliveries(
    new_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Join new orders to candidate deliveries, and new deliveries to candidate orders.

    The record type is part of the join key, so a single join covers both directions and scans
    each table once.
    """
    columns = [
        *_JOIN_KEY,
        "dm_order_id",
        "delivery_id",
        "coalesce(restaurant_id, courier_id) AS party_id",
        "coalesce(ordered_ts, delivery_ts) AS ts",
    ]
    key_conditions = [expr(f"new.{name} = partner.{name}") for name in _JOIN_KEY]
    is_order = "(new.delivery_id IS NULL)"
    is_opposite_side = expr(f"{is_order} = (partner.delivery_id IS NOT NULL)")
    return (
        new_df.selectExpr(*columns)
        .alias("new")
        .join(
            candidates_df.selectExpr(*columns).alias("partner"),
            [*key_conditions, is_opposite_side],
        )
        .selectExpr(
            "coalesce(new.dm_order_id, partner.dm_order_id) AS dm_order_id",
            "coalesce(new.delivery_id, partner.delivery_id) AS delivery_id",
            f"IF({is_order}, new.party_id, partner.party_id) AS restaurant_id",
            f"IF({is_order}, partner.party_id, new.party_id) AS courier_id",
            f"IF({is_order}, new.ts, partner.ts) AS ordered_ts",
            f"IF({is_order}, partner.ts, new.ts) AS delivery_ts",
        )
        .filter("dm_order_id IS NOT NULL")
        .filter(f"delivery_ts BETWEEN ordered_ts AND ordered_ts + {MATCH_WINDOW}")
    )


def _double_shuffle_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily double shuffle partitions so the bidirectional join keeps the usual task size."""
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    num_partitions = spark.conf.get(conf_key, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    return settings(spark, {conf_key: str(2 * int(num_partitions))})
