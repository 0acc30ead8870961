"""Cross-table reconciliation and key integrity checks for the warehouse."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, when

from tiffin.functions.pay import from_cents, to_money
from tiffin.functions.times import moment
from tiffin.operators.components import connected_components
from tiffin.operators.joins import skew_join
from tiffin.plans.delivery_history import MUTABLE_FIELDS, changed_fields
from tiffin.plans.settlement import IS_CLOSED, aggregate_order_totals
from tiffin.sources.documents import (
    VALID_DELIVERY,
    parse_page_documents,
    parse_delivery_payloads,
)
from tiffin.storage.scratch import materialize


def detect_stage_drift(
    staged: DataFrame, facts: DataFrame, couriers: DataFrame, stage_start: datetime
) -> DataFrame:
    """Find deliveries that differ between the staging and fact tables.

    Facts delivered before ``stage_start`` are not expected in staging. Deliveries whose staged
    document is invalid are excluded from the comparison.
    """
    fields_struct = f"struct({', '.join(MUTABLE_FIELDS)})"
    documents = parse_delivery_payloads(
        staged.withColumnRenamed("delivery_id", "staged_id")
    ).selectExpr(
        "staged_id AS delivery_id",
        f"{VALID_DELIVERY} AS valid",
        f"{fields_struct} AS staged",
    )
    external_ids = couriers.selectExpr("id AS courier_id", "courier_ext_id")
    stored = facts.join(external_ids, "courier_id", "left").selectExpr(
        "delivery_id", f"{fields_struct} AS stored"
    )
    in_staged_period = col("stored.delivery_ts") >= moment(stage_start)
    status = (
        when(col("valid").isNull() & in_staged_period, "core_only")
        .when(expr("valid AND stored IS NULL"), "stage_only")
        .when(expr("valid AND staged <> stored"), "different")
    )
    differences = when(col("status") == "different", changed_fields("stored", "staged"))
    return (
        documents.join(stored, "delivery_id", "full")
        .withColumn("status", status)
        .filter("status IS NOT NULL")
        .select("delivery_id", "status", differences.alias("changed_fields"))
    )


def find_order_mismatches(
    facts: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Find deliveries that do not reconcile with the order system, with the first failed check."""
    orders_with_totals = orders.join(
        aggregate_order_totals(lines).withColumnRenamed("order_id", "id"), "id", "left"
    )
    order_stats = orders_with_totals.groupBy(col("order_key").alias("order_id")).agg(
        count("*").alias("orders"),
        expr(f"count_if({IS_CLOSED}) AS closed"),
        from_cents("IF(count(*) = 1, max(total_sum_cents), NULL)").alias("lines_sum"),
    )
    issue = """CASE WHEN orders IS NULL THEN 'no_order'
                    WHEN orders > 1 THEN 'several_orders'
                    WHEN closed = 0 THEN 'not_closed'
                    WHEN lines_sum IS NULL THEN 'no_amount'
                    WHEN lines_sum <> order_sum THEN 'sum_differs' END AS issue"""
    difference = to_money("order_sum - lines_sum").alias("difference")
    return (
        facts.join(order_stats, "order_id", "left")
        .select(
            "order_id", "courier_id", expr(issue), "order_sum", "lines_sum", difference
        )
        .filter("issue IS NOT NULL")
    )


def key_links(facts: DataFrame, staged: DataFrame, pages: DataFrame) -> DataFrame:
    """Return distinct order and delivery id pairs from all inputs, flagging those in ``facts``."""
    key_columns = ["order_id", "delivery_id"]
    source_pairs = [
        facts.selectExpr(*key_columns, "true AS is_stored"),
        parse_delivery_payloads(staged.select("payload"), key_columns).selectExpr(
            *key_columns, "false"
        ),
        parse_page_documents(pages, key_columns).selectExpr(*key_columns, "false"),
    ]
    non_null_pairs = reduce(DataFrame.union, source_pairs).dropna(subset=key_columns)
    return non_null_pairs.groupBy(*key_columns).agg(
        bool_or("is_stored").alias("is_stored")
    )


def find_key_conflicts(links: DataFrame) -> DataFrame:
    """Find orders with multiple delivery ids and delivery ids with multiple orders."""
    bidirectional_links = links.selectExpr(
        "is_stored",
        """stack(2, 'order_id', order_id, delivery_id,
                    'delivery_id', delivery_id, order_id) AS (key_name, key_value, partner)""",
    )
    return (
        bidirectional_links.groupBy("key_name", "key_value")
        .agg(
            count("*").alias("partners"),
            F.min("partner").alias("min_partner"),
            F.max("partner").alias("max_partner"),
            bool_or("is_stored").alias("is_stored"),
        )
        .filter("partners > 1")
    )


def cluster_key_conflicts(links: DataFrame) -> DataFrame:
    """Group orders with key conflicts into connected components to be repaired together.

    Each delivery id is represented by its minimum order id, its *owner*. Only delivery ids shared
    by multiple orders produce edges, so the conflict-free majority of the data never enters the
    iterative connected components step.
    """
    links = materialize(links.select("order_id", "delivery_id"), "key-links")
    owners = links.groupBy("delivery_id").agg(
        F.min("order_id").alias("owner"), count("*").alias("orders")
    )
    shared_links = skew_join(
        links, owners.filter("orders > 1"), ["delivery_id"], "inner"
    )
    edges = materialize(
        shared_links.filter("order_id <> owner").select("order_id", "owner"),
        "key-edges",
    )
    components = connected_components(edges, "order_id", "owner")

    # An order owns all of its delivery ids except those with an edge to another owner.
    ownership_deltas = links.selectExpr("order_id", "1 AS claim").union(
        edges.selectExpr("order_id", "-1")
    )
    members = (
        ownership_deltas.groupBy("order_id")
        .agg(F.sum("claim").alias("owned"))
        .join(components.withColumnRenamed("node", "order_id"), "order_id", "left")
        .filter("component IS NOT NULL OR owned > 1")
        .selectExpr("order_id", "coalesce(component, order_id) AS cluster_id", "owned")
    )
    members = materialize(members, "cluster-members")
    cluster_sizes = members.groupBy("cluster_id").agg(
        count("*").alias("cluster_orders"), F.sum("owned").alias("cluster_deliveries")
    )
    return skew_join(members, cluster_sizes, ["cluster_id"], "inner").select(
        "order_id", "cluster_id", "cluster_orders", "cluster_deliveries"
    )
