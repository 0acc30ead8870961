"""Delivery version history across overlapping extraction runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, min_by, struct

from tiffin.functions.pay import to_money
from tiffin.functions.times import MICROS_PER_DAY, whole_units_between
from tiffin.operators.latest import get_latest_by_key
from tiffin.operators.rules import concat_matching_names
from tiffin.plans.couriers import with_courier_known
from tiffin.sources.documents import (
    ALL_FIELDS,
    DELIVERY_FIELDS,
    parse_page_documents,
    parse_valid_page_documents,
)
from tiffin.sources.runs import get_distinct_runs, with_covering_runs

# Fields that can change between versions of a delivery.
MUTABLE_FIELDS = tuple(name for name in ALL_FIELDS if name != "delivery_id")


def changed_fields(old: str, new: str) -> Column:
    """Return the JSON names of the fields that differ between two structs, or null if none do."""
    return concat_matching_names(
        {
            DELIVERY_FIELDS[name].json_name: f"NOT {old}.{name} <=> {new}.{name}"
            for name in MUTABLE_FIELDS
        }
    )


def get_latest_versions(pages: DataFrame) -> DataFrame:
    """Return each delivery's latest version, its document and run counts, and first and last run."""
    return get_latest_by_key(
        _get_documents_with_id(pages, *MUTABLE_FIELDS),
        ["delivery_id"],
        ["_received"],
        count("*").alias("times_received"),
        # collect_set holds only one entry per run and avoids the extra shuffle of a distinct count.
        expr("bigint(size(collect_set(_received.run_ts))) AS runs"),
        F.min("_received.run_ts").alias("first_run_ts"),
        F.max("_received.run_ts").alias("last_run_ts"),
    ).drop("_received")


def build_change_log(pages: DataFrame) -> DataFrame:
    """Return a row per delivery and run whose valid version differs from the previous one."""
    documents = parse_valid_page_documents(pages).select(
        "delivery_id", "run_ts", struct(*MUTABLE_FIELDS).alias("new"), "_received"
    )
    # Each window partition holds at most one row per run.
    delivery_window = Window.partitionBy("delivery_id").orderBy("run_ts")
    return (
        get_latest_by_key(documents, ["delivery_id", "run_ts"], ["_received"])
        .withColumns(
            {
                "old": lag("new").over(delivery_window),
                "previous_run_ts": lag("run_ts").over(delivery_window),
            }
        )
        .filter("old <> new")
        .select(
            "delivery_id",
            "run_ts",
            "previous_run_ts",
            changed_fields("old", "new").alias("changed_fields"),
            expr("bigint(new.rate) - old.rate AS rate_change"),
            to_money("new.order_sum - old.order_sum").alias("order_sum_change"),
            to_money("new.tip_sum - old.tip_sum").alias("tip_sum_change"),
        )
    )


def find_retractions(pages: DataFrame) -> DataFrame:
    """Find deliveries missing from later runs whose extraction windows still covered them."""
    fields = ("courier_ext_id", "delivery_ts", "order_sum")
    latest_versions = get_latest_by_key(
        _get_documents_with_id(pages, *fields), ["delivery_id"], ["_received"]
    )
    return (
        with_covering_runs(latest_versions, get_distinct_runs(pages))
        .withColumn(
            "missed", expr("filter(covering_runs, run -> run > _received.run_ts)")
        )
        .filter("size(missed) > 0")
        .selectExpr(
            "delivery_id",
            *fields,
            "_received.run_ts AS last_run_ts",
            "missed[0] AS missed_run_ts",
            "bigint(size(missed)) AS missed_runs",
        )
    )


def compute_arrival_lags(pages: DataFrame) -> DataFrame:
    """Compute the distribution of arrival lag, in days, for deliveries made since the first run."""
    runs = get_distinct_runs(pages)
    first_arrivals = (
        _get_documents_with_id(pages, "delivery_ts")
        .filter("delivery_ts IS NOT NULL")
        .groupBy("delivery_id")
        .agg(
            min_by("delivery_ts", "_received").alias("delivery_ts"),
            F.min("_received.run_ts").alias("first_run_ts"),
        )
        .filter(col("delivery_ts") >= runs.selectExpr("min(run_ts)").scalar())
    )
    lag_days = whole_units_between("delivery_ts", "first_run_ts", MICROS_PER_DAY).cast(
        "int"
    )
    lag_histogram = (
        with_covering_runs(first_arrivals, runs)
        .groupBy(lag_days.alias("lag_days"))
        .agg(
            count("*").alias("deliveries"),
            expr("count_if(get(covering_runs, 0) < first_run_ts) AS missed_earlier"),
        )
    )
    # The unpartitioned windows hold only one row per day of lag.
    cumulative_share = (
        "sum(deliveries) OVER (ORDER BY lag_days) / sum(deliveries) OVER ()"
    )
    return lag_histogram.withColumn("cumulative_share", expr(cumulative_share))


def orphans(pages: DataFrame, known: DataFrame) -> DataFrame:
    """Return each delivery's latest document that staging skipped due to an unknown courier.

    The status is ``recovered`` if a later document was staged, ``replayable`` if the courier has
    since appeared in the feed, and ``unknown`` otherwise.
    """
    documents = parse_page_documents(
        pages, ["delivery_id", "courier_ext_id", "order_sum"], payload=True
    )
    documents_with_ids = documents.filter(
        "delivery_id IS NOT NULL AND courier_ext_id IS NOT NULL"
    )
    skipped_struct = "struct(_received, courier_ext_id, order_sum, known_from, payload)"
    status = """CASE WHEN last_staged > skipped._received THEN 'recovered'
                     WHEN skipped.known_from IS NOT NULL THEN 'replayable'
                     ELSE 'unknown' END AS status"""
    return (
        with_courier_known(documents_with_ids, known)
        .groupBy("delivery_id")
        .agg(
            expr(f"max({skipped_struct}) FILTER (WHERE NOT courier_known) AS skipped"),
            expr("max(_received) FILTER (WHERE courier_known) AS last_staged"),
            expr("count_if(NOT courier_known) AS times_skipped"),
        )
        .filter("times_skipped > 0")
        .selectExpr(
            "delivery_id",
            "skipped.courier_ext_id",
            "skipped.order_sum",
            "skipped._received.run_ts AS skipped_run_ts",
            "times_skipped",
            status,
            "skipped.payload",
            "skipped._received",
        )
    )


def _get_documents_with_id(pages: DataFrame, *fields: str) -> DataFrame:
    """Return the documents with a non-null ``delivery_id``, including invalid ones."""
    documents = parse_page_documents(pages, ["delivery_id", *fields]).filter(
        "delivery_id IS NOT NULL"
    )
    return documents.select("delivery_id", *fields, "_received")
