"""Per-run data quality audits of the delivery feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lag

from tiffin.functions.json_fields import json_type
from tiffin.plans.couriers import with_courier_known
from tiffin.plans.settlement import IS_CLOSED
from tiffin.sources.documents import (
    DELIVERY_FIELDS,
    DELIVERY_VALIDATION_RULES,
    VALID_DELIVERY,
    explode_page_elements,
    extract_delivery_fields,
)
from tiffin.sources.runs import with_window


def audit_extraction_windows(pages: DataFrame) -> DataFrame:
    """Count each run's documents that are inside, before or after its window, or undated."""
    elements = with_window(
        extract_delivery_fields(explode_page_elements(pages), ["delivery_ts"])
    )
    return elements.groupBy("run_ts", "window_from", "window_to").agg(
        expr("count_if(delivery_ts BETWEEN window_from AND window_to) AS inside"),
        expr("count_if(delivery_ts < window_from) AS before_window"),
        expr("count_if(delivery_ts > window_to) AS after_window"),
        expr("count_if(is_document AND delivery_ts IS NULL) AS undated"),
    )


def find_coverage_gaps(
    runs: DataFrame, orders: DataFrame, timestamps: DataFrame
) -> DataFrame:
    """Find gaps between extraction windows and count the closed orders placed in each."""
    # The unpartitioned window holds only one row per run.
    previous_end = lag("window_to").over(Window.orderBy("run_ts"))
    gaps = (
        with_window(runs)
        .select(previous_end.alias("gap_from"), col("window_from").alias("gap_to"))
        .filter("gap_from < gap_to")
    )
    # Gaps are at least one extraction window apart, so each day overlaps at most one gap and the
    # range join can run as an equi-join on the day.
    gap_days = gaps.selectExpr(
        "*",
        "explode(sequence(unix_date(date(gap_from)), unix_date(date(gap_to)))) AS day",
    )
    gap_timestamps = (
        timestamps.selectExpr("id AS timestamp_id", "ts", "unix_date(date(ts)) AS day")
        .join(gap_days, "day")
        .filter("ts > gap_from AND ts < gap_to")
    )
    counts_by_gap = (
        orders.filter(IS_CLOSED)
        .join(gap_timestamps, "timestamp_id")
        .groupBy("gap_from")
        .agg(
            count("*").alias("orders"),
            count_distinct("restaurant_id").alias("restaurants"),
        )
    )
    return gaps.join(counts_by_gap, "gap_from", "left").selectExpr(
        "gap_from",
        "gap_to",
        "coalesce(orders, 0) AS closed_orders",
        "coalesce(restaurants, 0) AS restaurants",
    )


def detect_schema_drift(pages: DataFrame) -> DataFrame:
    """Compare each run's top-level fields and JSON types against the expected schema."""
    expected_fields = ", ".join(
        f"('{field.json_name}', '{field.json_type}')"
        for field in DELIVERY_FIELDS.values()
    )
    observed_fields = (
        explode_page_elements(pages)
        .filter("is_document")
        .selectExpr(
            "run_ts",
            "explode(try_cast(document AS MAP<STRING, VARIANT>)) AS (field_name, value)",
        )
    )
    return (
        observed_fields.groupBy(
            "run_ts", "field_name", expr(json_type("value")).alias("json_type")
        )
        .agg(count("*").alias("documents"))
        .withColumn("expected", expr(f"(field_name, json_type) IN ({expected_fields})"))
    )


def summarize_quality_by_run(pages: DataFrame, known: DataFrame) -> DataFrame:
    """Count the violations of each data quality rule and the loadable documents per run."""
    elements = with_courier_known(
        extract_delivery_fields(explode_page_elements(pages), faults=True), known
    )
    conditions = {
        "documents": "true",
        **DELIVERY_VALIDATION_RULES,
        "unknown_courier": "courier_ext_id IS NOT NULL AND NOT courier_known",
        "loadable": f"courier_known AND {VALID_DELIVERY}",
    }
    return elements.groupBy("run_ts").agg(
        count_if("broken").alias("broken_pages"),
        *(
            expr(f"count_if(is_document AND ({condition})) AS {name}")
            for name, condition in conditions.items()
        ),
    )
