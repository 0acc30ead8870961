"""Courier feed transformations: first-seen timestamps, name history and roster changes.

Each feed run is a full snapshot of the current couriers. These functions take the typed documents
returned by ``sources.documents.parse_courier_documents``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, row_number

from tiffin.functions.times import moment
from tiffin.operators.joins import skew_join
from tiffin.operators.latest import get_latest_by_key
from tiffin.operators.rules import check, filter_valid_rows

STAGING_RULES = {"unreadable_id": "courier_ext_id IS NULL"}
DIMENSION_RULES = {**STAGING_RULES, "unreadable_name": "courier_name IS NULL"}


def valid_couriers(documents: DataFrame) -> DataFrame:
    """Return the documents with a non-null courier id and name."""
    return filter_valid_rows(check(documents, DIMENSION_RULES))


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return each courier's latest raw document, unescaped, even if it has no name."""
    documents_with_id = filter_valid_rows(check(documents, STAGING_RULES))
    raw = documents_with_id.select("courier_ext_id", "payload", "_received")
    unescaped = expr(
        r"IF(contains(payload, r'\u'), to_json(parse_json(payload)), payload)"
    )
    return get_latest_by_key(raw, ["courier_ext_id"], ["_received"]).withColumn(
        "payload", unescaped
    )


def get_latest_names(documents: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the name from the latest valid document per courier and any ``extra_keys``."""
    names = valid_couriers(documents).select(
        "courier_ext_id", *extra_keys, "courier_name", "_received"
    )
    return get_latest_by_key(names, ["courier_ext_id", *extra_keys], ["_received"])


def get_first_listings(documents: DataFrame) -> DataFrame:
    """Return each courier with ``known_from``, the first run with a valid document for them."""
    grouped = valid_couriers(documents).groupBy("courier_ext_id")
    return grouped.agg(F.min("run_ts").alias("known_from"))


def known_couriers(dimension: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each courier in the dimension or the feed with a ``known_from`` timestamp.

    Couriers already in the dimension get ``datetime.min``, so they are known in every run.
    """
    stored = dimension.select("courier_ext_id", moment(datetime.min).alias("run_ts"))
    incoming = valid_couriers(documents).select("courier_ext_id", "run_ts")
    return (
        stored.union(incoming)
        .groupBy("courier_ext_id")
        .agg(F.min("run_ts").alias("known_from"))
    )


def with_courier_known(deliveries: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``known_from`` and ``courier_known``, true if the courier is known as of ``run_ts``."""
    return skew_join(deliveries, known, ["courier_ext_id"]).withColumn(
        "courier_known", expr("coalesce(known_from <= run_ts, false)")
    )


def update_name_history(documents: DataFrame, stored_history: DataFrame) -> DataFrame:
    """Merge the runs in ``documents`` into the stored SCD Type 2 history of courier names.

    Couriers are first deduplicated within each run, so each window partition holds at most one
    row per run.
    """
    stored = stored_history.selectExpr(
        "courier_ext_id", "valid_from AS run_ts", "courier_name"
    )
    names = get_latest_names(
        documents.unionByName(stored, allowMissingColumns=True), "run_ts"
    )
    courier_window = Window.partitionBy("courier_ext_id").orderBy("run_ts")
    name_changes = names.withColumn(
        "previous_name", lag("courier_name").over(courier_window)
    ).filter("NOT courier_name <=> previous_name")
    return name_changes.select(
        "courier_ext_id",
        row_number().over(courier_window).alias("version"),
        "courier_name",
        col("run_ts").alias("valid_from"),
        lead("run_ts").over(courier_window).alias("valid_to"),
    )


def count_roster_changes(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the listed, new, returning, dropped and renamed couriers in each run."""
    # In both windows, each partition holds at most one row per run.
    run_window = Window.orderBy("run_ts")
    courier_window = Window.partitionBy("courier_ext_id").orderBy("run_ts")
    runs = runs.withColumn("previous_run", lag("run_ts").over(run_window))
    listings = get_latest_names(documents, "run_ts").select(
        "run_ts",
        lag("run_ts").over(courier_window).alias("last_listed"),
        (col("courier_name") != lag("courier_name").over(courier_window)).alias(
            "other_name"
        ),
    )
    listing_counts = listings.groupBy("run_ts", "last_listed", "other_name").count()
    conditions = {
        "listed": "true",
        "joined": "last_listed IS NULL",
        "returned": "last_listed < previous_run",
        "renamed": "last_listed = previous_run AND other_name",
    }
    counts_by_run = (
        runs.join(listing_counts, "run_ts", "left")
        .groupBy("run_ts")
        .agg(
            *(
                expr(f"coalesce(sum(count) FILTER (WHERE {condition}), 0) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )
    dropped = lag("listed", 1, 0).over(run_window) + expr("joined + returned - listed")
    return counts_by_run.select(
        "run_ts", "listed", "joined", "returned", dropped.alias("dropped"), "renamed"
    )
