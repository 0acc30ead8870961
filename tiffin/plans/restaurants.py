"""Restaurant objects from the order system: watermark tracking, names and menus."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest

from tiffin.functions.times import moment
from tiffin.operators.joins import skew_join, join_small_lookup
from tiffin.operators.keys import assign_surrogate_keys
from tiffin.operators.latest import get_latest_by_key
from tiffin.operators.rules import check, not_null_rules
from tiffin.sources.documents import (
    MENU_ITEM_FIELDS,
    explode_menu_items,
    build_received_expr,
    parse_restaurant_documents,
)
from tiffin.tables import PRODUCTS

FEED_RULES = not_null_rules(["object_id", "object_value", "update_ts"])


def classify_changes(feed: DataFrame, saved_watermark: datetime | None) -> DataFrame:
    """Add the run's starting watermark (``mark_before``) and an ``outcome`` to each feed row.

    A run accepts valid rows updated after the watermark, the maximum ``update_ts`` accepted so far.
    Late rows never exceed the watermark, so it equals the running maximum over all valid rows and
    all runs can be classified at once.
    """
    checked = check(feed, FEED_RULES)
    max_ts_by_run = checked.groupBy("run_ts").agg(
        expr("max(update_ts) FILTER (WHERE reasons IS NULL) AS newest")
    )
    # The unpartitioned window is safe because there is only one row per run.
    prior_runs_window = Window.orderBy("run_ts").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermark = greatest(
        F.max("newest").over(prior_runs_window), moment(saved_watermark)
    )
    run_watermarks = max_ts_by_run.select("run_ts", watermark.alias("mark_before"))
    outcome = """CASE WHEN reasons IS NOT NULL THEN 'rejected'
                      WHEN update_ts <= mark_before THEN 'skipped_late'
                      ELSE 'accepted' END AS outcome"""
    return join_small_lookup(checked, run_watermarks, ["run_ts"]).selectExpr(
        "*", outcome
    )


def get_latest_objects(classified: DataFrame) -> DataFrame:
    """Return the latest accepted version of each object."""
    accepted = classified.filter("outcome = 'accepted'").selectExpr(
        "object_id", "object_value", "update_ts", build_received_expr("feed_id")
    )
    return get_latest_by_key(
        accepted, ["object_id"], ["update_ts", "_received.arrival"]
    )


def summarize_watermark_progress(classified: DataFrame) -> DataFrame:
    """Return the watermark before and after each run, with row counts by outcome."""
    max_accepted_ts = "max(update_ts) FILTER (WHERE outcome = 'accepted')"
    return classified.groupBy("run_ts", "mark_before").agg(
        expr(f"greatest(mark_before, {max_accepted_ts}) AS mark_after"),
        *(
            expr(f"count_if(outcome = '{outcome}') AS {outcome}")
            for outcome in ("accepted", "skipped_late", "rejected")
        ),
    )


def get_current_names(feed: DataFrame) -> DataFrame:
    """Return the name from each object's latest parseable version, including late arrivals."""
    valid_rows = feed.filter("object_id IS NOT NULL AND update_ts IS NOT NULL")
    parsed = parse_restaurant_documents(valid_rows).filter(
        "restaurant_name IS NOT NULL"
    )
    versions = parsed.selectExpr(
        "object_id AS restaurant_ext_id", "restaurant_name", "update_ts", "feed_id"
    )
    latest = get_latest_by_key(
        versions, ["restaurant_ext_id"], ["update_ts", "feed_id"]
    )
    return latest.select("restaurant_ext_id", "restaurant_name")


def build_dimension_upserts(names: DataFrame, dimension: DataFrame) -> DataFrame:
    """Build rows to upsert by id: all matched dimension rows, plus new objects with new keys."""
    existing = dimension.select("restaurant_ext_id", "id")
    existing_keys = existing.select("restaurant_ext_id").distinct()
    new_restaurants = names.join(existing_keys, "restaurant_ext_id", "left_anti")
    inserts = assign_surrogate_keys(new_restaurants, ["restaurant_ext_id"], dimension)
    return existing.join(names, "restaurant_ext_id").unionByName(inserts)


def get_latest_menu_items(feed: DataFrame) -> DataFrame:
    """Return the latest menu item per restaurant and product, with its source object's ``version``.

    Empty menus and items without an id produce a row with a null ``product_ext_id``.
    """
    valid_rows = feed.filter("object_id IS NOT NULL AND update_ts IS NOT NULL")
    items = explode_menu_items(valid_rows).selectExpr(
        "object_id AS restaurant_ext_id",
        *MENU_ITEM_FIELDS,
        "struct(update_ts, feed_id) AS version",
        "item_index",
    )
    first_listed_ts = F.min("version.update_ts").alias("first_listed_ts")
    return get_latest_by_key(
        items, PRODUCTS.key, ["version", "item_index"], first_listed_ts
    )


def build_product_rows(items: DataFrame) -> DataFrame:
    """Build product dimension rows from the output of ``get_latest_menu_items``.

    ``on_menu`` is true if the product is on its restaurant's latest menu.
    """
    latest_versions = items.groupBy("restaurant_ext_id").agg(
        F.max("version").alias("newest")
    )
    products = skew_join(
        items.filter("product_ext_id IS NOT NULL"),
        latest_versions,
        ["restaurant_ext_id"],
    )
    return products.selectExpr(
        "*", "version.update_ts AS last_listed_ts", "version = newest AS on_menu"
    ).select(*PRODUCTS.business_names)
