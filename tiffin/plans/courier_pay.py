"""Courier pay reports covering all courier-months, including those omitted from the ledger."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lead

from tiffin.functions import pay
from tiffin.functions.times import moment, settlement_month_columns
from tiffin.operators.joins import skew_join
from tiffin.operators.latest import get_latest_by_key
from tiffin.operators.sampling import stratified_sample
from tiffin.plans.ledger import aggregate_courier_months, build_courier_month_history
from tiffin.tables import COURIER_MONTH, MONTH


def summarize_tiers(facts: DataFrame) -> DataFrame:
    """Aggregate couriers, orders, pay and guaranteed-minimum top-ups by month and tier."""
    top_up = col("courier_reward_sum") - pay.base_reward("orders_total_sum", "tier")
    return (
        aggregate_courier_months(facts)
        .withColumn("top_up", top_up)
        .groupBy(*MONTH, "tier")
        .agg(
            count("*").alias("couriers"),
            F.sum("orders_count").alias("orders_count"),
            pay.total("orders_total_sum").alias("orders_total_sum"),
            pay.total("courier_reward_sum").alias("reward_sum"),
            expr("count_if(top_up > 0) AS at_minimum"),
            pay.total("top_up").alias("minimum_top_up"),
        )
    )


def count_tier_transitions(facts: DataFrame) -> DataFrame:
    """Count couriers by month-over-month tier transition. Tier 0 means no deliveries."""
    stacked_tiers = aggregate_courier_months(facts).selectExpr(
        "courier_id",
        """stack(2, make_date(settlement_year, settlement_month, 1), 0, tier,
                    add_months(make_date(settlement_year, settlement_month, 1), 1), tier, 0
           ) AS (first_day, from_tier, to_tier)""",
    )
    transitions = stacked_tiers.groupBy("courier_id", "first_day").agg(
        F.max("from_tier").alias("from_tier"), F.max("to_tier").alias("to_tier")
    )
    return (
        transitions.groupBy(
            *settlement_month_columns("first_day"), "from_tier", "to_tier"
        )
        .agg(count("*").alias("couriers"))
        .withColumn(
            "has_deliveries", F.max("to_tier").over(Window.partitionBy(*MONTH)) > 0
        )
        .filter("has_deliveries")
        .drop("has_deliveries")
    )


def compute_next_tier_gaps(facts: DataFrame) -> DataFrame:
    """Compute each courier-month's next-tier reward and the extra top ratings needed to earn it."""
    # Solves (rate_sum + BEST_RATE * k) / (orders_count + k) >= target for k.
    ratings_needed = (
        f"ceil((target * orders_count - rate_sum) / ({pay.BEST_RATE} - target))"
    )
    return (
        aggregate_courier_months(facts)
        .withColumn("target", pay.tier_attribute("tier", "rating_below"))
        .filter("target IS NOT NULL")
        .select(
            *COURIER_MONTH,
            "tier",
            expr(f"bigint({ratings_needed}) AS fives_needed"),
            pay.to_money("courier_reward_sum").alias("reward"),
            pay.to_money(pay.courier_reward("orders_total_sum", "tier + 1")).alias(
                "next_tier_reward"
            ),
        )
    )


def compute_rating_range_impact(facts: DataFrame) -> DataFrame:
    """Compare the mean rating and reward with and without out-of-range ratings.

    Only courier-months that have such ratings are returned.
    """
    courier_months = aggregate_courier_months(
        facts,
        expr(f"count_if({pay.RATE_IN_RANGE}) AS clean_count"),
        expr(f"sum(rate) FILTER (WHERE {pay.RATE_IN_RANGE}) AS clean_sum"),
    )
    return (
        courier_months.filter("clean_count < orders_count")
        .withColumn("clean_tier", pay.tier("clean_sum", "clean_count"))
        .select(
            *COURIER_MONTH,
            expr("orders_count - clean_count AS bad_rates"),
            col("rate_avg").alias("rate_avg_all"),
            pay.to_money("courier_reward_sum").alias("reward_all"),
            pay.rounded_mean_rating("clean_sum", "clean_count").alias("rate_avg_clean"),
            pay.to_money(pay.courier_reward("orders_total_sum", "clean_tier")).alias(
                "reward_clean"
            ),
        )
    )


def build_pay_statements(facts: DataFrame, couriers: DataFrame) -> DataFrame:
    """Return each courier's monthly reward and tips with calendar year-to-date totals."""
    ytd_window = Window.partitionBy("courier_id", "settlement_year").orderBy(
        "settlement_month"
    )
    courier_months = aggregate_courier_months(facts).join(
        couriers.selectExpr("id AS courier_id", "courier_name"), "courier_id"
    )
    return courier_months.select(
        "courier_id",
        "courier_name",
        *MONTH,
        pay.to_money("courier_reward_sum").alias("reward"),
        pay.to_money("courier_tips_sum").alias("tips"),
        F.sum("orders_count").over(ytd_window).alias("orders_ytd"),
        pay.to_money(F.sum("courier_reward_sum").over(ytd_window)).alias("reward_ytd"),
        pay.to_money(F.sum("courier_tips_sum").over(ytd_window)).alias("tips_ytd"),
    )


def build_ledger_rollup(facts: DataFrame) -> DataFrame:
    """Roll up courier-months to courier-year, monthly, yearly and grand totals."""
    year, month = MONTH
    aggregations = [
        count_distinct("courier_id").alias("couriers"),
        expr("coalesce(sum(orders_count), 0) AS orders_count"),
        pay.total("orders_total_sum").alias("orders_total_sum"),
        pay.total("courier_tips_sum").alias("tips_sum"),
        pay.total("order_processing_fee").alias("fee_sum"),
        pay.total("courier_reward_sum").alias("reward_sum"),
        pay.rounded_mean_rating("sum(rate_sum)", "sum(orders_count)").alias("rate_avg"),
    ]
    courier_months = aggregate_courier_months(facts)
    grouped = courier_months.groupingSets(
        [["courier_id", year], [year, month], [year]], *COURIER_MONTH
    )
    # Unlike an empty grouping set, a global aggregate returns a row even for empty input.
    rollup = grouped.agg(*aggregations).unionByName(
        courier_months.agg(*aggregations), allowMissingColumns=True
    )
    grain = f"""CASE WHEN courier_id IS NOT NULL THEN 'courier_year'
                     WHEN {month} IS NOT NULL THEN 'month'
                     WHEN {year} IS NOT NULL THEN 'year'
                     ELSE 'all' END AS grain"""
    return rollup.selectExpr(grain, "*")


def compute_restatements(
    valid_documents: DataFrame, runs: DataFrame, facts: DataFrame, couriers: DataFrame
) -> DataFrame:
    """Compute monthly order counts and rewards as of each run, with that run's reward delta."""
    columns = ["order_id", "courier_ext_id", "order_ts", "rate", "order_sum", "tip_sum"]
    external_ids = couriers.selectExpr("id AS courier_id", "courier_ext_id")
    stored = facts.join(external_ids, "courier_id", "left").select(
        *columns, moment(datetime.min).alias("since")
    )
    incoming = valid_documents.selectExpr(*columns, "run_ts AS since", "_received")
    versions = get_latest_by_key(incoming, ["order_id", "since"], ["_received"]).drop(
        "_received"
    )
    # In both windows, each partition holds at most one row per run.
    superseded_at = lead("since").over(Window.partitionBy("order_id").orderBy("since"))
    month_window = Window.partitionBy(*MONTH).orderBy("since")

    version_history = versions.unionByName(stored).withColumn("until", superseded_at)
    deltas = build_courier_month_history(version_history, "courier_ext_id").selectExpr(
        *MONTH,
        """stack(2, since, orders_count, courier_reward_sum,
                    until, -orders_count, -courier_reward_sum) AS (since, orders, reward)""",
    )
    monthly_totals = (
        deltas.filter("since IS NOT NULL")
        .groupBy(*MONTH, "since")
        .agg(F.sum("orders").alias("orders"), pay.total("reward").alias("reward"))
        .withColumns(
            {
                "orders_count": F.sum("orders").over(month_window),
                "reward_sum": pay.to_money(F.sum("reward").over(month_window)),
                "until": lead("since").over(month_window),
            }
        )
        .filter("orders_count > 0")
        .withColumn("runs", runs.selectExpr("collect_list(run_ts)").scalar())
    )
    runs_in_interval = (
        "filter(runs, run -> run >= since AND (until IS NULL OR run < until))"
    )
    return monthly_totals.withColumn(
        "run_ts", expr(f"explode({runs_in_interval})")
    ).select(
        "run_ts",
        *MONTH,
        "orders_count",
        "reward_sum",
        pay.to_money("IF(run_ts = since, reward, 0)").alias("reward_change"),
    )


def sample_for_audit(facts: DataFrame, one_in: int = 50, seed: int = 0) -> DataFrame:
    """Return a reproducible random sample of deliveries, stratified by month and reward tier."""
    tiers = aggregate_courier_months(facts).select(*COURIER_MONTH, "tier")
    deliveries = facts.select(
        "order_id", "courier_id", *settlement_month_columns("order_ts"), "order_sum"
    )
    deliveries_with_tier = skew_join(deliveries, tiers, COURIER_MONTH, "inner")
    return stratified_sample(
        deliveries_with_tier, [*MONTH, "tier"], "order_id", one_in, seed
    ).select(
        "order_id", *COURIER_MONTH, "tier", "order_sum", "stratum_size", "sample_size"
    )
