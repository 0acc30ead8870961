"""The monthly courier ledger.

A *courier-month* groups a courier's deliveries by the calendar month of the order timestamp.
All of its metrics derive from four sums that are partially aggregated before the shuffle, so a
hot key, such as a fleet account with a large share of all deliveries, does not cause skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead

from tiffin.functions import pay
from tiffin.functions.times import settlement_month_columns
from tiffin.operators.rules import check
from tiffin.tables import COURIER_MONTH, LEDGER, MONTH

# Each delivery's contribution to its courier-month. ``order_id`` is the fact table's key, so the
# row count equals the distinct order count and avoids shuffling every order id.
_MEASURE_EXPRESSIONS = {
    "orders_count": "1L",
    "rate_sum": "bigint(rate)",
    "orders_total_sum": "order_sum",
    "courier_tips_sum": "tip_sum",
}
# The fact columns on which the ledger depends.
LEDGER_INPUT_COLUMNS = ("courier_id", "order_ts", "rate", "order_sum", "tip_sum")

# Ledger table constraints, as rule name -> (column, minimum, maximum). Month and count are always
# in range, and the fee and reward are in range whenever the order total is.
LEDGER_LIMITS = {
    "year": ("settlement_year", "2000", None),
    "rate_avg": ("rate_avg", "0", "5"),
    "orders_total_sum": ("orders_total_sum", "0", "99999999.99"),
    "courier_tips_sum": ("courier_tips_sum", "0", "99999999.99"),
}
LEDGER_RULES = {
    name: f"{column} < {min_value}"
    + (f" OR {column} > {max_value}" if max_value else "")
    for name, (column, min_value, max_value) in LEDGER_LIMITS.items()
}


def aggregate_courier_months(facts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute totals, tier, pay and any ``extra_aggs`` for each courier-month."""
    sums = (
        F.expr(f"sum({expr}) AS {name}") for name, expr in _MEASURE_EXPRESSIONS.items()
    )
    return _with_pay(
        facts.groupBy("courier_id", *settlement_month_columns("order_ts")).agg(
            *sums, *extra_aggs
        )
    )


def build_courier_month_history(
    facts: DataFrame, courier_key: str = "courier_id"
) -> DataFrame:
    """Build the state history of each courier-month as facts are added and removed.

    Input and output rows are valid from ``since`` (inclusive) to ``until`` (exclusive, null for
    current rows). Each fact is added once and subtracted once, however many runs it spans.
    """
    events = facts.select(
        courier_key,
        *settlement_month_columns("order_ts"),
        *(F.expr(f"{expr} AS {name}") for name, expr in _MEASURE_EXPRESSIONS.items()),
        F.expr("stack(2, since, 1, until, -1) AS (moment, sign)"),
    ).filter("moment IS NOT NULL")
    deltas = events.groupBy(courier_key, *MONTH, col("moment").alias("since")).agg(
        *(
            F.expr(f"sum(IF(sign > 0, {name}, -{name})) AS {name}")
            for name in _MEASURE_EXPRESSIONS
        )
    )
    # Each window partition has at most one row per run.
    running_window = Window.partitionBy(courier_key, *MONTH).orderBy("since")
    states = deltas.withColumns(
        {
            **{name: F.sum(name).over(running_window) for name in _MEASURE_EXPRESSIONS},
            "until": lead("since").over(running_window),
        }
    )
    return _with_pay(states.filter("orders_count > 0"))


def build_checked_ledger(courier_months: DataFrame, couriers: DataFrame) -> DataFrame:
    """Build ledger rows for couriers in the dimension and flag any rule violations."""
    names = couriers.selectExpr("id AS courier_id", "courier_name")
    return check(
        courier_months.join(names, "courier_id").select(*LEDGER.business_names),
        LEDGER_RULES,
    )


def find_affected_months(changes: DataFrame) -> DataFrame:
    """Return the courier-months in which planned fact changes add, remove or update an order.

    ``changes`` comes from ``storage.upsert.plan_changes`` and must include the stored values of
    ``LEDGER_INPUT_COLUMNS``.
    """
    has_changed = " OR ".join(
        f"NOT {name} <=> stored_{name}" for name in LEDGER_INPUT_COLUMNS
    )
    affected_keys = changes.filter(
        f"action <> 'unchanged' AND ({has_changed})"
    ).selectExpr(
        """stack(2, courier_id, order_ts,
                    stored_courier_id, stored_order_ts) AS (courier_id, order_ts)"""
    )
    non_null_keys = affected_keys.filter("courier_id IS NOT NULL")
    return non_null_keys.select(
        "courier_id", *settlement_month_columns("order_ts")
    ).distinct()


def compute_corrections(months_before: DataFrame, months_after: DataFrame) -> DataFrame:
    """Compute corrections for courier-months whose reward or tips differ between two snapshots."""

    def select_payouts(courier_months: DataFrame, suffix: str) -> DataFrame:
        return courier_months.select(
            *COURIER_MONTH,
            pay.to_money("courier_reward_sum").alias(f"reward_{suffix}"),
            col("courier_tips_sum").alias(f"tips_{suffix}"),
        )

    def compute_delta(amount: str) -> Column:
        delta = f"coalesce({amount}_after, 0) - coalesce({amount}_before, 0)"
        return pay.to_money(delta).alias(f"{amount}_correction")

    change_type = """CASE WHEN reward_before IS NULL THEN 'added'
                          WHEN reward_after IS NULL THEN 'removed'
                          ELSE 'changed' END AS change_type"""
    return (
        select_payouts(months_before, "before")
        .join(select_payouts(months_after, "after"), list(COURIER_MONTH), "full")
        .filter("NOT (reward_before <=> reward_after AND tips_before <=> tips_after)")
        .select(
            *COURIER_MONTH,
            F.expr(change_type),
            "reward_before",
            "reward_after",
            compute_delta("reward"),
            compute_delta("tips"),
        )
    )


def reconcile_ledger(stored_ledger: DataFrame, facts: DataFrame) -> DataFrame:
    """Reconcile the stored ledger's order totals against the facts for each month.

    ``booked_sum = facts_sum - omitted_sum + stale_sum``. ``omitted_sum`` covers courier-months with
    no ledger row, and ``stale_sum`` is the difference due to outdated rows a later build retained.
    """
    booked = stored_ledger.selectExpr(
        *COURIER_MONTH, "orders_count AS booked_orders", "orders_total_sum AS booked"
    )
    is_stale = "NOT (booked_orders <=> orders_count AND booked <=> orders_total_sum)"
    return (
        aggregate_courier_months(facts)
        .join(booked, list(COURIER_MONTH), "full")
        .groupBy(*MONTH)
        .agg(
            pay.total("orders_total_sum").alias("facts_sum"),
            pay.total("booked").alias("booked_sum"),
            F.expr("count_if(booked IS NULL) AS omitted_rows"),
            pay.total("IF(booked IS NULL, orders_total_sum, 0)").alias("omitted_sum"),
            F.expr(f"count_if(booked IS NOT NULL AND {is_stale}) AS stale_rows"),
            pay.total("booked - coalesce(orders_total_sum, 0)").alias("stale_sum"),
        )
    )


def find_constraint_violations(facts: DataFrame) -> DataFrame:
    """Return one row per courier-month and violated ledger constraint."""
    stack_args = ", ".join(
        f"'{name}', CAST({column} AS DECIMAL(18,2)), {LEDGER_RULES[name]}"
        for name, (column, _, _) in LEDGER_LIMITS.items()
    )
    unpivot_expr = (
        f"stack({len(LEDGER_LIMITS)}, {stack_args}) AS (rule_name, bad_value, broken)"
    )
    return (
        aggregate_courier_months(facts)
        .selectExpr("*", unpivot_expr)
        .filter("broken")
        .select(*COURIER_MONTH, "rule_name", "bad_value", "orders_count")
    )


def _with_pay(totals: DataFrame) -> DataFrame:
    return totals.withColumn("tier", pay.tier("rate_sum", "orders_count")).withColumns(
        {
            "rate_avg": pay.rounded_mean_rating("rate_sum", "orders_count"),
            "order_processing_fee": pay.fee("orders_total_sum"),
            "courier_order_sum": col("orders_total_sum"),
            "courier_reward_sum": pay.courier_reward("orders_total_sum", "tier"),
        }
    )
