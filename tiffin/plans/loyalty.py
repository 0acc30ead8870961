"""The loyalty programme: ranks, accounts, and customer spending and bonus balances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tiffin.functions import pay
from tiffin.operators.joins import skew_join
from tiffin.operators.latest import get_latest_by_key
from tiffin.operators.ordering import with_running_total
from tiffin.operators.rules import (
    check,
    non_negative_rules,
    filter_valid_rows,
    not_null_rules,
)
from tiffin.plans.settlement import (
    IS_CLOSED,
    aggregate_order_totals,
    join_order_timestamps,
)

_RANK_NUMERIC_COLUMNS = ("bonus_percent", "min_payment_threshold")
RANK_RULES = {
    **not_null_rules(["rank_id", "rank_name"]),
    **non_negative_rules(_RANK_NUMERIC_COLUMNS),
}
ACCOUNT_RULES = not_null_rules(["user_id", "order_user_id"])


def get_current_ranks(feed: DataFrame) -> DataFrame:
    """Return the latest valid row for each rank. Null numeric values default to 0."""
    valid_rows = filter_valid_rows(check(feed, RANK_RULES)).selectExpr(
        "rank_id",
        "rank_name",
        *(
            f"CAST(coalesce({name}, 0) AS DECIMAL(19,5)) AS {name}"
            for name in _RANK_NUMERIC_COLUMNS
        ),
        "feed_id",
    )
    return get_latest_by_key(valid_rows, ["rank_id"], ["feed_id"]).drop("feed_id")


def get_current_accounts(feed: DataFrame) -> DataFrame:
    """Return each account's customer from its latest valid row, with the count of valid rows."""
    valid_rows = filter_valid_rows(check(feed, ACCOUNT_RULES))
    times_received = count("*").alias("times_received")
    return get_latest_by_key(valid_rows, ["user_id"], ["feed_id"], times_received).drop(
        "feed_id"
    )


def assign_account_ranks(
    accounts: DataFrame, ranks: DataFrame, orders: DataFrame, sale_lines: DataFrame
) -> DataFrame:
    """Return each account with its spending on closed orders and its highest qualifying rank."""
    closed_orders = orders.filter(IS_CLOSED).selectExpr(
        "id AS order_id", "order_user_id"
    )
    customer_spending = (
        closed_orders.join(aggregate_order_totals(sale_lines), "order_id")
        .groupBy("order_user_id")
        .agg(F.sum("total_sum_cents").alias("cents"))
    )
    account_spending = skew_join(accounts, customer_spending, ["order_user_id"]).select(
        "user_id", "order_user_id", pay.from_cents("coalesce(cents, 0)").alias("spent")
    )
    # As-of join: sort ranks and accounts together, so each account qualifies for all preceding
    # ranks. Threshold ties are broken by highest bonus percentage, then lowest rank id.
    thresholds = ranks.selectExpr(
        "*", "min_payment_threshold AS amount", "~rank_id AS seniority"
    )
    combined = thresholds.unionByName(
        account_spending.withColumn("amount", col("spent")), allowMissingColumns=True
    )
    combined = combined.selectExpr(
        "*", "rank_id IS NULL AS is_account", "int(rank_id IS NOT NULL) AS step"
    )
    sort_columns = ["amount", "is_account", "bonus_percent", "seniority", "user_id"]
    indexed = with_running_total(combined, [], sort_columns, "step", "rung")
    rank_lookup = indexed.filter("NOT is_account").select(
        "rung", "rank_id", "rank_name", "bonus_percent"
    )
    indexed_accounts = indexed.filter("is_account").select(
        "rung", *account_spending.columns
    )
    return skew_join(indexed_accounts, rank_lookup, ["rung"]).drop("rung")


def compute_bonus_balances(
    sale_lines: DataFrame, orders: DataFrame, timestamps: DataFrame
) -> DataFrame:
    """Compute each customer's bonuses earned and spent, lowest balance and first overdraft time."""
    transactions = (
        join_order_timestamps(orders, timestamps)
        .filter("order_user_id IS NOT NULL AND ts IS NOT NULL")
        .join(aggregate_order_totals(sale_lines), "order_id")
        .selectExpr(
            "order_user_id",
            "ts",
            "order_id",
            "coalesce(bonus_grant_cents, 0) AS granted",
            "coalesce(bonus_payment_cents, 0) AS paid",
        )
        .withColumn("change", expr("granted - paid"))
    )
    balances = with_running_total(
        transactions, ["order_user_id"], ["ts", "order_id"], "change", "after_order"
    )
    return balances.groupBy("order_user_id").agg(
        count("*").alias("orders_count"),
        pay.from_cents("sum(granted)").alias("granted"),
        pay.from_cents("sum(paid)").alias("paid"),
        pay.from_cents("sum(change)").alias("balance"),
        pay.from_cents("min(after_order)").alias("lowest_balance"),
        expr("min(ts) FILTER (WHERE after_order < 0) AS first_overdraft_ts"),
    )
