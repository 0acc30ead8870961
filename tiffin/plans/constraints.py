"""Database-style constraints for the warehouse tables and reports on their violations."""

from collections.abc import Callable, Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tiffin import tables
from tiffin.functions.pay import RATE_IN_RANGE
from tiffin.operators.rules import (
    Rules,
    non_negative_rules,
    find_duplicate_keys,
    not_null_rules,
)
from tiffin.tables import (
    COURIERS,
    DELIVERIES,
    ORDERS,
    RESTAURANTS,
    SALE_LINES,
    TIMESTAMPS,
    Table,
)

# Reads a table into a DataFrame, e.g. ``Warehouse.read`` or ``Inputs.read``.
TableReader = Callable[[Table], DataFrame]


class TableConstraints(NamedTuple):
    """A table's row-level rules, nullable columns, and unique columns beyond its ``id`` and key."""

    table: Table
    rules: Rules = {}
    also_unique: tuple[str, ...] = ()
    nullable: tuple[str, ...] = ()

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        """The single-column and composite keys that must be unique."""
        unique_columns = [
            *(["id"] if self.table.has_surrogate_id else []),
            *self.also_unique,
        ]
        return [key for key in (self.table.key, *zip(unique_columns)) if key]


class ForeignKey(NamedTuple):
    """A reference from a child table column to a parent table column."""

    child: Table
    child_column: str
    parent: Table
    parent_column: str


_LEDGER_AMOUNT_COLUMNS = (
    "orders_count",
    "orders_total_sum",
    "order_processing_fee",
    "courier_order_sum",
    "courier_tips_sum",
    "courier_reward_sum",
)
# These can be negative (refunds) or null (sale lines without amounts).
_REPORT_AMOUNT_COLUMNS = (
    "orders_total_sum",
    "orders_bonus_payment_sum",
    "orders_bonus_granted_sum",
    "order_processing_fee",
    "restaurant_reward_sum",
)
TABLE_CONSTRAINTS = (
    TableConstraints(tables.STAGED_COURIERS),
    TableConstraints(tables.STAGED_DELIVERIES),
    TableConstraints(tables.STAGED_RESTAURANTS),
    TableConstraints(
        tables.STAGED_RANKS,
        non_negative_rules(["bonus_percent", "min_payment_threshold"]),
    ),
    TableConstraints(tables.STAGED_ACCOUNTS),
    TableConstraints(tables.WORKFLOW_SETTINGS),
    TableConstraints(COURIERS),
    TableConstraints(
        DELIVERIES,
        {
            **non_negative_rules(["order_sum", "tip_sum"]),
            "rate_out_of_range": f"NOT {RATE_IN_RANGE}",
        },
        also_unique=("delivery_id",),
    ),
    TableConstraints(ORDERS, also_unique=("order_key",)),
    TableConstraints(RESTAURANTS, also_unique=("restaurant_ext_id",)),
    TableConstraints(TIMESTAMPS, {"other_date": "ts_date <> date(ts)"}),
    TableConstraints(SALE_LINES),
    TableConstraints(
        tables.LEDGER,
        {
            **non_negative_rules(_LEDGER_AMOUNT_COLUMNS),
            "year_out_of_range": "settlement_year < 2000",
            "month_out_of_range": "settlement_month NOT BETWEEN 1 AND 12",
            "rate_out_of_range": "rate_avg NOT BETWEEN 0 AND 5",
        },
    ),
    TableConstraints(
        tables.SETTLEMENT_REPORT,
        non_negative_rules(["orders_count"]),
        nullable=("restaurant_name", *_REPORT_AMOUNT_COLUMNS),
    ),
)
FOREIGN_KEYS = (
    ForeignKey(SALE_LINES, "order_id", ORDERS, "id"),
    ForeignKey(ORDERS, "restaurant_id", RESTAURANTS, "id"),
    ForeignKey(ORDERS, "timestamp_id", TIMESTAMPS, "id"),
    ForeignKey(DELIVERIES, "courier_id", COURIERS, "id"),
    ForeignKey(DELIVERIES, "order_id", ORDERS, "order_key"),
)


def build_constraint_report(
    read_table: TableReader, constraints: Iterable[TableConstraints] = TABLE_CONSTRAINTS
) -> DataFrame:
    """Return the number of violating rows for each table and constraint."""
    return reduce(
        DataFrame.union,
        (_count_constraint_violations(read_table, spec) for spec in constraints),
    )


def build_foreign_key_report(
    read_table: TableReader, foreign_keys: Iterable[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Count null references, dangling references and unreferenced parents per foreign key."""
    return reduce(
        DataFrame.union,
        (_compute_foreign_key_stats(read_table, fk) for fk in foreign_keys),
    )


def _count_constraint_violations(
    read_table: TableReader, constraints: TableConstraints
) -> DataFrame:
    """Count the rows that violate each of a table's constraints.

    Row-level rules are evaluated in a single scan. Every row sharing a duplicate key is counted.
    """
    table = constraints.table
    df = read_table(table)
    required_columns = (
        name for name in table.public_names if name not in constraints.nullable
    )
    rules = {**not_null_rules(required_columns), **constraints.rules}
    counts = df.selectExpr(
        *(f"count_if({rule}) AS {name}" for name, rule in rules.items())
    )
    reports = [counts.unpivot([], list(rules), "rule_name", "broken_rows")]
    for key in constraints.unique_keys:
        name = key[0] if len(key) == 1 else "key"
        duplicates = find_duplicate_keys(df.dropna(subset=key), key)
        reports.append(
            duplicates.selectExpr(f"'repeated_{name}'", "coalesce(sum(row_count), 0)")
        )
    return reduce(DataFrame.union, reports).select(
        lit(table.name).alias("table_name"), "*"
    )


def _compute_foreign_key_stats(read_table: TableReader, fk: ForeignKey) -> DataFrame:
    """Compute referential integrity metrics for one foreign key.

    Both sides are counted per key value instead of joined, so duplicate keys cause no fan-out.
    """
    children = read_table(fk.child).selectExpr(
        f"{fk.child_column} AS value", "true AS is_child"
    )
    parents = read_table(fk.parent).selectExpr(
        f"{fk.parent_column} AS value", "false AS is_child"
    )
    key_counts = (
        children.union(parents)
        .groupBy("value")
        .agg(
            expr("count_if(is_child) AS children"),
            expr("count_if(NOT is_child) AS parents"),
        )
    )
    is_dangling = "value IS NOT NULL AND parents = 0"
    metrics = {
        "child_rows": "sum(children)",
        "null_rows": "sum(children) FILTER (WHERE value IS NULL)",
        "dangling_rows": f"sum(children) FILTER (WHERE {is_dangling})",
        "dangling_keys": f"count_if({is_dangling})",
        "unused_parents": "sum(parents) FILTER (WHERE value IS NULL OR children = 0)",
    }
    return key_counts.agg(
        lit(f"{fk.child.name}.{fk.child_column}").alias("reference_name"),
        *(expr(f"coalesce({metric}, 0) AS {name}") for name, metric in metrics.items()),
    )
