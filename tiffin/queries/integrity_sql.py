"""DuckDB SQL for the integrity checks. The export payload is omitted as its format may vary."""

from tiffin.queries.shared_sql import (
    FACT_FIELDS,
    TYPED_FIELDS,
    changed_fields_sql,
    statement,
)

_KEY_LINKS_SQL = """
    SELECT * FROM (SELECT order_id, delivery_id FROM dm_deliveries
                   UNION SELECT order_id, delivery_id FROM staged_docs
                   UNION SELECT order_id, delivery_id FROM page_docs)
    WHERE order_id IS NOT NULL AND delivery_id IS NOT NULL"""


def _foreign_key_check_sql(
    child: str, foreign_key: str, parent: str, parent_key: str
) -> str:
    is_dangling = (
        f"NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_key} = c.{foreign_key})"
    )
    return f"""
        SELECT '{child}.{foreign_key}' AS reference_name, count(*) AS child_rows,
               count(*) - count({foreign_key}) AS null_rows,
               count({foreign_key}) FILTER (dangling) AS dangling_rows,
               count(DISTINCT {foreign_key}) FILTER (dangling) AS dangling_keys,
               (SELECT count(*) FROM {parent} p ANTI JOIN {child} c ON p.{parent_key} = c.{foreign_key})
                   AS unused_parents
        FROM (SELECT {foreign_key}, {is_dangling} AS dangling FROM {child} c)"""


def _key_conflicts_sql(key: str, linked_key: str) -> str:
    return f"""
        SELECT '{key}' AS key_name, {key} AS key_value, count(*) AS partners,
               min({linked_key}) AS min_partner, max({linked_key}) AS max_partner,
               {key} IN (SELECT d.{key} FROM dm_deliveries d) AS is_stored
        FROM links GROUP BY {key} HAVING count(*) > 1"""


def _violation_counts_sql(table: str, not_null: str, unique: str, **rules: str) -> str:
    rules |= {f"missing_{col}": f"{col} IS NULL" for col in not_null.split()}
    rules |= {
        f"repeated_{col}": f"{col} IN (SELECT {col} FROM {table} GROUP BY 1 HAVING count(*) > 1)"
        for col in unique.split()
    }
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{rule_name}' AS rule_name, count(*) AS broken_rows
            FROM {table} WHERE {predicate}"""
        for rule_name, predicate in rules.items()
    )


def _zero_violations_sql(
    table: str, not_null: str, unique: str, negative: str = "", other: str = ""
) -> str:
    """Build SQL reporting zero violations per rule, for a table the load jobs must keep valid."""
    names_by_prefix = {
        "missing_": not_null,
        "repeated_": unique,
        "negative_": negative,
        "": other,
    }
    rules = [
        prefix + name
        for prefix, names in names_by_prefix.items()
        for name in names.split()
    ]
    return f"SELECT '{table}', unnest({rules}), 0"


_LEDGER_AMOUNT_COLUMNS = """orders_count orders_total_sum order_processing_fee courier_order_sum
                     courier_tips_sum courier_reward_sum"""

WAREHOUSE_CONSTRAINT_CHECK = " UNION ALL ".join(
    [
        _violation_counts_sql(
            "stg_deliveries", "id delivery_id payload", unique="id delivery_id"
        ),
        _violation_counts_sql(
            "dm_couriers", "id courier_ext_id courier_name", unique="id courier_ext_id"
        ),
        _violation_counts_sql(
            "dm_deliveries",
            f"id {FACT_FIELDS.replace(',', '')}",
            unique="id order_id delivery_id",
            negative_order_sum="order_sum < 0",
            negative_tip_sum="tip_sum < 0",
            rate_out_of_range="rate < 1 OR rate > 5",
        ),
        _violation_counts_sql(
            "dm_orders",
            "id order_key restaurant_id timestamp_id order_user_id order_status",
            unique="id order_key",
        ),
        _violation_counts_sql(
            "dm_restaurants",
            "id restaurant_ext_id restaurant_name",
            unique="id restaurant_ext_id",
        ),
        _violation_counts_sql(
            "dm_timestamps",
            "id ts ts_date",
            unique="id",
            other_date="ts::DATE <> ts_date",
        ),
        _violation_counts_sql(
            "fct_product_sales",
            "order_id product_id quantity price total_sum bonus_payment bonus_grant",
            unique="",
        ),
        _zero_violations_sql(
            "stg_couriers", "id courier_ext_id payload", "id courier_ext_id"
        ),
        _zero_violations_sql(
            "ordersystem_restaurants",
            "id object_id object_value update_ts",
            "id object_id",
        ),
        _zero_violations_sql(
            "bonussystem_ranks",
            "id name bonus_percent min_payment_threshold",
            "id",
            negative="bonus_percent min_payment_threshold",
        ),
        _zero_violations_sql("bonussystem_users", "id order_user_id", "id"),
        _zero_violations_sql(
            "srv_wf_settings", "id workflow_key workflow_settings", "id workflow_key"
        ),
        _zero_violations_sql(
            "dm_courier_ledger",
            f"""id courier_id courier_name settlement_year settlement_month rate_avg
                {_LEDGER_AMOUNT_COLUMNS}""",
            "id key",
            negative=_LEDGER_AMOUNT_COLUMNS,
            other="year_out_of_range month_out_of_range rate_out_of_range",
        ),
        _zero_violations_sql(
            "dm_settlement_report",
            "restaurant_id settlement_date orders_count",
            "key",
            negative="orders_count",
        ),
    ]
)

WAREHOUSE_REFERENCE_CHECK = " UNION ALL ".join(
    [
        _foreign_key_check_sql("fct_product_sales", "order_id", "dm_orders", "id"),
        _foreign_key_check_sql("dm_orders", "restaurant_id", "dm_restaurants", "id"),
        _foreign_key_check_sql("dm_orders", "timestamp_id", "dm_timestamps", "id"),
        _foreign_key_check_sql("dm_deliveries", "courier_id", "dm_couriers", "id"),
        _foreign_key_check_sql("dm_deliveries", "order_id", "dm_orders", "order_key"),
    ]
)

STAGE_CORE_DRIFT = statement(f"""
    SELECT delivery_id, 'core_only' AS status, NULL::VARCHAR AS changed_fields FROM dm_deliveries
    WHERE delivery_ts >= DATE '2024-01-20'
      AND delivery_id NOT IN (SELECT staged_id FROM staged_docs)
    UNION ALL
    SELECT staged_id, 'stage_only', NULL FROM staged_docs
    WHERE is_valid AND staged_id NOT IN (SELECT delivery_id FROM dm_deliveries)
    UNION ALL
    SELECT staged_id, 'different', {changed_fields_sql("f", "s")} AS differing
    FROM staged_docs s JOIN external_facts f ON f.delivery_id = staged_id
    WHERE is_valid AND differing <> ''
""")

ORDER_DELIVERY_RECONCILIATION = statement(
    """SELECT order_id, courier_id,
              CASE WHEN matches = 0 THEN 'no_order' WHEN matches > 1 THEN 'several_orders'
                   WHEN status IS DISTINCT FROM 'CLOSED' THEN 'not_closed'
                   WHEN amount IS NULL THEN 'no_amount'
                   WHEN amount <> order_sum THEN 'sum_differs' END AS issue,
              order_sum, CASE WHEN matches = 1 THEN amount::DECIMAL(18,2) END AS lines_sum,
              (order_sum - lines_sum)::DECIMAL(18,2) AS difference
       FROM matched WHERE issue IS NOT NULL""",
    matched="""SELECT d.order_id, courier_id, order_sum, count(DISTINCT o.id) AS matches,
                      max(order_status) AS status, sum(total_sum) AS amount
               FROM dm_deliveries d LEFT JOIN dm_orders o ON o.order_key = d.order_id
                    LEFT JOIN fct_product_sales s ON s.order_id = o.id
               GROUP BY ALL""",
)

DELIVERY_KEY_CONFLICTS = statement(
    f"{_key_conflicts_sql('order_id', 'delivery_id')} UNION ALL {_key_conflicts_sql('delivery_id', 'order_id')}",
    links=_KEY_LINKS_SQL,
)

DELIVERY_KEY_CLUSTERS = statement(
    """SELECT origin AS order_id, min(r.order_id) AS cluster_id,
              count(DISTINCT r.order_id) AS cluster_orders,
              count(DISTINCT delivery_id) AS cluster_deliveries
       FROM reach r JOIN links USING (order_id)
       GROUP BY origin HAVING cluster_orders > 1 OR cluster_deliveries > 1""",
    links=_KEY_LINKS_SQL,
    reach="""SELECT order_id AS origin, order_id FROM links
             UNION
             SELECT origin, b.order_id
             FROM reach r JOIN links a ON a.order_id = r.order_id
                  JOIN links b ON b.delivery_id = a.delivery_id""",
)

DELIVERY_DOCUMENTS_EXPORT = statement(
    f"SELECT {TYPED_FIELDS} FROM external_facts WHERE courier_ext_id IS NOT NULL"
)
