"""Shared fragments of the DuckDB reference SQL that tests use to verify the Spark queries.

The reference SQL favors readability over performance, using cross joins and correlated subqueries
where they are clearest. It shares no code with the Spark plans and is not meant for large datasets.
"""

import re

TYPED_FIELDS = (
    "delivery_id, order_id, order_ts, courier_ext_id, address, delivery_ts, "
    "rate, order_sum, tip_sum"
)
FACT_FIELDS = TYPED_FIELDS.replace("courier_ext_id", "courier_id")
STAGE_FIELDS = (
    "delivery_id, order_id, courier_ext_id, delivery_ts, rate, order_sum, tip_sum"
)
LATEST_FIRST_ORDER = "run_ts DESC, page_id DESC, doc_index DESC"
LEDGER_MEASURES = """
    orders::INT AS orders_count, total::DECIMAL(10,2) AS orders_total_sum,
    mean::DECIMAL(3,2) AS rate_avg, fee::DECIMAL(10,2) AS order_processing_fee,
    total::DECIMAL(10,2) AS courier_order_sum, tips::DECIMAL(10,2) AS courier_tips_sum,
    reward::DECIMAL(10,2) AS courier_reward_sum"""
LEDGER_IS_VALID = """
    settlement_year >= 2000 AND mean BETWEEN 0 AND 5
    AND total BETWEEN 0 AND 99999999.99 AND tips BETWEEN 0 AND 99999999.99"""


def rounded_mean_sql(rate_sum: str, rate_count: str) -> str:
    """Return SQL for a two-decimal mean, rounded half away from zero with integer arithmetic."""
    hundredths = f"sign({rate_sum}) * ((200 * abs({rate_sum}) + {rate_count}) // (2 * {rate_count}))"
    return f"(({hundredths})::BIGINT * 0.01)::DECIMAL(14,2)"


def tier_sql(rate_sum: str, rate_count: str) -> str:
    """Return SQL that maps the mean rating to a reward tier."""
    return f"""(1 + (10 * {rate_sum} >= 40 * {rate_count})::INT
                  + (10 * {rate_sum} >= 45 * {rate_count})::INT
                  + (10 * {rate_sum} >= 49 * {rate_count})::INT)"""


def tier_share_sql(total: str, tier: str) -> str:
    """Return SQL that applies the tier's percentage to a total."""
    return f"round({total} * [0.05, 0.07, 0.08, 0.10][{tier}], 2)"


def reward_sql(total: str, tier: str) -> str:
    """Return SQL for the reward: the greater of the tier's share of a total and its minimum."""
    return f"greatest({tier_share_sql(total, tier)}, [100, 150, 175, 200][{tier}])::DECIMAL(18,2)"


def courier_months_sql(fact_table: str, group_keys: str = "courier_id") -> str:
    """Return SQL that aggregates facts by courier-month, with tier, mean rating, fee and reward."""
    return f"""
        SELECT *, {reward_sql("total", "tier")} AS reward, round(total * 0.25, 2) AS fee,
               {rounded_mean_sql("rate_sum", "orders")} AS mean
        FROM (SELECT {group_keys}, year(order_ts)::INT AS settlement_year,
                     month(order_ts)::INT AS settlement_month, count(DISTINCT order_id) AS orders,
                     sum(rate) AS rate_sum, sum(order_sum)::DECIMAL(24,2) AS total,
                     sum(tip_sum)::DECIMAL(24,2) AS tips, {tier_sql("sum(rate)", "count(*)")} AS tier
              FROM {fact_table} GROUP BY {group_keys}, settlement_year, settlement_month)"""


def settlement_report_sql(sale_lines_table: str) -> str:
    """Return settlement report SQL over sale lines enriched with order, restaurant and date."""
    return f"""
        SELECT restaurant_id, ts_date AS settlement_date, restaurant_name,
               count(DISTINCT order_id)::INT AS orders_count,
               sum(total_sum)::DECIMAL(18,2) AS orders_total_sum,
               sum(bonus_payment)::DECIMAL(18,2) AS orders_bonus_payment_sum,
               sum(bonus_grant)::DECIMAL(18,2) AS orders_bonus_granted_sum,
               round(sum(total_sum) * 0.25, 2)::DECIMAL(18,2) AS order_processing_fee,
               round(sum(total_sum) * 0.75 - sum(bonus_payment), 2)::DECIMAL(18,2)
                   AS restaurant_reward_sum
        FROM {sale_lines_table} GROUP BY restaurant_id, ts_date, restaurant_name"""


def changed_fields_sql(old_alias: str, new_alias: str) -> str:
    """Return SQL listing JSON fields that differ between two typed deliveries (empty if none)."""
    field_to_column = {
        "address": "address",
        "courier_id": "courier_ext_id",
        "delivery_ts": "delivery_ts",
        "order_id": "order_id",
        "order_ts": "order_ts",
        "rate": "rate",
        "sum": "order_sum",
        "tip_sum": "tip_sum",
    }
    cases = (
        f"CASE WHEN {old_alias}.{column} IS DISTINCT FROM {new_alias}.{column} THEN '{field}' END"
        for field, column in field_to_column.items()
    )
    return f"concat_ws(',', {', '.join(cases)})"


def try_parse_json_sql(text: str) -> str:
    """Return SQL that parses a string as JSON, yielding NULL if it is malformed."""
    return f"(CASE WHEN json_valid({text}) THEN {text} END)::JSON"


def text_field_sql(field: str) -> str:
    """Return SQL that extracts a ``doc`` field if it is a JSON string."""
    return f"CASE WHEN json_type(doc, '$.{field}') = 'VARCHAR' THEN {_json_value_sql(field)} END"


def _json_value_sql(field: str) -> str:
    return f"json_extract_string(doc, '$.{field}')"


def _timestamp_field_sql(field: str) -> str:
    pattern = r"^(\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?$"
    return f"try_cast(regexp_extract({_json_value_sql(field)}, '{pattern}', 1) AS TIMESTAMP)"


def number_field_sql(field: str) -> str:
    """Return SQL that extracts a ``doc`` field if it is a JSON number or a plain decimal string."""
    return rf"""CASE WHEN json_type(doc, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                       OR regexp_full_match({text_field_sql(field)}, '-?\d+(\.\d+)?')
                     THEN try_cast({_json_value_sql(field)} AS DECIMAL(38,18)) END"""


def _typed_documents_sql(documents_query: str) -> str:
    fields = "delivery_id order_id order_ts courier_id address delivery_ts rate sum tip_sum".split()
    present_count = " + ".join(
        f"({_json_value_sql(field)} IS NOT NULL)::INT" for field in fields
    )
    parsed_count = " + ".join(
        f"({column} IS NOT NULL)::INT" for column in TYPED_FIELDS.split(", ")
    )
    return f"""
        SELECT *, present < 9 AS missing_field, readable < present AS unreadable_field,
               coalesce(order_sum < 0 OR tip_sum < 0, false) AS negative_money,
               coalesce(rate < 1 OR rate > 5, false) AS rate_out_of_range,
               readable = 9 AND order_sum >= 0 AND tip_sum >= 0 AS is_valid
        FROM (
            SELECT *, {parsed_count} AS readable
            FROM (
                SELECT *, {present_count} AS present,
                       {text_field_sql("delivery_id")} AS delivery_id,
                       {text_field_sql("order_id")} AS order_id,
                       {_timestamp_field_sql("order_ts")} AS order_ts,
                       {text_field_sql("courier_id")} AS courier_ext_id,
                       {text_field_sql("address")} AS address,
                       {_timestamp_field_sql("delivery_ts")} AS delivery_ts,
                       CASE WHEN {number_field_sql("rate")} = floor({number_field_sql("rate")})
                            THEN try_cast({number_field_sql("rate")} AS INT) END AS rate,
                       try_cast(round({number_field_sql("sum")}, 2) AS DECIMAL(14,2)) AS order_sum,
                       try_cast(round({number_field_sql("tip_sum")}, 2) AS DECIMAL(14,2)) AS tip_sum
                FROM ({documents_query})))"""


# Shared CTEs in dependency order: each may reference those defined above it.
_SHARED_CTES = {
    "parsed_pages": f"""
        SELECT page_id, fetch_id, run_ts, page_offset,
               CASE WHEN json_type(value) = 'ARRAY' THEN json_extract(value, '$[*]') END AS elements
        FROM (SELECT *, {try_parse_json_sql("body")} AS value FROM delivery_pages)""",
    "page_docs": _typed_documents_sql(
        """SELECT * FROM (SELECT page_id, fetch_id, run_ts, page_offset, unnest(elements) AS doc,
                                 unnest(range(len(elements)))::INT AS doc_index
                          FROM parsed_pages)
           WHERE json_type(doc) = 'OBJECT'"""
    ),
    "staged_docs": _typed_documents_sql(
        f"SELECT id, delivery_id AS staged_id, {try_parse_json_sql('payload')} AS doc FROM stg_deliveries"
    ),
    "courier_docs": f"""
        SELECT feed_id, run_ts, {text_field_sql("_id")} AS courier_ext_id,
               {text_field_sql("name")} AS courier_name
        FROM (SELECT *, {try_parse_json_sql("payload")} AS doc FROM courier_feed)""",
    "valid_couriers": """
        SELECT * FROM courier_docs WHERE courier_ext_id IS NOT NULL AND courier_name IS NOT NULL""",
    "last_names": """
        SELECT * FROM valid_couriers QUALIFY row_number() OVER (
            PARTITION BY courier_ext_id ORDER BY run_ts DESC, feed_id DESC) = 1""",
    "run_windows": """
        SELECT run_ts, date_trunc('second', run_ts) - INTERVAL 7 DAY AS window_from,
               date_trunc('second', run_ts) AS window_to
        FROM delivery_pages GROUP BY run_ts""",
    "good_runs": """
        SELECT * FROM run_windows
        WHERE run_ts IN (SELECT run_ts FROM parsed_pages WHERE elements IS NOT NULL)""",
    "known_at": """
        SELECT r.run_ts, c.courier_ext_id FROM run_windows r, dm_couriers c
        UNION SELECT r.run_ts, c.courier_ext_id FROM run_windows r, valid_couriers c
              WHERE c.run_ts <= r.run_ts""",
    "screened_docs": """
        SELECT d.*, k.run_ts IS NOT NULL AS is_known
        FROM page_docs d LEFT JOIN known_at k
             ON k.run_ts = d.run_ts AND k.courier_ext_id = d.courier_ext_id""",
    "stage_writes": f"""
        SELECT {TYPED_FIELDS}, is_valid, doc, run_ts AS loaded_run_ts FROM screened_docs
        WHERE is_known AND delivery_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY delivery_id, run_ts ORDER BY {LATEST_FIRST_ORDER}) = 1
        UNION ALL SELECT {TYPED_FIELDS}, is_valid, doc, NULL FROM staged_docs""",
    "stage_after_run": """
        SELECT * FROM (
            SELECT r.run_ts, w.* FROM good_runs r, stage_writes w
            WHERE w.loaded_run_ts IS NULL OR w.loaded_run_ts <= r.run_ts
            QUALIFY row_number() OVER (PARTITION BY r.run_ts, w.delivery_id
                                       ORDER BY w.loaded_run_ts DESC NULLS LAST) = 1) s
        WHERE NOT EXISTS (
            SELECT 1 FROM good_runs later
            WHERE later.run_ts <= s.run_ts
              AND (s.loaded_run_ts IS NULL OR later.run_ts > s.loaded_run_ts)
              AND s.delivery_ts BETWEEN later.window_from AND later.window_to)""",
    "staged_winners": """
        SELECT d.* EXCLUDE (id), c.id AS courier_id
        FROM staged_docs d JOIN dm_couriers c USING (courier_ext_id) WHERE is_valid
        QUALIFY row_number() OVER (
            PARTITION BY order_id ORDER BY delivery_ts DESC, delivery_id DESC) = 1""",
    "loaded_facts": f"""
        SELECT {FACT_FIELDS} FROM staged_winners
        UNION ALL SELECT {FACT_FIELDS} FROM dm_deliveries
                  WHERE order_id NOT IN (SELECT order_id FROM staged_winners)""",
    "external_facts": """
        SELECT d.*, c.courier_ext_id
        FROM dm_deliveries d LEFT JOIN dm_couriers c ON c.id = d.courier_id""",
    "stored_months": courier_months_sql("dm_deliveries"),
    "loaded_months": courier_months_sql("loaded_facts"),
    "dated_lines": """
        SELECT s.*, o.order_status, o.order_user_id, o.restaurant_id, r.restaurant_name,
               t.ts, t.ts_date
        FROM fct_product_sales s, dm_orders o, dm_restaurants r, dm_timestamps t
        WHERE o.id = s.order_id AND r.id = o.restaurant_id AND t.id = o.timestamp_id
          AND t.ts_date IS NOT NULL""",
    "settled_lines": "SELECT * FROM dated_lines WHERE order_status = 'CLOSED'",
    "daily_report": settlement_report_sql("settled_lines"),
}


def statement(query: str, **local_ctes: str) -> str:
    """Build a full SQL statement by prepending the shared and local CTEs the query depends on."""
    cte_definitions, search_text = [], query
    for name, body in reversed({**_SHARED_CTES, **local_ctes}.items()):
        if re.search(rf"\b{name}\b", search_text):
            cte_definitions.append(f"{name} AS MATERIALIZED ({body})")
            search_text += f" {body}"
    return (
        f"WITH RECURSIVE {', '.join(reversed(cte_definitions))} {query}"
        if cte_definitions
        else query
    )
