"""DuckDB reference SQL for the restaurant and loyalty queries.

Newly generated IDs and the serialized workflow settings are omitted because their format is
implementation-defined.
"""

from tiffin.queries.shared_sql import (
    number_field_sql,
    try_parse_json_sql,
    statement,
    text_field_sql,
)

_IS_COMPLETE = (
    "object_id IS NOT NULL AND object_value IS NOT NULL AND update_ts IS NOT NULL"
)
_IS_ACCEPTED = f"{_IS_COMPLETE} AND (mark_before IS NULL OR update_ts > mark_before)"
_WATERMARK_CTES = {
    "feed_runs": """SELECT run_ts, row_number() OVER (ORDER BY run_ts) AS n
                    FROM restaurant_feed GROUP BY run_ts""",
    "marks": f"""
        SELECT *, NULL::TIMESTAMP AS mark_before FROM feed_runs WHERE n = 1
        UNION ALL
        SELECT r.*, coalesce((SELECT max(update_ts) FROM restaurant_feed f
                              WHERE f.run_ts = m.run_ts AND {_IS_ACCEPTED}), mark_before)
        FROM marks m JOIN feed_runs r ON r.n = m.n + 1""",
}

STAGE_RESTAURANTS_INCREMENTAL = statement(
    f"""SELECT object_id, object_value, update_ts, run_ts AS loaded_run_ts
        FROM restaurant_feed JOIN marks USING (run_ts) WHERE {_IS_ACCEPTED}
        QUALIFY row_number() OVER (
            PARTITION BY object_id ORDER BY update_ts DESC, feed_id DESC) = 1""",
    **_WATERMARK_CTES,
)

WORKFLOW_LOAD_STATE = statement(
    f"""SELECT run_ts, 'restaurants' AS workflow_key, mark_before,
               coalesce(max(update_ts) FILTER ({_IS_ACCEPTED}), mark_before) AS mark_after,
               count(*) FILTER ({_IS_ACCEPTED}) AS accepted,
               count(*) FILTER ({_IS_COMPLETE} AND update_ts <= mark_before) AS skipped_late,
               count(*) FILTER (NOT ({_IS_COMPLETE})) AS rejected
        FROM restaurant_feed JOIN marks USING (run_ts) GROUP BY run_ts, mark_before""",
    **_WATERMARK_CTES,
)

RESTAURANT_DIMENSION_REFRESH = statement(
    """SELECT id AS stored_id, coalesce(restaurant_ext_id, object_id) AS restaurant_ext_id,
              coalesce(new_name, r.restaurant_name) AS restaurant_name,
              CASE WHEN id IS NULL THEN 'inserted'
                   WHEN new_name IS NULL OR new_name = r.restaurant_name THEN 'kept'
                   ELSE 'updated' END AS action
       FROM dm_restaurants r FULL JOIN objects ON object_id = restaurant_ext_id""",
    objects=f"""
        SELECT object_id, {text_field_sql("name")} AS new_name
        FROM (SELECT *, {try_parse_json_sql("object_value")} AS doc FROM restaurant_feed)
        WHERE {_IS_COMPLETE} AND new_name IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY object_id ORDER BY update_ts DESC, feed_id DESC) = 1""",
)

PRODUCT_DIMENSION_REFRESH = statement(
    f"""SELECT object_id AS restaurant_ext_id, product_ext_id,
               {text_field_sql("name")} AS product_name, {text_field_sql("category")} AS category,
               try_cast(round({number_field_sql("price")}, 2) AS DECIMAL(14,2)) AS price,
               min(update_ts) OVER (PARTITION BY object_id, product_ext_id) AS first_listed_ts,
               update_ts AS last_listed_ts, age = 1 AS on_menu
        FROM (SELECT *, {text_field_sql("_id")} AS product_ext_id FROM items)
        WHERE product_ext_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY object_id, product_ext_id ORDER BY age, place DESC) = 1""",
    menus=f"""
        SELECT object_id, update_ts, json_extract(object, '$.menu[*]') AS list,
               rank() OVER (PARTITION BY object_id ORDER BY update_ts DESC, feed_id DESC) AS age
        FROM (SELECT *, {try_parse_json_sql("object_value")} AS object FROM restaurant_feed)
        WHERE object_id IS NOT NULL AND update_ts IS NOT NULL
          AND json_type(object, '$.menu') = 'ARRAY'""",
    items="SELECT *, unnest(list) AS doc, unnest(range(len(list))) AS place FROM menus",
)

STAGE_BONUS_RANKS = statement("""
    SELECT rank_id, rank_name, coalesce(f.bonus_percent, 0) AS bonus_percent,
           coalesce(f.min_payment_threshold, 0) AS min_payment_threshold
    FROM bonus_rank_feed f
    WHERE rank_id IS NOT NULL AND rank_name IS NOT NULL
      AND least(f.bonus_percent, f.min_payment_threshold, 0) = 0
    QUALIFY row_number() OVER (PARTITION BY rank_id ORDER BY feed_id DESC) = 1
""")

STAGE_BONUS_USERS = statement("""
    SELECT user_id, arg_max(order_user_id, feed_id) AS order_user_id, count(*) AS times_received
    FROM bonus_user_feed f
    WHERE user_id IS NOT NULL AND f.order_user_id IS NOT NULL GROUP BY user_id
""")

USER_BONUS_RANKS = statement(
    """SELECT user_id, order_user_id, spent, rank_id, rank_name, bonus_percent
       FROM spenders LEFT JOIN ranks ON min_payment_threshold <= spent
       QUALIFY row_number() OVER (
           PARTITION BY user_id
           ORDER BY min_payment_threshold DESC, bonus_percent DESC, rank_id) = 1""",
    ranks=STAGE_BONUS_RANKS,
    accounts=STAGE_BONUS_USERS,
    spenders="""SELECT *, (SELECT coalesce(sum(total_sum), 0)::DECIMAL(18,2)
                           FROM dm_orders o JOIN fct_product_sales s ON s.order_id = o.id
                           WHERE order_status = 'CLOSED'
                             AND o.order_user_id = a.order_user_id) AS spent
                FROM accounts a""",
)

USER_BONUS_BALANCES = statement(
    """SELECT order_user_id, count(*) AS orders_count, sum(earned)::DECIMAL(18,2) AS granted,
              sum(used)::DECIMAL(18,2) AS paid, last(after_order ORDER BY ts, id) AS balance,
              min(after_order) AS lowest_balance,
              min(ts) FILTER (after_order < 0) AS first_overdraft_ts
       FROM (SELECT *, sum(earned - used) OVER (PARTITION BY order_user_id ORDER BY ts, id)
                           ::DECIMAL(18,2) AS after_order
             FROM steps)
       GROUP BY order_user_id""",
    steps="""SELECT o.id, order_user_id, ts, sum(coalesce(bonus_grant, 0)) AS earned,
                    sum(coalesce(bonus_payment, 0)) AS used
             FROM dm_orders o JOIN dm_timestamps t ON t.id = o.timestamp_id
                  JOIN fct_product_sales s ON s.order_id = o.id
             WHERE order_status = 'CLOSED' AND order_user_id IS NOT NULL AND ts IS NOT NULL
             GROUP BY ALL""",
)
