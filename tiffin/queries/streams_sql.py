"""DuckDB reference SQL that computes the final output of each streaming job as a batch query.

Newly generated IDs are omitted because their values are arbitrary. Payloads must be compared as
parsed JSON rather than as strings.
"""

from tiffin.queries.shared_sql import (
    FACT_FIELDS,
    LATEST_FIRST_ORDER,
    LEDGER_IS_VALID,
    LEDGER_MEASURES,
    STAGE_FIELDS,
    TYPED_FIELDS,
    courier_months_sql,
    statement,
)

STREAM_COURIER_DIMENSION = statement("""
    SELECT courier_ext_id, c.id AS stored_id,
           coalesce(n.courier_name, c.courier_name) AS courier_name, run_ts AS last_run_ts
    FROM dm_couriers c FULL JOIN last_names n USING (courier_ext_id)
""")

STREAM_STAGE_DELIVERIES = statement(f"""
    SELECT {STAGE_FIELDS}, doc::VARCHAR AS payload, loaded_run_ts FROM stage_writes
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY loaded_run_ts DESC NULLS LAST) = 1
""")

STREAM_COURIER_LEDGER = statement(
    f"""SELECT courier_id, settlement_year, settlement_month, {LEDGER_MEASURES}
        FROM final_months WHERE {LEDGER_IS_VALID}""",
    sent=f"""SELECT d.*, c.id AS courier_id
             FROM page_docs d JOIN dm_couriers c USING (courier_ext_id)
             WHERE is_valid
             QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {LATEST_FIRST_ORDER}) = 1""",
    final_facts=f"""SELECT {FACT_FIELDS} FROM sent
                    UNION ALL SELECT {FACT_FIELDS} FROM dm_deliveries
                              WHERE order_id NOT IN (SELECT order_id FROM sent)""",
    final_months=courier_months_sql("final_facts"),
)

STREAM_NEW_DELIVERIES = statement(
    f"SELECT DISTINCT {TYPED_FIELDS} FROM page_docs WHERE is_valid"
)

STREAM_RELEASE_ORPHANS = statement(
    """SELECT delivery_id, courier_ext_id, first_run_ts, released_run_ts,
              CASE WHEN released_run_ts IS NULL THEN 'waiting' ELSE 'released' END AS status,
              order_sum
       FROM pairs LEFT JOIN listings USING (courier_ext_id) WHERE NOT known_at_first""",
    pairs=f"""SELECT delivery_id, courier_ext_id, min(run_ts) AS first_run_ts,
                     first(is_known ORDER BY run_ts) AS known_at_first,
                     first(order_sum ORDER BY {LATEST_FIRST_ORDER}) AS order_sum
              FROM screened_docs WHERE is_valid GROUP BY ALL""",
    listings="""SELECT courier_ext_id, min(run_ts) AS released_run_ts
                FROM valid_couriers GROUP BY ALL""",
)

STREAM_SETTLEMENT_REPORT = statement("SELECT * FROM daily_report")

STREAM_HOURLY_DELIVERIES = statement("""
    SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS deliveries,
           sum(order_sum)::DECIMAL(18,2) AS orders_total_sum,
           sum(tip_sum)::DECIMAL(18,2) AS tips_sum,
           count(*) FILTER (rate IN (1, 2, 3)) AS low_ratings,
           count(*) FILTER (epoch_us(delivery_ts) - epoch_us(order_ts) > 3600000000) AS slow
    FROM (SELECT *, time_bucket(INTERVAL 30 MINUTE, delivery_ts) - to_minutes(back) AS window_start
          FROM dm_deliveries, (VALUES (0), (30)) AS starts(back))
    GROUP BY window_start
""")

STREAM_ORDER_DELIVERY_MATCH = statement("""
    SELECT o.id AS dm_order_id, delivery_id, restaurant_id, courier_id, ts AS ordered_ts,
           delivery_ts
    FROM dm_orders o JOIN dm_timestamps t ON t.id = o.timestamp_id
         JOIN dm_deliveries d ON d.order_id = o.order_key
    WHERE order_status = 'CLOSED' AND delivery_ts BETWEEN ts AND ts + INTERVAL 3 HOUR
""")
