"""DuckDB SQL for the delivery loads.

Newly generated IDs are omitted because their values are arbitrary. Compare payloads as parsed JSON.
"""

from tiffin.queries.shared_sql import (
    FACT_FIELDS,
    LATEST_FIRST_ORDER,
    STAGE_FIELDS,
    statement,
)

_STAGE_SQL = f"SELECT {STAGE_FIELDS}, doc::VARCHAR AS payload, loaded_run_ts FROM stage_after_run"

WAREHOUSE_SCHEMA_INIT = statement("""
    SELECT table_name, column_names, coalesce(stored, 0) AS row_count, stored IS NULL AS created
    FROM (VALUES
        ('stg_deliveries', 'id,delivery_id,payload', (SELECT count(*) FROM stg_deliveries)),
        ('dm_couriers', 'id,courier_ext_id,courier_name', (SELECT count(*) FROM dm_couriers)),
        ('dm_deliveries',
         'id,order_id,order_ts,delivery_id,courier_id,address,delivery_ts,rate,order_sum,tip_sum',
         (SELECT count(*) FROM dm_deliveries)),
        ('stg_couriers', 'id,courier_ext_id,payload', NULL),
        ('srv_wf_settings', 'id,workflow_key,workflow_settings', NULL),
        ('bonussystem_ranks', 'id,name,bonus_percent,min_payment_threshold', NULL),
        ('bonussystem_users', 'id,order_user_id', NULL),
        ('ordersystem_restaurants', 'id,object_id,object_value,update_ts', NULL),
        ('dm_courier_ledger',
         'id,courier_id,courier_name,settlement_year,settlement_month,orders_count,'
         || 'orders_total_sum,rate_avg,order_processing_fee,courier_order_sum,courier_tips_sum,'
         || 'courier_reward_sum', NULL)
    ) AS declared(table_name, column_names, stored)
""")

STAGE_DELIVERIES = statement(
    f"{_STAGE_SQL} WHERE run_ts = (SELECT min(run_ts) FROM good_runs)"
)

STAGE_DELIVERIES_REPLAY = statement(
    f"{_STAGE_SQL} WHERE run_ts = (SELECT max(run_ts) FROM good_runs)"
)

STAGE_DELIVERIES_COMPLETE_RUNS = statement(
    """SELECT * FROM last_writes w WHERE NOT EXISTS (
           SELECT 1 FROM complete_runs r
           WHERE (w.loaded_run_ts IS NULL OR r.run_ts > w.loaded_run_ts)
             AND w.delivery_ts BETWEEN window_from AND window_to)""",
    asked="""
        SELECT f.*, p.page_id, len(p.elements) AS size
        FROM (SELECT run_ts, fetch_id, min(page_id) AS first_page,
                     unnest(range(0, 50 * count(*) + 1, 50)) AS page_offset
              FROM delivery_pages GROUP BY run_ts, fetch_id) f
             LEFT JOIN parsed_pages p USING (run_ts, fetch_id, page_offset)
        QUALIFY row_number() OVER (PARTITION BY first_page, f.page_offset ORDER BY page_id) = 1""",
    stops="""
        SELECT * FROM asked WHERE size IS NULL OR size < 50
        QUALIFY row_number() OVER (PARTITION BY first_page ORDER BY page_offset) = 1""",
    complete_runs="""
        SELECT * FROM run_windows WHERE run_ts NOT IN (
            SELECT run_ts FROM stops QUALIFY size IS NULL AND (page_id IS NULL
                OR lead(size) OVER (PARTITION BY run_ts ORDER BY first_page) IS NULL))""",
    last_writes=f"""
        SELECT {STAGE_FIELDS}, run_ts AS loaded_run_ts
        FROM (SELECT * FROM screened_docs
              WHERE is_known AND delivery_id IS NOT NULL
                AND run_ts IN (SELECT run_ts FROM complete_runs)
                AND page_id IN (SELECT a.page_id FROM asked a JOIN stops s USING (first_page)
                                WHERE s.size IS NOT NULL AND a.page_offset <= s.page_offset)
              UNION ALL BY NAME SELECT * FROM staged_docs)
        QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY {LATEST_FIRST_ORDER}) = 1""",
)

STAGE_LOAD_STATS = statement(
    """SELECT run_ts, fetched, skipped, deleted, written - updated AS inserted, updated,
              staged_after
       FROM counted""",
    run_pairs="SELECT *, lag(run_ts) OVER (ORDER BY run_ts) AS previous FROM good_runs",
    stage_before_run="""
        SELECT r.run_ts, delivery_id,
               coalesce(delivery_ts BETWEEN window_from AND window_to, false) AS in_window
        FROM run_pairs r
             JOIN (SELECT run_ts, delivery_id, delivery_ts FROM stage_after_run
                   UNION ALL SELECT NULL, staged_id, delivery_ts FROM staged_docs) s
             ON s.run_ts IS NOT DISTINCT FROM r.previous""",
    counted="""
        SELECT r.run_ts,
               (SELECT count(*) FROM page_docs WHERE run_ts = r.run_ts) AS fetched,
               (SELECT count(*) FROM screened_docs
                WHERE run_ts = r.run_ts AND (delivery_id IS NULL OR NOT is_known)) AS skipped,
               (SELECT count(*) FROM stage_before_run WHERE run_ts = r.run_ts AND in_window)
                   AS deleted,
               (SELECT count(*) FROM stage_writes WHERE loaded_run_ts = r.run_ts) AS written,
               (SELECT count(*) FROM stage_before_run b JOIN stage_writes w USING (delivery_id)
                WHERE b.run_ts = r.run_ts AND w.loaded_run_ts = r.run_ts AND NOT in_window)
                   AS updated,
               (SELECT count(*) FROM stage_after_run WHERE run_ts = r.run_ts) AS staged_after
        FROM good_runs r""",
)

LOAD_DELIVERY_FACTS = statement("""
    SELECT f.*, d.id AS stored_id,
           count(*) OVER (PARTITION BY f.delivery_id) > 1 AS delivery_id_shared
    FROM loaded_facts f LEFT JOIN dm_deliveries d USING (order_id)
""")

LOAD_DELIVERY_FACTS_STRICT = statement(
    """SELECT batch_name, (SELECT count(*) FROM judged WHERE verdict = 'skipped') AS skipped,
              offending, offending = 0 AS committed,
              (SELECT count(*) FROM dm_deliveries) + (
                  SELECT count(DISTINCT order_id) FROM judged
                  WHERE offending = 0 AND verdict = 'sound'
                    AND order_id NOT IN (SELECT order_id FROM dm_deliveries)) AS fact_rows
       FROM (SELECT 'all' AS batch_name, count(*) AS offending FROM judged WHERE verdict = 'offends'
             UNION ALL SELECT 'clean', 0)""",
    judged="""
        SELECT order_id,
               CASE WHEN courier_ext_id IS NOT NULL
                         AND courier_ext_id NOT IN (SELECT courier_ext_id FROM dm_couriers)
                        THEN 'skipped'
                    WHEN NOT is_valid OR EXISTS (
                        SELECT 1 FROM dm_deliveries d
                        WHERE d.delivery_id = s.delivery_id AND d.order_id <> s.order_id)
                        THEN 'offends'
                    ELSE 'sound' END AS verdict
        FROM staged_docs s""",
)

DELIVERY_QUARANTINE = statement(
    "SELECT *, reasons <> 'rate_out_of_range' AS rejected FROM checked WHERE reasons <> ''",
    checked="""
        SELECT s.id, staged_id AS delivery_id,
               concat_ws(',', CASE WHEN missing_field THEN 'missing_field' END,
                              CASE WHEN negative_money THEN 'negative_money' END,
                              CASE WHEN rate_out_of_range THEN 'rate_out_of_range' END,
                              CASE WHEN s.courier_ext_id IS NOT NULL AND c.id IS NULL
                                   THEN 'unknown_courier' END,
                              CASE WHEN unreadable_field THEN 'unreadable_field' END) AS reasons
        FROM staged_docs s LEFT JOIN dm_couriers c ON c.courier_ext_id = s.courier_ext_id""",
)

DELIVERY_UPSERT_STATS = statement(
    """SELECT year(f.order_ts)::INT AS settlement_year, month(f.order_ts)::INT AS settlement_month,
              count(*) FILTER (d.id IS NULL) AS inserted,
              count(d.id) FILTER (c.order_id IS NOT NULL) AS updated,
              count(w.order_id) FILTER (c.order_id IS NULL) AS unchanged,
              count(*) FILTER (w.order_id IS NULL) AS kept,
              sum(f.order_sum - coalesce(d.order_sum, 0))::DECIMAL(18,2) AS order_sum_change
       FROM loaded_facts f LEFT JOIN dm_deliveries d ON d.order_id = f.order_id
            LEFT JOIN staged_winners w ON w.order_id = f.order_id
            LEFT JOIN changed c ON c.order_id = f.order_id
       GROUP BY ALL""",
    changed=f"SELECT * FROM loaded_facts EXCEPT SELECT {FACT_FIELDS} FROM dm_deliveries",
)

DELIVERY_SURROGATE_KEYS = statement("""
    SELECT order_id, id, NULL::TIMESTAMP AS first_run_ts FROM dm_deliveries
    UNION ALL
    SELECT order_id, (SELECT coalesce(max(id), 0) FROM dm_deliveries)
                     + row_number() OVER (ORDER BY min(run_ts), order_id), min(run_ts)
    FROM page_docs WHERE is_valid AND order_id NOT IN (SELECT order_id FROM dm_deliveries)
    GROUP BY order_id
""")
