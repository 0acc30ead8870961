"""DuckDB SQL for the ledger queries."""

from tiffin.queries.shared_sql import (
    LEDGER_IS_VALID,
    LEDGER_MEASURES,
    courier_months_sql,
    statement,
)

_KEY_COLUMNS = "courier_id, settlement_year, settlement_month"
_INPUT_COLUMNS = "order_id, order_ts, rate, order_sum, tip_sum"

# Snapshots of the facts, ledger and courier names after each run of the courier job.
_RUN_SNAPSHOT_CTES = {
    "fact_writes": f"""
        SELECT run_ts, courier_ext_id, {_INPUT_COLUMNS}
        FROM stage_after_run JOIN known_at USING (run_ts, courier_ext_id) WHERE is_valid
        QUALIFY row_number() OVER (
            PARTITION BY run_ts, order_id ORDER BY delivery_ts DESC, delivery_id DESC) = 1
        UNION ALL SELECT NULL, courier_ext_id, {_INPUT_COLUMNS} FROM external_facts""",
    "facts_after_run": """
        SELECT r.run_ts, w.* EXCLUDE (run_ts) FROM good_runs r, fact_writes w
        WHERE w.run_ts IS NULL OR w.run_ts <= r.run_ts
        QUALIFY row_number() OVER (
            PARTITION BY r.run_ts, order_id ORDER BY w.run_ts DESC NULLS LAST) = 1""",
    "months_after_run": courier_months_sql("facts_after_run", "run_ts, courier_ext_id"),
    "names_after_run": """
        SELECT r.run_ts, courier_ext_id, courier_name
        FROM good_runs r,
             (SELECT * FROM valid_couriers UNION ALL BY NAME SELECT * FROM dm_couriers) c
        WHERE c.run_ts IS NULL OR c.run_ts <= r.run_ts
        QUALIFY row_number() OVER (PARTITION BY r.run_ts, courier_ext_id
                                   ORDER BY c.run_ts DESC NULLS LAST, feed_id DESC) = 1""",
}
_LEDGER_WRITES_SQL = f"""
    SELECT courier_ext_id, courier_name, settlement_year, settlement_month, {LEDGER_MEASURES}
    FROM months_after_run JOIN names_after_run USING (run_ts, courier_ext_id)
    WHERE {LEDGER_IS_VALID}"""
_QUALIFY_LATEST_WRITE = """
    QUALIFY row_number() OVER (
        PARTITION BY courier_ext_id, settlement_year, settlement_month ORDER BY run_ts DESC) = 1"""

COURIER_LEDGER = statement(f"""
    SELECT courier_id, courier_name, settlement_year, settlement_month, {LEDGER_MEASURES}
    FROM stored_months JOIN dm_couriers ON id = courier_id WHERE {LEDGER_IS_VALID}
""")

COURIER_LEDGER_RUN = statement(
    f"{_LEDGER_WRITES_SQL} AND run_ts = (SELECT min(run_ts) FROM good_runs)",
    **_RUN_SNAPSHOT_CTES,
)

COURIER_LEDGER_BACKFILL = statement(
    f"{_LEDGER_WRITES_SQL} {_QUALIFY_LATEST_WRITE}", **_RUN_SNAPSHOT_CTES
)

COURIER_LEDGER_NEXT_RUN = COURIER_LEDGER_BACKFILL

COURIER_JOB_QUARANTINE = statement(
    """SELECT step, delivery_id, order_id, courier_ext_id, settlement_year, settlement_month,
              min(run_ts) AS first_run_ts
       FROM refusals GROUP BY ALL""",
    **_RUN_SNAPSHOT_CTES,
    refusals=f"""
        SELECT 'stage' AS step, run_ts, delivery_id, order_id, courier_ext_id
        FROM screened_docs WHERE delivery_id IS NULL OR NOT is_known
        UNION ALL BY NAME
        SELECT 'facts' AS step, run_ts, delivery_id, order_id, courier_ext_id
        FROM stage_after_run s
        WHERE NOT is_valid OR NOT EXISTS (
            SELECT 1 FROM known_at k
            WHERE k.run_ts = s.run_ts AND k.courier_ext_id = s.courier_ext_id)
        UNION ALL BY NAME
        SELECT 'ledger' AS step, run_ts, courier_ext_id, settlement_year, settlement_month
        FROM months_after_run WHERE NOT ({LEDGER_IS_VALID})""",
)

LEDGER_UPSERT = statement(f"""
    SELECT courier_id, courier_name, settlement_year, settlement_month, {LEDGER_MEASURES},
           CASE WHEN count(*) OVER (PARTITION BY {_KEY_COLUMNS}) = 2 THEN 'updated'
                WHEN build = 2 THEN 'inserted' ELSE 'stale' END AS action
    FROM (SELECT *, 1 AS build FROM stored_months UNION ALL SELECT *, 2 FROM loaded_months)
         JOIN dm_couriers ON id = courier_id
    WHERE {LEDGER_IS_VALID} QUALIFY build = max(build) OVER (PARTITION BY {_KEY_COLUMNS})
""")

LEDGER_INCREMENTAL_REFRESH = statement(
    f"""SELECT {_KEY_COLUMNS}, {LEDGER_MEASURES} FROM loaded_months m
        WHERE {LEDGER_IS_VALID} AND EXISTS (
            SELECT 1 FROM changed c
            WHERE c.courier_id = m.courier_id
              AND year(order_ts) = settlement_year AND month(order_ts) = settlement_month)""",
    changed=f"""SELECT courier_id, {_INPUT_COLUMNS}
                FROM (SELECT * FROM loaded_facts UNION ALL BY NAME SELECT * FROM dm_deliveries)
                GROUP BY ALL HAVING count(*) = 1""",
)

LEDGER_REPLACE_CORRECTIONS = statement(f"""
    SELECT {_KEY_COLUMNS},
           CASE WHEN a.orders IS NULL THEN 'added' WHEN b.orders IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
           a.reward AS reward_before, b.reward AS reward_after,
           (coalesce(b.reward, 0) - coalesce(a.reward, 0))::DECIMAL(18,2) AS reward_correction,
           (coalesce(b.tips, 0) - coalesce(a.tips, 0))::DECIMAL(18,2) AS tips_correction
    FROM stored_months a FULL JOIN loaded_months b USING ({_KEY_COLUMNS})
    WHERE a.reward IS DISTINCT FROM b.reward OR a.tips IS DISTINCT FROM b.tips
""")

LEDGER_RECONCILIATION = statement(
    f"""SELECT settlement_year, settlement_month,
               sum(coalesce(f.total, 0))::DECIMAL(18,2) AS facts_sum,
               sum(coalesce(b.total, 0))::DECIMAL(18,2) AS booked_sum,
               count(*) - count(b.total) AS omitted_rows,
               coalesce(sum(f.total) FILTER (b.total IS NULL), 0)::DECIMAL(18,2) AS omitted_sum,
               count(*) FILTER (b.orders <> coalesce(f.orders, 0) OR b.total <> f.total)
                   AS stale_rows,
               (booked_sum - facts_sum + omitted_sum)::DECIMAL(18,2) AS stale_sum
        FROM loaded_months f FULL JOIN booked b USING ({_KEY_COLUMNS})
        GROUP BY settlement_year, settlement_month""",
    booked=f"""SELECT * FROM (SELECT *, 1 AS build FROM stored_months
                              UNION ALL SELECT *, 2 FROM loaded_months)
               WHERE {LEDGER_IS_VALID} QUALIFY build = max(build) OVER (PARTITION BY {_KEY_COLUMNS})""",
)

LEDGER_CONSTRAINT_VIOLATIONS = statement(f"""
    SELECT {_KEY_COLUMNS}, rule_name, bad_value::DECIMAL(18,2) AS bad_value, orders AS orders_count
    FROM (SELECT *, 'year' AS rule_name, settlement_year AS bad_value FROM stored_months
          WHERE settlement_year < 2000
          UNION ALL SELECT *, 'rate_avg', mean FROM stored_months WHERE mean NOT BETWEEN 0 AND 5
          UNION ALL SELECT *, 'orders_total_sum', total FROM stored_months
                    WHERE total NOT BETWEEN 0 AND 99999999.99
          UNION ALL SELECT *, 'courier_tips_sum', tips FROM stored_months
                    WHERE tips NOT BETWEEN 0 AND 99999999.99)
""")
