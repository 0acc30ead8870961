"""DuckDB SQL equivalents of the courier queries. Newly generated ids are arbitrary and omitted."""

from tiffin.queries.shared_sql import rounded_mean_sql, statement

_ROSTERS_SQL = """
    SELECT * FROM valid_couriers
    QUALIFY row_number() OVER (PARTITION BY courier_ext_id, run_ts ORDER BY feed_id DESC) = 1"""

STAGE_COURIERS = statement("""
    SELECT courier_ext_id, payload, courier_name, d.run_ts AS last_run_ts
    FROM courier_docs d JOIN courier_feed USING (feed_id) WHERE courier_ext_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY courier_ext_id ORDER BY d.run_ts DESC, feed_id DESC) = 1
""")

_LOADED_DIMENSION_SQL = """
    SELECT courier_ext_id, c.id AS stored_id,
           coalesce(n.courier_name, c.courier_name) AS courier_name,
           CASE WHEN c.id IS NULL THEN 'inserted'
                WHEN n.courier_name <> c.courier_name THEN 'updated' ELSE 'kept' END AS action
    FROM dm_couriers c FULL JOIN new_names n USING (courier_ext_id)"""

LOAD_COURIER_DIMENSION = statement(
    _LOADED_DIMENSION_SQL, new_names="SELECT * FROM last_names"
)

COURIER_DIMENSION_FROM_STAGE = statement(
    _LOADED_DIMENSION_SQL,
    new_names="""SELECT * FROM courier_docs WHERE courier_ext_id IS NOT NULL
                 QUALIFY courier_name IS NOT NULL AND row_number() OVER (
                     PARTITION BY courier_ext_id ORDER BY run_ts DESC, feed_id DESC) = 1""",
)

COURIER_NAME_HISTORY = statement(
    """SELECT courier_ext_id, (row_number() OVER own)::INT AS version, courier_name,
              run_ts AS valid_from, lead(run_ts) OVER own AS valid_to
       FROM starts WINDOW own AS (PARTITION BY courier_ext_id ORDER BY run_ts)""",
    rosters=_ROSTERS_SQL,
    starts="""SELECT * FROM rosters QUALIFY courier_name IS DISTINCT FROM
                  lag(courier_name) OVER (PARTITION BY courier_ext_id ORDER BY run_ts)""",
)

COURIER_ROSTER_CHANGES = statement(
    """SELECT r.run_ts, count(present.run_ts) AS listed,
              count(*) FILTER (c.first_run = r.run_ts) AS joined,
              count(present.run_ts) FILTER (former.run_ts IS NULL AND c.first_run < r.run_ts)
                  AS returned,
              count(former.run_ts) FILTER (present.run_ts IS NULL) AS dropped,
              count(*) FILTER (present.courier_name <> former.courier_name) AS renamed
       FROM feed_runs r LEFT JOIN everyone c ON true
            LEFT JOIN rosters present
                 ON present.run_ts = r.run_ts AND present.courier_ext_id = c.courier_ext_id
            LEFT JOIN rosters former
                 ON former.run_ts = r.previous AND former.courier_ext_id = c.courier_ext_id
       GROUP BY r.run_ts""",
    rosters=_ROSTERS_SQL,
    everyone="SELECT courier_ext_id, min(run_ts) AS first_run FROM rosters GROUP BY courier_ext_id",
    feed_runs="""SELECT run_ts, lag(run_ts) OVER (ORDER BY run_ts) AS previous
                 FROM courier_feed GROUP BY run_ts""",
)

COURIER_LEADERBOARD = statement(
    f"""SELECT settlement_year, settlement_month,
               row_number() OVER (PARTITION BY settlement_year, settlement_month
                                  ORDER BY rate_sum / orders_count DESC, orders_count DESC,
                                           courier_id)::INT AS place,
               courier_id, courier_name, orders_count,
               {rounded_mean_sql("rate_sum", "orders_count")} AS rate_avg
        FROM rated QUALIFY place <= 10""",
    rated="""SELECT year(order_ts)::INT AS settlement_year,
                    month(order_ts)::INT AS settlement_month,
                    courier_id, courier_name, count(*) AS orders_count, sum(rate) AS rate_sum
             FROM dm_deliveries d JOIN dm_couriers c ON c.id = d.courier_id
             WHERE rate BETWEEN 1 AND 5 GROUP BY ALL HAVING count(*) >= 5""",
)

DELIVERY_TIME_PERCENTILES = statement(
    """SELECT courier_id, settlement_year, settlement_month, usable, unusable,
              sorted[(usable + 1) // 2] AS p50_seconds,
              sorted[(9 * usable + 9) // 10] AS p90_seconds, over_hour
       FROM listed""",
    timed="""SELECT *, (epoch_us(delivery_ts) - epoch_us(order_ts)) // 1000000 AS took,
                    took BETWEEN 1 AND 86400 AS is_usable
             FROM dm_deliveries""",
    listed="""SELECT courier_id, year(order_ts)::INT AS settlement_year,
                     month(order_ts)::INT AS settlement_month,
                     count(*) FILTER (is_usable) AS usable,
                     count(*) FILTER (NOT is_usable) AS unusable,
                     list(took ORDER BY took) FILTER (is_usable) AS sorted,
                     count(*) FILTER (is_usable AND took > 3600) AS over_hour
              FROM timed GROUP BY ALL""",
)

COURIER_SHIFTS = statement(
    """SELECT courier_id, min(delivery_ts) AS first_delivery_ts,
              max(delivery_ts) AS last_delivery_ts,
              count(*) AS deliveries, sum(order_sum)::DECIMAL(18,2) AS orders_total_sum,
              sum(tip_sum)::DECIMAL(18,2) AS tips_sum
       FROM numbered GROUP BY courier_id, shift""",
    paused="""SELECT *, epoch_us(delivery_ts) - lag(epoch_us(delivery_ts)) OVER (
                            PARTITION BY courier_id ORDER BY delivery_ts) > 7200000000 AS rested
              FROM dm_deliveries""",
    numbered="""SELECT *, count(*) FILTER (rested) OVER (
                              PARTITION BY courier_id ORDER BY delivery_ts) AS shift
                FROM paused""",
)
