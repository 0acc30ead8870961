"""DuckDB reference SQL for the pay reports."""

from tiffin.queries.shared_sql import (
    courier_months_sql,
    reward_sql,
    rounded_mean_sql,
    tier_share_sql,
    statement,
    tier_sql,
)

_MONTH_COLUMNS = "settlement_year, settlement_month"
_ORDER_MONTH_COLUMNS = (
    "year(order_ts)::INT AS settlement_year, month(order_ts)::INT AS settlement_month"
)

REWARD_TIER_SUMMARY = statement(f"""
    SELECT {_MONTH_COLUMNS}, tier, count(*) AS couriers, sum(orders)::BIGINT AS orders_count,
           sum(total)::DECIMAL(18,2) AS orders_total_sum, sum(reward)::DECIMAL(18,2) AS reward_sum,
           count(*) FILTER ({tier_share_sql("total", "tier")} < reward) AS at_minimum,
           sum(reward - {tier_share_sql("total", "tier")})::DECIMAL(18,2) AS minimum_top_up
    FROM stored_months GROUP BY {_MONTH_COLUMNS}, tier
""")

REWARD_TIER_TRANSITIONS = statement(
    """SELECT m.settlement_year, m.settlement_month, coalesce(a.tier, 0) AS from_tier,
              coalesce(b.tier, 0) AS to_tier, count(*) AS couriers
       FROM (SELECT DISTINCT settlement_year, settlement_month, n FROM numbered) m
            CROSS JOIN (SELECT DISTINCT courier_id FROM numbered) c
            LEFT JOIN numbered a ON a.courier_id = c.courier_id AND a.n = m.n - 1
            LEFT JOIN numbered b ON b.courier_id = c.courier_id AND b.n = m.n
       WHERE coalesce(a.tier, b.tier) IS NOT NULL GROUP BY ALL""",
    numbered="SELECT *, 12 * settlement_year + settlement_month AS n FROM stored_months",
)

REWARD_NEXT_TIER_GAP = statement(f"""
    SELECT courier_id, {_MONTH_COLUMNS}, tier,
           [4 * orders - rate_sum, 9 * orders - 2 * rate_sum, 49 * orders - 10 * rate_sum][tier]
               ::BIGINT AS fives_needed,
           reward, {reward_sql("total", "tier + 1")} AS next_tier_reward
    FROM stored_months WHERE tier < 4
""")

RATING_RANGE_IMPACT = statement(
    f"""SELECT courier_id, {_MONTH_COLUMNS}, orders - coalesce(ratings, 0) AS bad_rates,
               mean AS rate_avg_all, reward AS reward_all,
               {rounded_mean_sql("points", "ratings")} AS rate_avg_clean,
               {reward_sql("total", tier_sql("points", "ratings"))} AS reward_clean
        FROM stored_months LEFT JOIN in_range USING (courier_id, {_MONTH_COLUMNS}) WHERE bad_rates > 0""",
    in_range=f"""SELECT courier_id, {_ORDER_MONTH_COLUMNS}, count(*) AS ratings, sum(rate) AS points
                 FROM dm_deliveries WHERE rate BETWEEN 1 AND 5 GROUP BY ALL""",
)

COURIER_YEAR_TO_DATE = statement("""
    SELECT m.courier_id, courier_name, m.settlement_year, m.settlement_month, m.reward,
           m.tips::DECIMAL(18,2) AS tips, sum(e.orders)::BIGINT AS orders_ytd,
           sum(e.reward)::DECIMAL(18,2) AS reward_ytd, sum(e.tips)::DECIMAL(18,2) AS tips_ytd
    FROM stored_months m JOIN dm_couriers c ON c.id = m.courier_id
         JOIN stored_months e ON e.courier_id = m.courier_id
              AND e.settlement_year = m.settlement_year AND e.settlement_month <= m.settlement_month
    GROUP BY ALL
""")

LEDGER_ROLLUP = statement(f"""
    SELECT CASE grouping(courier_id, {_MONTH_COLUMNS}) WHEN 1 THEN 'courier_year' WHEN 4 THEN 'month'
                WHEN 5 THEN 'year' ELSE 'all' END AS grain,
           courier_id, {_MONTH_COLUMNS}, count(DISTINCT courier_id) AS couriers,
           coalesce(sum(orders), 0)::BIGINT AS orders_count,
           coalesce(sum(total), 0)::DECIMAL(18,2) AS orders_total_sum,
           coalesce(sum(tips), 0)::DECIMAL(18,2) AS tips_sum,
           coalesce(sum(fee), 0)::DECIMAL(18,2) AS fee_sum,
           coalesce(sum(reward), 0)::DECIMAL(18,2) AS reward_sum,
           {rounded_mean_sql("sum(rate_sum)", "sum(orders)")} AS rate_avg
    FROM stored_months
    GROUP BY GROUPING SETS ((courier_id, settlement_year), ({_MONTH_COLUMNS}), (settlement_year), ())
""")

LEDGER_RESTATEMENTS = statement(
    """SELECT r.run_ts, b.settlement_year, b.settlement_month, b.orders_count, b.reward_sum,
              (b.reward_sum - coalesce(a.reward_sum, 0))::DECIMAL(18,2) AS reward_change
       FROM moments r JOIN totals b ON b.n = r.n
            LEFT JOIN totals a ON a.n = r.n - 1 AND a.settlement_year = b.settlement_year
                 AND a.settlement_month = b.settlement_month
       WHERE r.n > 0""",
    moments="""SELECT run_ts, row_number() OVER (ORDER BY run_ts) AS n FROM run_windows
               UNION ALL SELECT NULL, 0""",
    facts_then="""
        SELECT r.n, order_id, courier_ext_id, order_ts, rate, order_sum, tip_sum
        FROM moments r, (SELECT * FROM page_docs WHERE is_valid
                         UNION ALL BY NAME SELECT * FROM external_facts) d
        WHERE d.run_ts IS NULL OR d.run_ts <= r.run_ts
        QUALIFY row_number() OVER (
            PARTITION BY r.n, order_id
            ORDER BY d.run_ts DESC NULLS LAST, page_id DESC, doc_index DESC) = 1""",
    months_then=courier_months_sql("facts_then", "n, courier_ext_id"),
    totals=f"""SELECT n, {_MONTH_COLUMNS}, sum(orders)::BIGINT AS orders_count,
                      sum(reward)::DECIMAL(18,2) AS reward_sum
               FROM months_then GROUP BY ALL""",
)

MONTH_CUTOFF_ACCRUALS = statement("""
    SELECT date_trunc('month', order_ts)::DATE AS order_month,
           date_trunc('month', delivery_ts)::DATE AS delivery_month, count(*) AS orders_count,
           count(DISTINCT courier_id) AS couriers,
           sum(order_sum)::DECIMAL(18,2) AS orders_total_sum,
           sum(tip_sum)::DECIMAL(18,2) AS tips_sum,
           round(sum(order_sum) * 0.25, 2)::DECIMAL(18,2) AS order_processing_fee
    FROM dm_deliveries WHERE order_month <> delivery_month GROUP BY ALL
""")

PLATFORM_MARGIN = statement(
    f"""SELECT {_MONTH_COLUMNS}, coalesce(earned, 0)::DECIMAL(18,2) AS restaurant_fees,
               coalesce(paid, 0)::DECIMAL(18,2) AS courier_rewards,
               (restaurant_fees - courier_rewards)::DECIMAL(18,2) AS margin
        FROM income FULL JOIN costs USING ({_MONTH_COLUMNS})""",
    income="""SELECT year(settlement_date)::INT AS settlement_year,
                     month(settlement_date)::INT AS settlement_month,
                     sum(order_processing_fee) AS earned
              FROM daily_report GROUP BY ALL""",
    costs=f"SELECT {_MONTH_COLUMNS}, sum(reward) AS paid FROM stored_months GROUP BY ALL",
)

COURIER_COST_ALLOCATION = statement(
    f"""SELECT restaurant_id, {_MONTH_COLUMNS}, count(*) AS deliveries,
               (sum(((reward * 100)::BIGINT + orders - place) // orders)::BIGINT * 0.01)
                   ::DECIMAL(18,2) AS courier_cost
        FROM placed JOIN stored_months USING (courier_id, {_MONTH_COLUMNS})
             LEFT JOIN first_orders ON order_key = order_id
        GROUP BY ALL""",
    placed=f"""SELECT order_id, courier_id, {_ORDER_MONTH_COLUMNS},
                      row_number() OVER (PARTITION BY courier_id, year(order_ts), month(order_ts)
                                         ORDER BY order_ts, order_id) AS place
               FROM dm_deliveries""",
    first_orders="SELECT * FROM dm_orders QUALIFY id = min(id) OVER (PARTITION BY order_key)",
)

# The full population of deliveries from which the audit sample is drawn.
PAYOUT_AUDIT_POPULATION = statement(f"""
    SELECT order_id, d.courier_id, {_MONTH_COLUMNS}, tier, order_sum,
           count(*) OVER (PARTITION BY {_MONTH_COLUMNS}, tier) AS stratum_size
    FROM dm_deliveries d JOIN stored_months m ON m.courier_id = d.courier_id
         AND settlement_year = year(order_ts) AND settlement_month = month(order_ts)
""")
