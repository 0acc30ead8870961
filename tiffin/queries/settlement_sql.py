"""DuckDB reference SQL for the settlement queries."""

from tiffin.queries.shared_sql import settlement_report_sql, statement

_PRE_CANCELLATION_CTES = {
    "first_lines": "SELECT * FROM dated_lines WHERE order_status IN ('CLOSED', 'CANCELLED')",
    "first_report": settlement_report_sql("first_lines"),
}

SETTLEMENT_REPORT = statement("SELECT * FROM daily_report")

SETTLEMENT_UPSERT = statement(
    """SELECT *, false AS stale FROM daily_report
       UNION ALL
       SELECT *, true
       FROM first_report ANTI JOIN daily_report USING (restaurant_id, settlement_date)""",
    **_PRE_CANCELLATION_CTES,
)

SETTLEMENT_REPLACE_CORRECTIONS = statement(
    """SELECT restaurant_id, settlement_date,
              CASE WHEN a.orders_count IS NULL THEN 'added'
                   WHEN b.orders_count IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
              a.restaurant_reward_sum AS reward_before, b.restaurant_reward_sum AS reward_after,
              (coalesce(reward_after, 0) - coalesce(reward_before, 0))::DECIMAL(18,2)
                  AS reward_correction,
              (coalesce(b.order_processing_fee, 0)
               - coalesce(a.order_processing_fee, 0))::DECIMAL(18,2) AS fee_correction
       FROM first_report a FULL JOIN daily_report b USING (restaurant_id, settlement_date)
       WHERE change_type <> 'changed' OR reward_before IS DISTINCT FROM reward_after
          OR a.order_processing_fee IS DISTINCT FROM b.order_processing_fee""",
    **_PRE_CANCELLATION_CTES,
)

SETTLEMENT_INCREMENTAL_REFRESH = statement(
    """SELECT r.*, CASE WHEN recent < everything THEN 'updated' ELSE 'inserted' END AS action
       FROM daily_report r JOIN line_counts USING (restaurant_id, settlement_date)
       WHERE recent > 0""",
    line_counts="""SELECT restaurant_id, ts_date AS settlement_date, count(*) AS everything,
                          count(*) FILTER (ts >= TIMESTAMP '2024-03-30 17:00:00') AS recent
                   FROM settled_lines GROUP BY ALL""",
)

RESTAURANT_MONTHLY_STATEMENTS = statement("""
    SELECT restaurant_id, restaurant_name, year(settlement_date)::INT AS settlement_year,
           month(settlement_date)::INT AS settlement_month, count(*) AS days,
           count(*) - count(restaurant_reward_sum) AS days_without_reward,
           sum(orders_count)::BIGINT AS orders_count,
           sum(orders_total_sum)::DECIMAL(18,2) AS orders_total_sum,
           sum(order_processing_fee)::DECIMAL(18,2) AS fee_sum,
           sum(restaurant_reward_sum)::DECIMAL(18,2) AS reward_sum
    FROM daily_report GROUP BY ALL
""")

RESTAURANT_PAYOUT_CARRY_FORWARD = statement(
    """SELECT restaurant_id, settlement_date, reward, greatest(net, 0)::DECIMAL(18,2) AS payout,
              greatest(-net, 0)::DECIMAL(18,2) AS debt
       FROM walk""",
    numbered="""SELECT restaurant_id, settlement_date, restaurant_reward_sum AS reward,
                       row_number() OVER (PARTITION BY restaurant_id ORDER BY settlement_date) AS n
                FROM daily_report""",
    walk="""SELECT *, coalesce(reward, 0) AS net FROM numbered WHERE n = 1
            UNION ALL
            SELECT d.*, coalesce(d.reward, 0) - greatest(-w.net, 0)
            FROM walk w JOIN numbered d ON d.restaurant_id = w.restaurant_id AND d.n = w.n + 1""",
)

SETTLEMENT_EXCLUSIONS = statement("""
    SELECT CASE WHEN o.id IS NULL THEN 'no_order'
                WHEN order_status IS DISTINCT FROM 'CLOSED' THEN 'not_closed'
                WHEN r.id IS NULL THEN 'no_restaurant'
                WHEN ts_date IS NULL THEN 'no_date' ELSE 'settled' END AS outcome,
           order_status, count(*) AS line_count, count(DISTINCT order_id) AS orders_count,
           coalesce(sum(total_sum), 0)::DECIMAL(18,2) AS total_sum,
           coalesce(sum(bonus_payment), 0)::DECIMAL(18,2) AS bonus_payment
    FROM fct_product_sales s LEFT JOIN dm_orders o ON o.id = s.order_id
         LEFT JOIN dm_restaurants r ON r.id = o.restaurant_id
         LEFT JOIN dm_timestamps t ON t.id = o.timestamp_id
    GROUP BY ALL
""")

RESTAURANT_TOP_PRODUCTS = statement(
    """SELECT restaurant_id, settlement_year, settlement_month,
              row_number() OVER (own ORDER BY revenue DESC, product_id)::INT AS place,
              product_id, revenue, orders_count,
              (sum(revenue) OVER own)::DECIMAL(18,2) AS month_revenue
       FROM products WINDOW own AS (PARTITION BY restaurant_id, settlement_year, settlement_month)
       QUALIFY place <= 3""",
    products="""SELECT restaurant_id, year(ts_date)::INT AS settlement_year,
                       month(ts_date)::INT AS settlement_month, product_id,
                       sum(total_sum)::DECIMAL(18,2) AS revenue,
                       count(DISTINCT order_id) AS orders_count
                FROM settled_lines WHERE product_id IS NOT NULL AND total_sum IS NOT NULL
                GROUP BY ALL""",
)
