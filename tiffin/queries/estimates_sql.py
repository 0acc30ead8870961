"""DuckDB SQL for the exact baselines used to evaluate the estimates."""

from tiffin.queries.shared_sql import statement

EXACT_DISTINCT_ORDERS = statement("""
    SELECT grain,
           CASE grain WHEN 'day' THEN ts_date
                      WHEN 'month' THEN date_trunc('month', ts_date)::DATE END AS period_start,
           count(*) AS line_count, count(DISTINCT order_id) AS orders_estimate,
           count(DISTINCT order_user_id) AS buyers_estimate
    FROM settled_lines, (VALUES ('day'), ('month'), ('all')) grains(grain) GROUP BY ALL
""")

MEDIAN_TRAINING_MINUTES = """
    SELECT median(epoch(delivery_ts - order_ts)) / 60 FROM dm_deliveries
    WHERE order_ts < DATE '2024-01-15'
      AND delivery_ts > order_ts AND delivery_ts <= order_ts + INTERVAL 240 MINUTE
"""
