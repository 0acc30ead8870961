"""DuckDB SQL for the delivery feed queries."""

from tiffin.queries.shared_sql import (
    LATEST_FIRST_ORDER,
    STAGE_FIELDS,
    TYPED_FIELDS,
    changed_fields_sql,
    statement,
)

DELIVERY_FILES_READ = statement(
    f"SELECT page_id, doc_index, run_ts, {TYPED_FIELDS}, is_valid FROM page_docs"
)

DELIVERY_PAGED_FETCH = statement(
    """SELECT fetch_id,
              row_number() OVER (PARTITION BY fetch_id ORDER BY page_offset, doc_index) AS seq,
              run_ts, delivery_id, order_id, delivery_ts
       FROM page_docs WHERE page_id IN (SELECT page_id FROM pages_read)""",
    answers="""SELECT * FROM parsed_pages WHERE page_offset >= 0 AND page_offset % 50 = 0
               QUALIFY row_number() OVER (
                   PARTITION BY fetch_id, page_offset ORDER BY page_id) = 1""",
    short_pages="""SELECT fetch_id, min(page_offset) AS last_offset FROM answers
                   WHERE len(elements) < 50 GROUP BY fetch_id""",
    pages_read="""SELECT page_id FROM answers JOIN short_pages USING (fetch_id)
                  WHERE page_offset <= last_offset AND elements IS NOT NULL
                  QUALIFY count(*) OVER (PARTITION BY fetch_id) = last_offset // 50 + 1""",
)

DELIVERY_PAGING_AUDIT = statement(
    """SELECT *, ended AND broken_pages = 0 AND missing_pages = 0 AS complete FROM fetches""",
    fetches="""
        SELECT fetch_id, min(run_ts) AS run_ts, count(*) AS pages,
               count(*) FILTER (elements IS NULL) AS broken_pages,
               count(*) - count(DISTINCT page_offset) AS repeated_pages,
               len(range(0, max(page_offset) + 1, 50))
                   - len(list_intersect(range(0, max(page_offset) + 1, 50), list(page_offset)))
                   AS missing_pages,
               (SELECT count(*) FROM page_docs d WHERE d.fetch_id = p.fetch_id) AS documents,
               first(coalesce(len(elements) < 50, false) ORDER BY page_offset DESC, page_id DESC)
                   AS ended
        FROM parsed_pages p GROUP BY fetch_id""",
)

EXTRACTION_WINDOW_AUDIT = statement("""
    SELECT run_ts, window_from, window_to,
           count(*) FILTER (delivery_ts >= window_from AND delivery_ts <= window_to) AS inside,
           count(*) FILTER (delivery_ts < window_from) AS before_window,
           count(*) FILTER (delivery_ts > window_to) AS after_window,
           count(page_id) - count(delivery_ts) AS undated
    FROM run_windows LEFT JOIN page_docs USING (run_ts) GROUP BY run_ts, window_from, window_to
""")

EXTRACTION_COVERAGE_GAPS = statement(
    """SELECT gap_from, gap_to, count(ts) AS closed_orders,
              count(DISTINCT restaurant_id) AS restaurants
       FROM gaps LEFT JOIN closed ON ts > gap_from AND ts < gap_to GROUP BY gap_from, gap_to""",
    gaps="""SELECT window_to AS gap_from, lead(window_from) OVER (ORDER BY run_ts) AS gap_to
            FROM run_windows QUALIFY gap_to > gap_from""",
    closed="""SELECT ts, restaurant_id
              FROM dm_orders o JOIN dm_timestamps t ON t.id = o.timestamp_id
              WHERE order_status = 'CLOSED'""",
)

PAYLOAD_SCHEMA_DRIFT = statement(
    """SELECT run_ts, field_name, json_type, count(*) AS documents,
              (json_type = 'number' AND field_name IN ('rate', 'sum', 'tip_sum'))
              OR (json_type = 'string' AND field_name IN (
                  'order_id', 'order_ts', 'delivery_id', 'courier_id', 'address', 'delivery_ts'))
                  AS expected
       FROM sent GROUP BY run_ts, field_name, json_type""",
    sent="""SELECT run_ts, f.key AS field_name,
                   CASE WHEN f.type = 'VARCHAR' THEN 'string'
                        WHEN f.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                        ELSE lower(f.type) END AS json_type
            FROM page_docs d, json_each(d.doc) f""",
)

FEED_QUALITY_BY_RUN = statement("""
    SELECT r.run_ts,
           (SELECT count(*) FROM parsed_pages p WHERE p.run_ts = r.run_ts AND elements IS NULL)
               AS broken_pages,
           count(page_id) AS documents,
           count(*) FILTER (missing_field) AS missing_field,
           count(*) FILTER (unreadable_field) AS unreadable_field,
           count(*) FILTER (negative_money) AS negative_money,
           count(*) FILTER (rate_out_of_range) AS rate_out_of_range,
           count(courier_ext_id) FILTER (NOT is_known) AS unknown_courier,
           count(*) FILTER (is_valid AND is_known) AS loadable
    FROM run_windows r LEFT JOIN screened_docs d ON d.run_ts = r.run_ts GROUP BY r.run_ts
""")

DELIVERY_LATEST_VERSIONS = statement(f"""
    SELECT {TYPED_FIELDS}, count(*) OVER own AS times_received,
           count(DISTINCT run_ts) OVER own AS runs, min(run_ts) OVER own AS first_run_ts,
           run_ts AS last_run_ts
    FROM page_docs WHERE delivery_id IS NOT NULL WINDOW own AS (PARTITION BY delivery_id)
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY {LATEST_FIRST_ORDER}) = 1
""")

DELIVERY_CHANGE_LOG = statement(
    f"""SELECT b.delivery_id, b.run_ts, a.run_ts AS previous_run_ts,
               {changed_fields_sql("a", "b")} AS changed_fields,
               b.rate::BIGINT - a.rate AS rate_change,
               (b.order_sum - a.order_sum)::DECIMAL(18,2) AS order_sum_change,
               (b.tip_sum - a.tip_sum)::DECIMAL(18,2) AS tip_sum_change
        FROM numbered a JOIN numbered b ON a.delivery_id = b.delivery_id AND b.n = a.n + 1
        WHERE changed_fields <> ''""",
    numbered=f"""
        SELECT *, dense_rank() OVER (PARTITION BY delivery_id ORDER BY run_ts) AS n
        FROM page_docs WHERE is_valid
        QUALIFY row_number() OVER (
            PARTITION BY delivery_id, run_ts ORDER BY {LATEST_FIRST_ORDER}) = 1""",
)

RETRACTED_DELIVERIES = statement(
    """SELECT delivery_id, courier_ext_id, delivery_ts, order_sum, d.run_ts AS last_run_ts,
              min(r.run_ts) AS missed_run_ts, count(*) AS missed_runs
       FROM last_docs d JOIN run_windows r
            ON r.run_ts > d.run_ts AND delivery_ts BETWEEN window_from AND window_to
       GROUP BY ALL""",
    last_docs=f"""SELECT * FROM page_docs WHERE delivery_id IS NOT NULL
                  QUALIFY row_number() OVER (
                      PARTITION BY delivery_id ORDER BY {LATEST_FIRST_ORDER}) = 1""",
)

LATE_ARRIVAL_PROFILE = statement(
    """SELECT lag_days, count(*) AS deliveries, count(*) FILTER (missed) AS missed_earlier,
              max(share) AS cumulative_share
       FROM (SELECT *, cume_dist() OVER (ORDER BY lag_days) AS share FROM lags)
       GROUP BY lag_days""",
    first_docs="""
        SELECT * FROM page_docs WHERE delivery_id IS NOT NULL AND delivery_ts IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY delivery_id ORDER BY run_ts, page_id, doc_index) = 1""",
    lags="""SELECT floor((epoch_us(run_ts) - epoch_us(delivery_ts)) / 86400000000)::INT AS lag_days,
                   EXISTS (SELECT 1 FROM run_windows r WHERE r.run_ts < d.run_ts
                           AND delivery_ts BETWEEN window_from AND window_to) AS missed
            FROM first_docs d WHERE delivery_ts >= (SELECT min(run_ts) FROM delivery_pages)""",
)

ORPHAN_DELIVERIES = statement(
    """SELECT delivery_id, courier_ext_id, order_sum, run_ts AS skipped_run_ts, times_skipped,
              CASE WHEN recency > 1 THEN 'recovered'
                   WHEN courier_ext_id IN (SELECT courier_ext_id FROM valid_couriers)
                       THEN 'replayable'
                   ELSE 'unknown' END AS status
       FROM addressed WHERE NOT is_known
       QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY recency) = 1""",
    addressed=f"""
        SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY {LATEST_FIRST_ORDER}) AS recency,
               count(*) FILTER (NOT is_known) OVER (PARTITION BY delivery_id) AS times_skipped
        FROM screened_docs WHERE delivery_id IS NOT NULL AND courier_ext_id IS NOT NULL""",
)

RESTAGE_ORPHAN_DELIVERIES = statement(
    f"""SELECT {STAGE_FIELDS}, doc::VARCHAR AS payload, run_ts AS loaded_run_ts FROM restaged
        UNION ALL SELECT {STAGE_FIELDS}, doc::VARCHAR, NULL FROM staged_docs
                  WHERE staged_id NOT IN (SELECT delivery_id FROM restaged)""",
    replayable=f"""
        SELECT * FROM screened_docs WHERE delivery_id IS NOT NULL AND courier_ext_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY {LATEST_FIRST_ORDER}) = 1
            AND NOT is_known AND courier_ext_id IN (SELECT courier_ext_id FROM valid_couriers)""",
    restaged=f"""SELECT * FROM replayable
                 WHERE delivery_id NOT IN (SELECT delivery_id FROM ({RETRACTED_DELIVERIES}))""",
)
