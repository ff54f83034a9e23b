"""Reference SQL (DuckDB dialect) shared by the jobs' test queries.

``CLEAN_EVENTS_CTE`` restates the clean-event rule: the event time is exactly
'YYYY-MM-DD HH:MM:SS UTC' and names a real date and time.
"""

CLEAN_EVENTS_CTE = """clean AS (
  SELECT CAST(try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS TIMESTAMP) AS event_time,
         event_type, product_id, category_id, category_code, brand, price, user_id, user_session,
         CAST(hour(try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC')) AS INTEGER) AS hour
  FROM store_events
  WHERE regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC')
    AND substr(event_time, 1, 4) <> '0000'
    AND try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') IS NOT NULL
)"""

MERGED_COUNTS_CTE = """merged AS (
  SELECT series_key, interval_start,
         CAST(sum(coalesce(view, 0)) AS BIGINT) AS view,
         CAST(sum(coalesce(cart, 0)) AS BIGINT) AS cart,
         CAST(sum(coalesce(remove_from_cart, 0)) AS BIGINT) AS remove_from_cart,
         CAST(sum(coalesce(purchase, 0)) AS BIGINT) AS purchase,
         CAST(count(*) AS BIGINT) AS chunks
  FROM interval_counts GROUP BY series_key, interval_start
)"""

DENSE_PURCHASES_CTE = MERGED_COUNTS_CTE + """,
bounds AS (SELECT series_key, min(interval_start) AS f, max(interval_start) AS l FROM merged GROUP BY series_key),
spine AS (SELECT series_key, unnest(generate_series(f, l, INTERVAL 5 MINUTE)) AS interval_start FROM bounds),
dense AS (
  SELECT s.series_key, s.interval_start,
         coalesce(m.view, 0) AS view, coalesce(m.cart, 0) AS cart,
         coalesce(m.remove_from_cart, 0) AS remove_from_cart,
         CAST(coalesce(m.purchase, 0) AS BIGINT) AS purchase,
         row_number() OVER (PARTITION BY s.series_key ORDER BY s.interval_start) AS pos,
         count(*) OVER (PARTITION BY s.series_key) AS n
  FROM spine s LEFT JOIN merged m USING (series_key, interval_start)
)"""


def with_clean(select_sql: str, *more_ctes: str) -> str:
    ctes = ",\n".join((CLEAN_EVENTS_CTE,) + more_ctes)
    return f"WITH {ctes}\n{select_sql}"
