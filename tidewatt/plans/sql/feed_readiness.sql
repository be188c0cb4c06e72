SELECT source, bool_or(scope IS NOT NULL) AS registered, count(event_id) AS total_rows,
       count(*) FILTER (start_ts >= TIMESTAMP '2025-03-30') AS rows_24h,
       total_rows > 0 AS has_data, total_rows < 10 AS warming_up, rows_24h >= 2 AS trend_ready,
       rows_24h > 0 AS distribution_ready, max(fetch_ts) AS latest_fetch,
       date_diff('microsecond', latest_fetch, TIMESTAMP '2025-03-31') / 1e6 AS age_seconds
FROM feeds FULL JOIN $silver USING (source)
WHERE source IS NOT NULL
GROUP BY source
