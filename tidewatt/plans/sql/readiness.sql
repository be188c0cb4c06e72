SELECT count(*) AS total_rows, count(*) FILTER (start_ts >= TIMESTAMP '2025-03-30') AS rows_24h,
       total_rows > 0 AS has_data, total_rows < 10 AS warming_up, rows_24h >= 2 AS trend_ready,
       rows_24h > 0 AS distribution_ready
FROM $silver
