SELECT source, batch_day, row_count, sorted[1] AS min_us, sorted[(row_count + 1) // 2] AS median_us,
       sorted[(row_count * 95 + 99) // 100] AS p95_us, sorted[-1] AS max_us,
       len([latency FOR latency IN sorted IF latency > 60000000]) AS slow_rows
FROM (SELECT source, batch_day, count(*) AS row_count,
             list_sort(list(date_diff('microsecond', fetch_ts, ingested_at))) AS sorted
      FROM $bronze
      WHERE source IS NOT NULL AND fetch_ts IS NOT NULL
      GROUP BY ALL)
