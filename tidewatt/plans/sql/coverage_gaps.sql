SELECT source,
       max(end_ts) OVER (PARTITION BY source ORDER BY start_ts
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_start,
       start_ts AS gap_end, date_diff('microsecond', gap_start, gap_end) / 6e7 AS gap_minutes
FROM $silver
WHERE source IS NOT NULL AND start_ts < end_ts
QUALIFY gap_start < gap_end
