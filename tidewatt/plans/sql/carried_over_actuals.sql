WITH observed AS (
    SELECT source, start_ts, fetch_ts, max(actual) AS actual
    FROM $bronze
    WHERE source IS NOT NULL AND start_ts IS NOT NULL AND fetch_ts IS NOT NULL AND actual IS NOT NULL
    GROUP BY ALL
), intervals AS (
    SELECT source, start_ts, first_actual, arg_max(actual, fetch_ts) AS final_actual,
           date_diff('microsecond', min(fetch_ts), min(fetch_ts) FILTER (actual <> first_actual)) / 1e6
               AS corrected_after_seconds
    FROM (SELECT *, first(actual) OVER (PARTITION BY source, start_ts ORDER BY fetch_ts) AS first_actual
          FROM observed)
    GROUP BY ALL)
SELECT later.*
FROM intervals AS later
JOIN intervals AS earlier ON earlier.source = later.source
 AND earlier.start_ts = later.start_ts - INTERVAL 30 MINUTE AND earlier.final_actual = later.first_actual
