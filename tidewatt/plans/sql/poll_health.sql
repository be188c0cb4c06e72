WITH judged AS (
    SELECT DISTINCT response_id, source, fetch_ts, fetch_ts::DATE AS utc_day,
           CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'failed'
                WHEN document IS NULL THEN 'unreadable'
                WHEN len(data) > 0 THEN 'good'
                ELSE 'empty' END AS outcome,
           if(outcome = 'good', len(data), 0) AS elements,
           if(outcome = 'good',
              len([r FOR r IN data IF (r ->> '$.from') IS NOT NULL AND (r ->> '$.to') IS NOT NULL]),
              0) AS complete
    FROM $polls
), waited AS (
    SELECT *, lag(fetch_ts) OVER (PARTITION BY source, utc_day, outcome ORDER BY fetch_ts) AS previous
    FROM judged)
SELECT source, utc_day, count(*) AS polls,
       count(*) FILTER (outcome = 'failed') AS failed_polls,
       count(*) FILTER (outcome = 'unreadable') AS unreadable_polls,
       count(*) FILTER (outcome = 'empty') AS empty_polls,
       count(*) FILTER (outcome = 'good') AS good_polls,
       sum(complete)::BIGINT AS readings, sum(elements - complete)::BIGINT AS skipped_readings,
       max(date_diff('microsecond', previous, fetch_ts) / 1e6) FILTER (outcome = 'good')
           AS longest_wait_seconds
FROM waited
GROUP BY ALL
