WITH flagged AS (
    SELECT source, fetch_ts, count(DISTINCT response_id) AS polls,
           fetch_ts > lag(fetch_ts) OVER (PARTITION BY source ORDER BY fetch_ts) + INTERVAL 20 MINUTE AS opens
    FROM $polls
    WHERE http_status < 400
    GROUP BY source, fetch_ts)
SELECT source, min(fetch_ts) AS session_start, max(fetch_ts) AS session_end, sum(polls)::BIGINT AS polls
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY source ORDER BY fetch_ts) AS session_no FROM flagged)
GROUP BY source, session_no
