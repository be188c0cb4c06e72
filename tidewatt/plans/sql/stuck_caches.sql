WITH answers AS (
    SELECT DISTINCT response_id, source, fetch_ts::DATE AS utc_day,
           list_transform([data[1] ->> 'to'], lambda t: $instant)[1] AS end_ts,
           fetch_ts > end_ts + INTERVAL 2 HOUR AS stale
    FROM $polls
    WHERE http_status < 400 AND len(data) = 1
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY source, utc_day, end_ts, stale) AS repeats FROM answers)
SELECT source, utc_day, count(end_ts) AS polls, count(*) FILTER (stale) AS stale_polls,
       last(end_ts ORDER BY repeats, end_ts) FILTER (stale) AS stuck_on
FROM counted
GROUP BY source, utc_day
HAVING stale_polls > 0
