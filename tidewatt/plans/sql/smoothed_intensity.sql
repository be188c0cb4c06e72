WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT source, start_ts, actual, row_number() OVER in_time AS n,
           0.5::DOUBLE ** (date_diff('minute', lag(start_ts) OVER in_time, start_ts) / 180) AS memory
    FROM $points
    WHERE actual IS NOT NULL
    WINDOW in_time AS (PARTITION BY source ORDER BY start_ts)
), steps AS (
    SELECT source, n, start_ts, actual, actual AS smoothed FROM numbered WHERE n = 1
    UNION ALL
    SELECT p.source, p.n, p.start_ts, p.actual, memory * smoothed + (1 - memory) * p.actual
    FROM steps JOIN numbered AS p ON p.source = steps.source AND p.n = steps.n + 1)
SELECT source, start_ts, actual AS actual_gco2_kwh, smoothed FROM steps
