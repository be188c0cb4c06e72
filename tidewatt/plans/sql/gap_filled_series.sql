WITH points AS $points, grid AS (
    SELECT source, unnest(generate_series(min(start_ts), max(start_ts), INTERVAL 30 MINUTE)) AS start_ts
    FROM points
    GROUP BY source
), measured AS (
    SELECT source, start_ts, actual FROM points WHERE actual IS NOT NULL
), candidates AS (
    SELECT grid.*, p.actual, p.forecast,
           CASE WHEN p.actual IS NULL AND b.start_ts <= a.start_ts + INTERVAL 3 HOUR
                THEN a.actual + (b.actual - a.actual) * date_diff('minute', a.start_ts, grid.start_ts)
                                                      / date_diff('minute', a.start_ts, b.start_ts)
           END AS on_line
    FROM grid
    LEFT JOIN points AS p USING (source, start_ts)
    ASOF LEFT JOIN measured AS a ON a.source = grid.source AND grid.start_ts > a.start_ts
    ASOF LEFT JOIN measured AS b ON b.source = grid.source AND grid.start_ts < b.start_ts)
SELECT source, start_ts, coalesce(actual, on_line, forecast) AS intensity,
       CASE WHEN actual IS NOT NULL THEN 'actual' WHEN on_line IS NOT NULL THEN 'interpolated'
            WHEN forecast IS NOT NULL THEN 'forecast' ELSE 'missing' END AS origin
FROM candidates
