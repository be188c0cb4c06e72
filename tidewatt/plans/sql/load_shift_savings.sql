WITH windows AS (
    SELECT source, utc_day, avg(actual) OVER two_hours AS outcome
    FROM $points
    WINDOW two_hours AS (PARTITION BY source, utc_day ORDER BY start_ts
                         RANGE BETWEEN CURRENT ROW AND INTERVAL 90 MINUTE FOLLOWING)
    QUALIFY count(delta) OVER two_hours = 4
), outcomes AS (
    SELECT source, utc_day, avg(outcome) AS average, min(outcome) AS lowest FROM windows GROUP BY ALL)
SELECT source, count(*) AS days, avg(average - mean_actual) AS mean_saving,
       avg(average - lowest) AS possible_saving, count(*) FILTER (mean_actual = lowest) AS best_choices
FROM $cleanest_window JOIN outcomes USING (source, utc_day)
WHERE mean_actual IS NOT NULL
GROUP BY source
