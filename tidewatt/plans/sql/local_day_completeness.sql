WITH located AS (
    SELECT source, actual, coalesce(zones.name, 'UTC') AS zone_name,
           timezone(zone_name, timezone('UTC', start_ts))::DATE AS local_day
    FROM $points JOIN feeds USING (source)
    LEFT JOIN pg_timezone_names() AS zones ON zones.name = time_zone
), calendar AS (
    SELECT source, zone_name,
           unnest(generate_series(min(local_day), max(local_day), INTERVAL 1 DAY))::DATE AS local_day
    FROM located
    GROUP BY source, zone_name
), sized AS (
    SELECT source, local_day,
           len([half_hour FOR half_hour IN range(local_day - 1, local_day + 2, INTERVAL 30 MINUTE)
                IF timezone(zone_name, timezone('UTC', half_hour))::DATE = local_day]) AS expected_points
    FROM calendar)
SELECT source, local_day, expected_points, count(zone_name) AS points, count(actual) AS actual_points,
       avg(actual) AS mean_actual, actual_points = expected_points AS complete
FROM sized LEFT JOIN located USING (source, local_day)
GROUP BY source, local_day, expected_points
