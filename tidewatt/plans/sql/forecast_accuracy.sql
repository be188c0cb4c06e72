SELECT source, date_trunc('week', start_ts)::DATE AS week_start, count(*) AS points, avg(delta) AS bias,
       avg(abs(delta)) AS mae, sqrt(avg(delta * delta)) AS rmse,
       100 * avg(abs(delta) / if(actual > 0, actual, NULL)) AS mape
FROM $points
WHERE delta IS NOT NULL
GROUP BY ALL
