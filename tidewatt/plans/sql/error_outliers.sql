SELECT source, start_ts, delta AS forecast_actual_delta, median_delta,
       median(abs(delta - median_delta)) OVER (PARTITION BY source) AS mad,
       (delta - median_delta) / nullif(mad, 0) AS score
FROM (SELECT *, median(delta) OVER (PARTITION BY source) AS median_delta
      FROM $points
      WHERE delta IS NOT NULL)
QUALIFY abs(score) > 5
