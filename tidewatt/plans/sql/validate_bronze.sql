WITH checked AS (
    SELECT batch_day,
           NOT regexp_full_match(coalesce(event_id, ''), '[0-9a-f]{64}') AS bad_key,
           start_ts IS NULL AS bad_start, end_ts IS NULL AS bad_end, fetch_ts IS NULL AS bad_fetch,
           source IS NULL AS no_source, end_ts <> start_ts + INTERVAL 30 MINUTE AS bad_length,
           epoch_us(start_ts) % 1800000000 <> 0 AS off_grid,
           forecast < 0 OR actual < 0 OR NOT isfinite(forecast_gco2_kwh)
                                      OR NOT isfinite(actual_gco2_kwh) AS bad_measure,
           index NOT IN ('very low', 'low', 'moderate', 'high', 'very high') AS unknown_index
    FROM $bronze)
SELECT batch_day, rule, count(*) AS row_count, count(*) FILTER (failed) AS failed_rows
FROM checked UNPIVOT INCLUDE NULLS (failed FOR rule IN (COLUMNS(* EXCLUDE (batch_day))))
GROUP BY ALL
