SELECT stage, coalesce(strftime(list_transform([from_ts], lambda t: $instant)[1], '%Y-%m-%d'), 'unknown') AS day_label,
       count(*) AS row_count, count(DISTINCT event_id) AS key_count,
       sum(actual_gco2_kwh) FILTER (isfinite(actual_gco2_kwh)) AS actual_sum
FROM (SELECT 'bronze' AS stage, event_id, from_ts, actual_gco2_kwh FROM bronze_events
      UNION ALL SELECT 'silver_copied', event_id, from_ts, actual_gco2_kwh FROM silver_intervals
      UNION ALL SELECT 'silver_merged', event_id, from_ts, actual_gco2_kwh FROM $merge_upsert)
GROUP BY ALL
