SELECT event_id,
       CASE WHEN b.event_id IS NULL THEN 'silver_only'
            WHEN s.event_id IS NULL THEN 'bronze_only'
            WHEN (s.forecast_gco2_kwh, s.actual_gco2_kwh, s.index)
                 IS NOT DISTINCT FROM (b.forecast_gco2_kwh, b.actual_gco2_kwh, b.index) THEN 'same'
            WHEN b.fetched_at_ts > coalesce(s.fetched_at_ts, '-infinity') THEN 'silver_behind'
            WHEN s.fetched_at_ts > coalesce(b.fetched_at_ts, '-infinity') THEN 'silver_ahead'
            ELSE 'conflict' END AS status,
       s.fetched_at_ts AS silver_fetch_ts, b.fetched_at_ts AS bronze_fetch_ts,
       s.actual_gco2_kwh AS silver_actual, b.actual_gco2_kwh AS bronze_actual
FROM $read_silver AS s FULL JOIN $latest_per_key AS b USING (event_id)
