SELECT event_id, batch_day, stored.fetched_at_ts AS stored_fetch_ts, best.fetched_at_ts AS best_fetch_ts,
       stored.actual_gco2_kwh AS stored_actual, best.actual_gco2_kwh AS best_actual
FROM $daily_newest AS stored JOIN $latest_per_key AS best USING (event_id)
QUALIFY batch_day = max(batch_day) OVER (PARTITION BY event_id)
    AND best_fetch_ts IS NOT NULL AND (stored_fetch_ts IS NULL OR stored_fetch_ts < best_fetch_ts)
