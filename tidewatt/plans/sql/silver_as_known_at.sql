SELECT event_id, known.from_ts, known.to_ts, known.forecast_gco2_kwh, known.actual_gco2_kwh, known.index,
       known.fetched_at, known.source, known.fetch_ts AS fetched_at_ts,
       (known.forecast_gco2_kwh, known.actual_gco2_kwh, known.index)
           IS DISTINCT FROM (newest.forecast_gco2_kwh, newest.actual_gco2_kwh, newest.index) AS revised_since
FROM $bronze AS known JOIN $latest_per_key AS newest USING (event_id)
WHERE ingested_at <= TIMESTAMP '2025-04-02 12:00:00'
QUALIFY age = min(age) OVER (PARTITION BY event_id)
