SELECT source, start_ts, time_bucket(INTERVAL 6 HOUR, start_ts) AS bucket_ts, actual AS actual_gco2_kwh
FROM $points
WHERE actual IS NOT NULL
QUALIFY 1 IN (row_number() OVER (PARTITION BY source, bucket_ts ORDER BY start_ts),
              row_number() OVER (PARTITION BY source, bucket_ts ORDER BY start_ts DESC),
              row_number() OVER (PARTITION BY source, bucket_ts ORDER BY actual, start_ts),
              row_number() OVER (PARTITION BY source, bucket_ts ORDER BY actual DESC, start_ts))
