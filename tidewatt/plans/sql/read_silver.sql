SELECT * REPLACE (make_timestamp(epoch_us(fetched_at_ts)) AS fetched_at_ts) FROM silver_intervals
