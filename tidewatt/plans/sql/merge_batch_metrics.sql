WITH merged AS (
    SELECT batch_day, row_number() OVER batches = 1 AS is_new,
           fetched_at_ts < lag(fetched_at_ts) OVER batches AS is_stale,
           actual_gco2_kwh IS NULL AND lag(actual_gco2_kwh) OVER batches IS NOT NULL AS erases
    FROM $daily_newest
    WINDOW batches AS (PARTITION BY event_id ORDER BY batch_day)
), input AS (
    SELECT batch_day, count(*) AS input_rows, count(*) - count(event_id) AS keyless_rows
    FROM $bronze
    GROUP BY ALL)
SELECT batch_day, input_rows, keyless_rows, count(*) FILTER (is_new) AS inserted,
       count(*) FILTER (NOT is_new) AS updated, count(*) FILTER (is_stale) AS stale_updates,
       count(*) FILTER (erases) AS erased_actuals,
       (sum(inserted) OVER (ORDER BY batch_day))::BIGINT AS silver_rows
FROM input LEFT JOIN merged USING (batch_day)
GROUP BY batch_day, input_rows, keyless_rows
