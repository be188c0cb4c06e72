WITH observed AS (
    SELECT event_id, fetch_ts, forecast, actual, index
    FROM $bronze
    WHERE event_id IS NOT NULL AND fetch_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id, fetch_ts
                               ORDER BY forecast DESC, actual DESC, index DESC) = 1
), flagged AS (
    SELECT *, (forecast, actual, index) IS DISTINCT FROM
              lag((forecast, actual, index)) OVER (PARTITION BY event_id ORDER BY fetch_ts) AS opens
    FROM observed
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY event_id ORDER BY fetch_ts) AS version_no
    FROM flagged)
SELECT event_id, version_no, forecast AS forecast_gco2_kwh, actual AS actual_gco2_kwh, index,
       min(fetch_ts) AS valid_from,
       lead(min(fetch_ts)) OVER (PARTITION BY event_id ORDER BY version_no) AS valid_to,
       count(*) AS observations
FROM numbered
GROUP BY event_id, version_no, forecast, actual, index
