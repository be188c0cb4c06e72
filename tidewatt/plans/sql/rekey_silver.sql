WITH respelled AS (
    SELECT *,
           scope IS NOT NULL AND epoch_us(start_ts) % 60000000 = 0
                             AND epoch_us(end_ts) % 60000000 = 0 AS repairable,
           if(repairable, strftime(start_ts, '%Y-%m-%dT%H:%MZ'), from_ts) AS new_from,
           if(repairable, strftime(end_ts, '%Y-%m-%dT%H:%MZ'), to_ts) AS new_to,
           if(repairable, sha256(new_from || '|' || new_to || '|' || scope), event_id) AS new_id
    FROM $silver LEFT JOIN feeds USING (source))
SELECT new_id AS event_id, new_from AS from_ts, new_to AS to_ts, forecast_gco2_kwh, actual_gco2_kwh,
       index, fetched_at, source, fetched_at_ts, count(*) OVER (PARTITION BY new_id) AS merged_rows
FROM respelled
QUALIFY row_number() OVER (PARTITION BY new_id ORDER BY fetched_at_ts DESC, respelled.event_id DESC) = 1
