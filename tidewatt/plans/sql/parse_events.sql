SELECT partition_id, msg_offset, document IS NOT NULL AS readable,
       document ->> 'event_id' AS event_id, document ->> 'from_ts' AS from_ts,
       document ->> 'to_ts' AS to_ts,
       CASE WHEN json_type(document, 'forecast_gco2_kwh') IN $numbers
            THEN (document ->> 'forecast_gco2_kwh')::DOUBLE END AS forecast_gco2_kwh,
       CASE WHEN json_type(document, 'actual_gco2_kwh') IN $numbers
            THEN (document ->> 'actual_gco2_kwh')::DOUBLE END AS actual_gco2_kwh,
       document ->> 'index' AS index, document ->> 'fetched_at' AS fetched_at,
       document ->> 'source' AS source
FROM $messages
