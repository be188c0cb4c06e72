SELECT response_id, source, scope, fetch_ts AS fetched_at, http_status, position::INT AS position,
       reading ->> '$.from' AS from_ts, reading ->> '$.to' AS to_ts,
       CASE WHEN json_type(reading, '$.intensity.forecast') IN $numbers
            THEN (reading ->> '$.intensity.forecast')::DOUBLE END AS forecast_gco2_kwh,
       CASE WHEN json_type(reading, '$.intensity.actual') IN $numbers
            THEN (reading ->> '$.intensity.actual')::DOUBLE END AS actual_gco2_kwh,
       reading ->> '$.intensity.index' AS index
FROM (SELECT * EXCLUDE (document, data), unnest(data) AS reading, generate_subscripts(data, 1) AS position
      FROM $polls
      WHERE http_status < 400)
