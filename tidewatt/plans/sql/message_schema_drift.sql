SELECT field_name,
       CASE WHEN kind IN $numbers THEN 'number' WHEN kind = 'VARCHAR' THEN 'string'
            ELSE lower(kind) END AS json_type,
       count(*) AS messages, min(appended_at) AS first_seen, max(appended_at) AS last_seen,
       field_name IN ('event_id', 'from_ts', 'to_ts', 'forecast_gco2_kwh', 'actual_gco2_kwh', 'index',
                      'fetched_at', 'source') AS declared
FROM (SELECT appended_at, unnest(json_keys(document)) AS field_name,
             unnest(json_type(document, '$.*')) AS kind
      FROM $messages)
GROUP BY ALL
