SELECT partition_id, msg_offset,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN document IS NULL THEN 'malformed'
            WHEN 'NULL' IN [coalesce(json_type(document, name), 'NULL')
                            FOR name IN ['event_id', 'from_ts', 'to_ts', 'fetched_at', 'source']]
                THEN 'missing_field'
            WHEN true IN [json_type(document, name) NOT IN ('NULL', 'VARCHAR')
                          FOR name IN ['event_id', 'from_ts', 'to_ts', 'fetched_at', 'source', 'index']]
              OR true IN [json_type(document, name) IN ('VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT')
                          FOR name IN ['forecast_gco2_kwh', 'actual_gco2_kwh']]
                THEN 'wrong_type'
            WHEN key IS DISTINCT FROM encode(document ->> 'event_id') THEN 'key_mismatch'
       END AS reason,
       coalesce(octet_length(value), 0) AS value_bytes
FROM $messages
WHERE reason IS NOT NULL
