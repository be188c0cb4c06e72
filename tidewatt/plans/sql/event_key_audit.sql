SELECT event_id, from_ts, to_ts, source,
       CASE WHEN scope IS NULL THEN 'unknown_source'
            WHEN from_ts IS NULL OR to_ts IS NULL THEN 'missing_bound'
            ELSE 'mismatch' END AS reason,
       sha256(from_ts || '|' || to_ts || '|' || scope) AS expected_id, count(*) AS row_count
FROM bronze_events LEFT JOIN feeds USING (source)
WHERE event_id IS NOT NULL AND event_id IS DISTINCT FROM expected_id
GROUP BY ALL
