SELECT response_id, position, from_ts, to_ts, scope,
       sha256(from_ts || '|' || to_ts || '|' || scope) AS event_id
FROM $require_bounds
