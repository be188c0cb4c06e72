-- Responses with their body as JSON, if it is an object, and the elements of its data array.
SELECT response_id, source, scope, make_timestamp(epoch_us(fetched_at)) AS fetch_ts, http_status,
       replace(strftime(fetch_ts, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS fetch_text,
       CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS document,
       CASE WHEN json_type(document, '$.data') = 'ARRAY' THEN json_extract(document, '$.data[*]') END AS data
FROM api_responses
