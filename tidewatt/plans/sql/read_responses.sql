SELECT response_id, http_status, document IS NOT NULL AS readable, len(data)::INT AS elements
FROM $polls
