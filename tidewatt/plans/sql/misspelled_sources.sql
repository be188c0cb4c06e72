WITH unambiguous AS (
    SELECT source AS feed, scope FROM feeds QUALIFY count(*) OVER (PARTITION BY lower(trim(source, ' '))) = 1)
SELECT source, feed, count(*) AS row_count,
       count(*) FILTER (event_id = sha256(from_ts || '|' || to_ts || '|' || scope)) AS confirmed_rows
FROM bronze_events JOIN unambiguous ON lower(trim(source, ' ')) = lower(trim(feed, ' '))
WHERE source <> feed
GROUP BY source, feed
