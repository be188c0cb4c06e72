WITH marks AS (
    SELECT source, ingested_at AS mark
    FROM $read_bronze_stream
    WHERE ingested_at BETWEEN TIMESTAMP '2025-03-31' AND TIMESTAMP '2025-04-04 18:00:00'
    UNION
    SELECT source, unnest([TIMESTAMP '2025-03-31', TIMESTAMP '2025-04-04 18:00:00']) FROM feeds)
SELECT source, lag(mark) OVER (PARTITION BY source ORDER BY mark) AS silent_from, mark AS silent_until,
       mark = TIMESTAMP '2025-04-04 18:00:00' AS ongoing
FROM marks JOIN feeds USING (source)
QUALIFY date_diff('microsecond', silent_from, mark) > 5e6 * poll_seconds
