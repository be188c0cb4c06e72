WITH bronze AS (FROM $bronze WHERE fetch_ts IS NOT NULL)
SELECT event_id, measured.source, measured.from_ts, measured.actual AS last_actual,
       measured.fetch_ts AS last_measured_ts, newest.fetch_ts AS newest_fetch_ts
FROM bronze AS newest JOIN bronze AS measured USING (event_id)
WHERE newest.age = 1 AND newest.actual IS NULL AND measured.actual IS NOT NULL
QUALIFY measured.age = min(measured.age) OVER (PARTITION BY event_id) AND measured.fetch_ts < newest.fetch_ts
