SELECT *, if(event_id IN (SELECT event_id FROM silver_intervals), 'updated', 'inserted') AS action
FROM $latest_per_key
UNION ALL
SELECT *, 'untouched' FROM $read_silver ANTI JOIN bronze_events USING (event_id)
