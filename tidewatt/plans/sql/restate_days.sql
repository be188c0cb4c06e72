WITH restated AS (
    SELECT * FROM $latest_per_key
    WHERE list_transform([from_ts], lambda t: $instant)[1]::DATE BETWEEN '2025-03-29' AND '2025-03-31')
SELECT * FROM restated
UNION ALL
SELECT * FROM $read_silver ANTI JOIN restated USING (event_id)
