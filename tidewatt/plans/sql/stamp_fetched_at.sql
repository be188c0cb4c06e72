SELECT response_id, fetch_text AS fetched_at FROM $polls
