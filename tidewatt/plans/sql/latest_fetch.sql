SELECT max(fetch_ts) AS latest_fetch FROM $silver
