SELECT source, if(total > 0, printed[1] || ' → ' || printed[2], 'No data yet.') AS coverage_text,
       if(total > 0, printed[3], 'N/A') AS latest_fetch_text, if(total > 0, source, 'N/A') AS source_text
FROM (SELECT source, count(event_id) AS total,
             list_transform([min(start_ts), max(end_ts), max(fetch_ts)], lambda t: $printed) AS printed
      FROM feeds LEFT JOIN $silver USING (source)
      GROUP BY source)
