SELECT * FROM $shape_events
