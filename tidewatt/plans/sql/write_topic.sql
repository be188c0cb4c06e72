SELECT * FROM $publish_readings
