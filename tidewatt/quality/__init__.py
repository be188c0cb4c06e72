"""Data quality checks for polls, the topic, Bronze and Silver."""
