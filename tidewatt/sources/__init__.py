"""Data sources and sinks: topics, landing files and tables."""
