"""Reports on intensity series, forecasts and revisions."""
