SELECT total_rows, rows_24h, warming_up, trend_ready, distribution_ready, coverage_start, coverage_end,
       latest_fetch, latest_source, latest_index, latest_forecast, latest_actual,
       coalesce(delta_text, 'N/A') AS delta_text
FROM $readiness
POSITIONAL JOIN $coverage
POSITIONAL JOIN $latest_fetch
POSITIONAL JOIN $latest_source
POSITIONAL JOIN $latest_kpis
