"""Views, KPIs and chart data for the monitoring dashboard."""
