"""Default dates and timestamps for the jobs, chosen for a dataset whose Silver table ends on 2025-03-31."""

from datetime import UTC, date, datetime

SILVER_AS_OF = datetime(2025, 3, 31, tzinfo=UTC)
SILVER_TRAINED_BEFORE = datetime(2025, 3, 29, tzinfo=UTC)
FORECAST_DAY = datetime(2025, 3, 30, tzinfo=UTC)
FIRST_RESTATED_DAY = date(2025, 3, 29)
LAST_RESTATED_DAY = date(2025, 3, 31)

BRONZE_START = datetime(2025, 3, 31, tzinfo=UTC)
FIRST_TICK = datetime(2025, 3, 31, 1, tzinfo=UTC)
KNOWN_AT = datetime(2025, 4, 2, 12, tzinfo=UTC)
PRUNED_BEFORE = datetime(2025, 4, 3, tzinfo=UTC)
BRONZE_TRAINED_BEFORE = datetime(2025, 4, 3, tzinfo=UTC)
BRONZE_END = datetime(2025, 4, 4, 18, tzinfo=UTC)

FIRST_INGESTION_START = datetime(2025, 4, 5, tzinfo=UTC)
TOPIC_END = datetime(2025, 4, 5, 18, tzinfo=UTC)
RESPONSES_AS_OF = datetime(2025, 4, 7, tzinfo=UTC)
