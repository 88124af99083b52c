"""Default thresholds and dates. Each can be overridden through a job parameter."""

from datetime import UTC, date, datetime

# Trending repositories have more than 500 stars and are under 30 days old. Rankings keep ten rows.
POPULAR_STARS = 500
RECENT_DAYS = 30
TOP_K = 10

# Default reporting period. Results never depend on the system clock, so reruns are reproducible.
STORED_DAY = date(2023, 12, 31)
FIRST_DAY = date(2024, 1, 1)
FORECAST_DAY = date(2024, 1, 21)
LAST_DAY = date(2024, 1, 28)
RESTORE_TIMESTAMP = datetime(2024, 1, 15, tzinfo=UTC)
