"""Default reporting period for the queries: twelve weeks in spring 2025."""

from datetime import UTC, date, datetime

REPORT_TIME = datetime(2025, 6, 30, tzinfo=UTC)

# Models are trained on data before these cutoffs and evaluated on the rest of the period.
HOLDOUT_START = datetime(2025, 6, 16, tzinfo=UTC)
RETURN_CUTOFF = datetime(2025, 6, 2, tzinfo=UTC)
FORECAST_WEEK = date(2025, 6, 23)
