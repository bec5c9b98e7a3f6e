"""Default values for plan parameters."""

from datetime import UTC, date, datetime

DEFAULT_REPORT_DATE = date(2026, 1, 14)
DEFAULT_PURGE_COUNTRY = "IN"

# Fields that producers have started sending in addition to the declared schema.
DEFAULT_ADDED_FIELDS = ("app_build",)

# Inclusive cutoff for model training data. The week ending on the report date is held out.
DEFAULT_HISTORY_END = date(2026, 1, 7)

# Time at which recovery drills stop, stall or upgrade the event stream.
DEFAULT_STREAM_STOP = datetime(2026, 1, 20, tzinfo=UTC)
