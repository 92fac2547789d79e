"""Default dates for the named queries. Jobs never read the system clock, so reruns are deterministic."""

from datetime import date, datetime

RUN_TIME = datetime(2026, 2, 1)
REPORTING_DAY = date(2026, 1, 10)
HALF_YEAR_CLOSE = date(2025, 6, 30)
YEAR_CLOSE = date(2025, 12, 31)
