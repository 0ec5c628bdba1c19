"""Default reporting dates and random seed for the predefined queries."""

from datetime import UTC, date, datetime

AS_OF = date(2025, 7, 1)
"""The first day after the reporting period."""

VALUATION_DATE = date(2025, 6, 30)
"""The last day of the reporting period."""

LOAD_TIME = datetime(2025, 7, 2, tzinfo=UTC)
"""The load timestamp of the first delivery after the reporting period."""

SEED = 7
