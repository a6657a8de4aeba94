"""Default as-of date and load time for the named queries.

The queries take their dates as arguments and never read the wall clock, so reruns are
deterministic. The CLI passes the current time instead.
"""

from datetime import date, datetime, timezone

AS_OF = date(2026, 3, 1)
LOAD_TIME = datetime(2026, 5, 13, tzinfo=timezone.utc)


def now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(timezone.utc)
