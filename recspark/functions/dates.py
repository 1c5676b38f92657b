"""Day arithmetic.

A log file lands in ``.../date=YYYY-MM-DD/<name>.csv``; that folder is the
*log day* L and is authoritative, whatever ``date`` the rows carry inside the
file. Lists computed from day L serve day ``D = L + 1``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_FOLDER_PREFIX = "date="


def folder_day(path: Column | str) -> Column:
    """Log day of a file path, taken from its ``date=YYYY-MM-DD`` folder; null if absent.

    The folder is the path segment just before the file name. Plain string
    slicing and a plain cast rather than a regular expression and a date format:
    this runs on every log row. A cast also takes days of one digit, which the
    places of the dashes and the last digit rule out.
    """
    path = F.col(path) if isinstance(path, str) else path
    folder = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    text = F.substring(folder, len(_FOLDER_PREFIX) + 1, 10)
    return F.when(
        folder.like(f"{_FOLDER_PREFIX}____-__-__") & F.substring(text, 10, 1).between("0", "9"),
        text.try_cast("date"),
    )


def serving_day(log_day: Column | str) -> Column:
    """Serving day of a log day: the next calendar day."""
    log_day = F.col(log_day) if isinstance(log_day, str) else log_day
    return F.date_add(log_day, 1)


def serving_day_from_path(path: Column | str = "file_path") -> Column:
    """Serving day of a log row, from the folder of the file it came from."""
    return serving_day(folder_day(path))


def to_date_value(value: dt.date | str) -> dt.date:
    """A Python date from a date or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def log_day_of(serving: dt.date | str) -> dt.date:
    """Log day whose files feed a serving day."""
    return to_date_value(serving) - dt.timedelta(days=1)


def as_of_date(as_of: dt.date | str | None) -> Column:
    """The day a serving query treats as today; the session's current date if None."""
    if as_of is None:
        return F.current_date()
    return F.lit(to_date_value(as_of))


def utc_instant(value: dt.datetime | str) -> Column:
    """A timestamp literal for an instant given in UTC, independent of the session zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))
