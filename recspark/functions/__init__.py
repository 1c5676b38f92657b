"""Column expressions shared by the operators."""

from recspark.functions.dates import (
    as_of_date,
    folder_day,
    log_day_of,
    serving_day,
    serving_day_from_path,
    utc_instant,
)

__all__ = [
    "as_of_date",
    "folder_day",
    "log_day_of",
    "serving_day",
    "serving_day_from_path",
    "utc_instant",
]
