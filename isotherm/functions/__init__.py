"""Column expressions shared by the jobs."""
from isotherm.functions.timecols import (
    add_hours, epoch_to_utc, hour_start, seconds_between, weekday_monday0,
)

__all__ = [
     "add_hours", "epoch_to_utc",
    "hour_start", "seconds_between", "weekday_monday0",
]
