"""Column expressions: calendar and duration functions, validity rules."""

from tripmart.functions.rules import first_failed_rule, has_times, is_valid
from tripmart.functions.temporal import (
    pickup_date,
    pickup_hour,
    pickup_month,
    pickup_year,
    trip_duration_seconds,
    weekday_iso,
)

__all__ = [
    "first_failed_rule",
    "has_times",
    "is_valid",
    "pickup_date",
    "pickup_hour",
    "pickup_month",
    "pickup_year",
    "trip_duration_seconds",
    "weekday_iso",
]
