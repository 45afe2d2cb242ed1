"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from .calendar import (
    add_hours,
    epoch_micros,
    from_epoch_micros,
    hours_between,
    hours_in_year,
    month_label,
    ntz_epoch,
    past_hour,
    period_label,
    period_start,
    year_label,
    year_of,
    year_start,
)
from .codes import COUNTRY_CODES, country_code
from .text import fingerprint, parse_measure, run_duration, snapshot_of, split_field

__all__ = [
    "COUNTRY_CODES",
    "add_hours",
    "country_code",
    "epoch_micros",
    "fingerprint",
    "from_epoch_micros",
    "hours_between",
    "hours_in_year",
    "month_label",
    "ntz_epoch",
    "parse_measure",
    "past_hour",
    "period_label",
    "period_start",
    "run_duration",
    "snapshot_of",
    "split_field",
    "year_label",
    "year_of",
    "year_start",
]
