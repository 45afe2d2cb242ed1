"""Calendar expressions on ``TIMESTAMP_NTZ`` columns holding UTC wall-clock time.

All of them work on the wall-clock fields (``year``, ``month``, ``hour``) or on
an NTZ epoch, never on ``date_format`` of a zoned timestamp, so the session
time zone cannot move a reading into another hour, month or year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._col import ColumnOrName, col

HOUR_MICROS = 3_600_000_000


def ntz_epoch() -> Column:
    """1970-01-01 00:00 as a timestamp without time zone; the origin for epoch arithmetic."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def year_of(ts: ColumnOrName) -> Column:
    """UTC calendar year of a timestamp, as an integer."""
    return F.year(col(ts))


def year_label(ts: ColumnOrName) -> Column:
    """Four-digit year text, e.g. ``'2021'``."""
    return F.lpad(F.year(col(ts)).cast("string"), 4, "0")


def month_label(ts: ColumnOrName) -> Column:
    """Two-digit month text, e.g. ``'03'``."""
    return F.lpad(F.month(col(ts)).cast("string"), 2, "0")


def period_label(ts: ColumnOrName) -> Column:
    """Month label ``'yyyy_MM'`` of a timestamp."""
    return F.concat(year_label(ts), F.lit("_"), month_label(ts))


def period_start(label: ColumnOrName) -> Column:
    """First instant of the period named by a ``'yyyy'`` or ``'yyyy_MM'`` label.

    Malformed labels give NULL instead of failing the job.
    """
    c = col(label)
    year = F.substring(c, 1, 4)
    month = F.when(F.length(c) == 4, F.lit("01")).otherwise(F.substring(c, 6, 2))
    ok = c.rlike(r"^\d{4}(_\d{2})?$")
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            year.cast("int"), month.cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
        ),
    )


def year_start(year: ColumnOrName) -> Column:
    """1 January 00:00 of an integer year."""
    return F.try_make_timestamp_ntz(col(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def epoch_micros(ts: ColumnOrName) -> Column:
    """Microseconds since 1970-01-01 of an NTZ timestamp, independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", ntz_epoch(), col(ts))


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """NTZ timestamp of a count of microseconds since 1970-01-01."""
    return F.timestamp_add("MICROSECOND", col(micros), ntz_epoch())


def past_hour(ts: ColumnOrName) -> Column:
    """Microseconds of a timestamp after its last whole hour."""
    return F.pmod(epoch_micros(ts), F.lit(HOUR_MICROS))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole hours from ``start`` to ``end``."""
    return F.timestamp_diff("HOUR", col(start), col(end))


def add_hours(ts: ColumnOrName, hours: ColumnOrName | int) -> Column:
    """Shift an NTZ timestamp by a number of hours."""
    n = F.lit(hours) if isinstance(hours, int) else col(hours)
    return F.timestamp_add("HOUR", n, col(ts))


def hours_in_year(year: ColumnOrName) -> Column:
    """8784 for leap years, else 8760."""
    y = col(year)
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return F.when(leap, F.lit(8784)).otherwise(F.lit(8760)).cast("int")
