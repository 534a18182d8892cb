"""Calendar arithmetic of the reminder schedule."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, date):
        return F.lit(c)
    return F.col(c)


def parse_day(text) -> Column:
    """Parse ``yyyy-M-d`` text with nothing around it; anything else is NULL."""
    text = _col(text)
    return F.when(text.rlike(DAY_PATTERN), F.try_to_date(text, "yyyy-M-d"))


def day_of_week(d) -> Column:
    """Day of the week, Sunday = 1 to Saturday = 7."""
    return F.dayofweek(_col(d))


def weeks_between(end, start) -> Column:
    """Signed number of week boundaries (Sundays) crossed from ``start`` to ``end``.

    Saturday to the next Sunday is one week and Sunday to Saturday none. The
    numerator is always a multiple of 7, so the division is exact.
    """
    end, start = _col(end), _col(start)
    return ((F.datediff(end, start) - day_of_week(end) + day_of_week(start)) / 7).cast("long")


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def local_time(ts, zone: str) -> Column:
    """Wall-clock time of an instant in a named zone such as ``Asia/Jakarta``."""
    return F.convert_timezone(F.current_timezone(), F.lit(zone), _col(ts).cast("timestamp_ntz"))


def local_date(ts, zone: str) -> Column:
    """Calendar date of an instant in a named zone."""
    return local_time(ts, zone).cast("date")
