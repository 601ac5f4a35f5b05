"""Calendar expressions.

``date_key`` is computed arithmetically (year * 10000 + month * 100 + day),
which keeps it in generated code and needs no calendar join.  Month and day
names are the full English names (Spark formats dates in the US locale);
``iso_day_of_week`` counts Monday as 1 and Sunday as 7.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: Column | str) -> Column:
    """``yyyyMMdd`` integer of a date or timestamp; NULL stays NULL."""
    d = F.to_date(_c(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_c(c)), "MM")


def month_name(c: Column | str) -> Column:
    """Full English month name (``January``)."""
    return F.date_format(_c(c), "MMMM")


def iso_day_of_week(c: Column | str) -> Column:
    """ISO day of week: Monday 1 ... Sunday 7."""
    return (F.weekday(_c(c)) + 1).cast("int")


def day_name(c: Column | str) -> Column:
    """Full English day name (``Monday``)."""
    return F.date_format(_c(c), "EEEE")


def timestamp_to_text(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a timestamp."""
    return F.date_format(_c(c), "yyyy-MM-dd HH:mm:ss")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """(end - start) in hours as a double; negative when end is earlier."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)).cast("double") / 3.6e9


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a ``datetime`` or ``yyyy-MM-dd HH:mm:ss`` text.

    Built from text so the value never passes through the Python process's
    local time zone.
    """
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp_ntz(F.lit(text))


def date_literal(value) -> Column:
    """A date literal from a ``date`` or ``yyyy-MM-dd`` text."""
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d")
    return F.to_date(F.lit(text))
