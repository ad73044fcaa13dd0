"""Date expressions.

Raw exports store dates as text, mostly ISO ``YYYY-MM-DD`` but sometimes
day-first ``DD/MM/YYYY`` and sometimes junk. Parsing is strict: a value is
read as ISO when it is a valid ISO date, else as day-first when valid, else it
becomes null. Spark's ``try_to_date`` resolves strictly (no lenient month or
day overflow, no single-digit fields), so two fixed patterns are enough and
nothing is guessed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = "yyyy-MM-dd"
DAY_FIRST_PATTERN = "dd/MM/yyyy"

# English month names, January first, and day names, Monday first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: str | Column) -> Column:
    """The text read as a strict ISO date, null when it is not one."""
    return F.try_to_date(_col(c), ISO_PATTERN)


def mixed_date(c: str | Column) -> Column:
    """ISO first, day-first as fallback, null when neither is a valid date."""
    c = _col(c)
    return F.coalesce(F.try_to_date(c, ISO_PATTERN), F.try_to_date(c, DAY_FIRST_PATTERN))


def date_key(d: str | Column) -> Column:
    """Smart integer key ``yyyymmdd`` of a date column (null stays null)."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(k: str | Column) -> Column:
    """Inverse of :func:`date_key`."""
    k = _col(k)
    return F.make_date((k / 10000).cast("int"), ((k / 100).cast("int") % 100), k % 100)


def key_year(k: str | Column) -> Column:
    return (_col(k) / 10000).cast("int")


def key_month(k: str | Column) -> Column:
    return ((_col(k) / 100).cast("int") % 100).cast("int")


def month_name(month: str | Column) -> Column:
    """English full month name of a month number 1-12."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), _col(month).cast("int"))


def month_abbrev(month: str | Column) -> Column:
    """English three-letter month abbreviation of a month number 1-12."""
    return F.element_at(F.array(*[F.lit(m[:3]) for m in MONTH_NAMES]), _col(month).cast("int"))


def day_name(day_of_week: str | Column) -> Column:
    """English day name of a day-of-week number, 0 = Monday."""
    return F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), _col(day_of_week).cast("int") + 1)
