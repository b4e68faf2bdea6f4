"""Column expressions shared by the jobs; all are built-in Spark functions."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, which do not count at either end of a text field.
_EDGE_CONTROL = "".join(map(chr, range(0x21)))

# An optional minus sign followed by decimal digits.
_INTEGER_TEXT = r"^-?[0-9]+$"

# A plain decimal number: sign, digits, optional fraction, optional exponent.
_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: str | Column) -> Column:
    """Remove characters U+0000..U+0020 from both ends; inner text stays."""
    return F.btrim(col_of(c), F.lit(_EDGE_CONTROL))


def parse_long(text: str | Column) -> Column:
    """Parse ``-?digits`` as a 64-bit integer; anything else, or overflow, is null."""
    c = col_of(text)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("bigint"))


def parse_decimal(text: str | Column) -> Column:
    """Parse a plain decimal number as a double; words such as 'nan' are null."""
    c = col_of(text)
    return F.when(c.rlike(_DECIMAL_TEXT), c.try_cast("double"))


def utc_month(epoch_seconds: str | Column) -> Column:
    """The UTC calendar month of epoch seconds as 'yyyyMM' (null stays null).

    Day arithmetic on the epoch keeps it independent of the session time
    zone and valid for every value, including 0 and values after 2038.
    """
    days = F.floor(col_of(epoch_seconds) / F.lit(86400)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyyMM")


def month_bounds(month: str) -> tuple[int, int]:
    """Epoch seconds [start, end) of a 'yyyyMM' month in UTC."""
    year, mon = int(month[:4]), int(month[4:6])
    start = calendar.timegm(dt.date(year, mon, 1).timetuple())
    nxt = dt.date(year + (mon == 12), mon % 12 + 1, 1)
    return start, calendar.timegm(nxt.timetuple())
