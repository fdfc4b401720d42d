"""Column expressions for week numbers and week windows."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketkin.settings import WeekWindow

FIRST_MONDAY = datetime.date(1970, 1, 5)


def week_of(timestamp: Column) -> Column:
    """Return the Monday-to-Sunday week number of a date or timestamp, counted from `FIRST_MONDAY`."""
    return F.floor(F.datediff(timestamp.cast("date"), F.lit(FIRST_MONDAY)) / 7)


def in_window(week: Column, window: WeekWindow) -> Column:
    return week.between(window.start, window.end) if window.length else F.lit(False)
