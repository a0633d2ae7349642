"""Partial release dates and report periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Release-date text shapes: year, year-month, year-month-day.
YEAR_SHAPE = r"^[0-9]{4}\z"
MONTH_SHAPE = r"^[0-9]{4}-[0-9]{2}\z"
DAY_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_release_date(text: Column | str) -> Column:
    """Release text to a date by its own shape, ignoring the precision label.

    ``yyyy`` is January 1, ``yyyy-MM`` day 1 of the month, ``yyyy-MM-dd`` that
    day.  Year 0000, impossible dates and every other shape give NULL.  The
    text is used exactly as landed: no trimming or case change.
    """
    t = F.col(text) if isinstance(text, str) else text
    padded = (F.when(t.rlike(YEAR_SHAPE), F.concat(t, F.lit("-01-01")))
              .when(t.rlike(MONTH_SHAPE), F.concat(t, F.lit("-01")))
              .when(t.rlike(DAY_SHAPE), t))
    return F.when(~t.startswith("0000"), padded.try_cast("date"))


def previous_period_start(start: dt.date, end: dt.date) -> dt.date:
    """Start of the adjacent earlier period with the same number of days."""
    return start - (end - start) - dt.timedelta(days=1)


def default_period(today: dt.date) -> tuple[dt.date, dt.date]:
    """First day of the current month through today."""
    return today.replace(day=1), today
