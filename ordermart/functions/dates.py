"""Date and time column expressions.

All of them assume the session time zone is UTC (see ``session.ensure_utc``):
a date key is the UTC calendar date of a timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of a cursor: sortable, with all six fractional digits.
CURSOR_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

MICROS_PER_HOUR = 3_600_000_000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(ts: Column | str) -> Column:
    """The date of a timestamp; every ``*_dim_id`` column is a date."""
    return F.to_date(_col(ts))


def month_text(ts: Column | str) -> Column:
    """'yyyy-MM' of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "MM")


def cursor_text(ts: Column | str) -> Column:
    """Sortable cursor text with six fractional digits."""
    return F.date_format(_col(ts), CURSOR_FORMAT)


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed hours from ``earlier`` to ``later``, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(MICROS_PER_HOUR)


# Calendar attributes of a date, in US English.

def calendar_labels(d: Column | str) -> dict[str, Column]:
    d = _col(d)
    return {
        "description": F.date_format(d, "MMMM d, yyyy"),
        "day_name": F.date_format(d, "EEEE"),
        "month_name": F.date_format(d, "MMMM"),
        "year_month_day": F.date_format(d, "yyyy-MM-dd"),
        "year_and_month": F.date_format(d, "yyyy-MM"),
    }


def calendar_parts(d: Column | str) -> dict[str, Column]:
    d = _col(d)
    return {
        "day_of_month": F.dayofmonth(d).cast("bigint"),
        "day_of_year": F.dayofyear(d).cast("bigint"),
        "month_of_year": F.month(d).cast("bigint"),
        "year_name": F.year(d).cast("bigint"),
    }


def calendar_weeks(d: Column | str) -> dict[str, Column]:
    """US week numbers: weeks run Sunday to Saturday.

    Week 1 of a year is the week holding 1 January, so the last days of
    December that share a week with 1 January belong to week 1 of the next
    year. Week of year is therefore the week of the Saturday that ends the
    day's week. Week of month is the Sunday-to-Saturday row of the month.
    ``dayofweek`` gives 1 for Sunday through 7 for Saturday.
    """
    d = _col(d)
    saturday = F.date_add(d, F.lit(7) - F.dayofweek(d))
    week_of_year = F.floor((F.dayofyear(saturday) - 1) / 7) + 1
    first_of_month = F.trunc(d, "MM")
    week_of_month = F.floor((F.dayofmonth(d) + F.dayofweek(first_of_month) - 2) / 7) + 1
    return {
        "week_of_month": week_of_month.cast("bigint"),
        "week_of_year": week_of_year.cast("bigint"),
    }


def weekend_flag(d: Column | str) -> Column:
    """'Y' on Saturday and Sunday, else 'N'."""
    return F.when(F.dayofweek(_col(d)).isin(1, 7), F.lit("Y")).otherwise(F.lit("N"))
