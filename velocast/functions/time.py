"""Time-bucket and calendar expressions for zone-free (TIMESTAMP_NTZ) clock times.

All of these are pure arithmetic on the clock reading: no session time zone or
daylight-saving rule is ever applied, so 02:30 on a clock-change day stays in hour 02.
(``date_trunc`` would return a zoned timestamp and move such readings.)
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO weekday numbers, Monday = 1 ... Sunday = 7.
SATURDAY_SUNDAY = (6, 7)
FRIDAY_TO_SUNDAY = (5, 6, 7)

# Full English weekday names in ISO order; used to order weekday profiles.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: Column | str) -> Column:
    """Strict parse of ``yyyy-MM-dd HH:mm:ss`` (or with ``T`` between date and time).

    Surrounding white space is ignored.  Anything else - empty text, ``NA``, other layouts,
    impossible dates such as 2011-02-30 - gives null instead of failing the job.
    """
    trimmed = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    well_formed = trimmed.rlike(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$")
    return F.when(well_formed, trimmed.try_cast("timestamp_ntz"))


def parse_date(text: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; null when it is not a valid calendar date."""
    return F.try_to_date(_col(text), "yyyy-MM-dd")


def floor_hour(ts: Column | str) -> Column:
    """The clock time cut to the whole hour (minutes, seconds and fractions set to zero)."""
    c = _col(ts)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )


def floor_day(ts: Column | str) -> Column:
    """Calendar date of a clock time."""
    return _col(ts).cast("date")


def month_key(ts: Column | str) -> Column:
    """``yyyy-MM`` text of the calendar month of a clock time (e.g. a table shard)."""
    return F.date_format(_col(ts), "yyyy-MM")


def iso_weekday(ts: Column | str) -> Column:
    """ISO weekday number: Monday 1 ... Sunday 7."""
    return F.weekday(_col(ts)) + F.lit(1)


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name, capital initial (``Monday`` ... ``Sunday``)."""
    # Looked up, not formatted: formatting would go through the session's time zone.
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAY_NAMES]), iso_weekday(ts))


def weekday_order(name: Column | str) -> Column:
    """1 for ``Monday`` through 7 for ``Sunday``; null for anything else."""
    positions = F.array_position(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), _col(name))
    return F.when(positions > 0, positions.cast("int"))


def weekend_flag(ts: Column | str, weekend_days: Iterable[int] = SATURDAY_SUNDAY) -> Column:
    """True when the ISO weekday of ``ts`` is one of ``weekend_days``."""
    return iso_weekday(ts).isin(*list(weekend_days))


def season_of_month(month: Column | str) -> Column:
    """Winter for December-February, Spring for March-May, Summer for June-August, else Fall.

    A null month falls through to Fall, like any month outside the first three seasons.
    """
    m = _col(month)
    return (
        F.when(m.isin(12, 1, 2), "Winter")
        .when(m.isin(3, 4, 5), "Spring")
        .when(m.isin(6, 7, 8), "Summer")
        .otherwise("Fall")
    )


def cyclical(value: Column | str, period: float) -> tuple[Column, Column]:
    """Sine and cosine of ``2 * pi * value / period``: a cyclic feature without a seam."""
    angle = F.lit(2.0 * math.pi) * _col(value).cast("double") / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def calendar_columns(ts: Column | str, weekend_days: Iterable[int] = SATURDAY_SUNDAY) -> dict[str, Column]:
    """Calendar columns of a clock time: year, month, day, hour, weekday, ISO week, weekend.

    ``year`` is the calendar year and ``week`` the ISO-8601 week, so 2011-01-01 is year 2011
    in week 52.
    """
    c = _col(ts)
    return {
        "year": F.year(c),
        "month": F.month(c),
        "day": F.dayofmonth(c),
        "hour": F.hour(c),
        "weekday": weekday_name(c),
        "week": F.weekofyear(c),
        "is_weekend": weekend_flag(c, weekend_days),
    }
