"""Calendar and clock expressions used by the trip features.

All are plain column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Part-of-day labels by hour of day, in code order (0 = Early ... 4 = Late_night).
PART_OF_DAY = [("Early", 0, 7), ("Morning", 8, 11), ("Afternoon", 12, 17),
               ("Evening", 18, 20), ("Late_night", 21, 23)]

# Pattern of a clock text: optional surrounding blanks and a leading
# "N days " part, then the hour before the first colon.
_HOUR_PATTERN = r"^\s*(?:\d+ days\s+)?(\d+):"


def iso_week_key(date: Column) -> Column:
    """ISO year, '_', unpadded ISO week: 2021-01-03 gives '2020_53'."""
    return F.concat_ws("_", F.extract(F.lit("YEAROFWEEK"), date).cast("string"),
                       F.weekofyear(date).cast("string"))


def iso_week_start(date: Column) -> Column:
    """Monday of the ISO week of ``date``."""
    return F.date_sub(date, F.weekday(date))


def sunday_week_start(date: Column) -> Column:
    """Sunday on or before ``date``."""
    return F.date_sub(date, F.dayofweek(date) - 1)


def sunday_week_key(date: Column) -> Column:
    """``YYYYWW`` of the Sunday-start week: week 1 begins on the year's first Sunday.

    2021-01-02 gives 202052, 2021-01-03 gives 202101.
    """
    s = sunday_week_start(date)
    return (F.year(s) * 100 + F.floor((F.dayofyear(s) - 1) / 7) + 1).cast("int")


def weekday_number(date: Column) -> Column:
    """Monday = 1 ... Sunday = 7."""
    return (F.weekday(date) + 1).cast("int")


def weekday_name(date: Column) -> Column:
    """Full English weekday name."""
    return F.date_format(date, "EEEE")


def hour_of(time_text: Column) -> Column:
    """Hour of a clock text such as '0 days 07:31:17', '07:31' or ' 7:31:17'.

    Null when the text is null or holds no hour in 0..23.
    """
    raw = F.regexp_extract(time_text, _HOUR_PATTERN, 1)
    hour = F.nullif(raw, F.lit("")).try_cast("int")
    return F.when((hour >= 0) & (hour <= 23), hour)


def part_of_day(hour: Column) -> Column:
    """Early 0-7, Morning 8-11, Afternoon 12-17, Evening 18-20, Late_night 21-23."""
    expr = None
    for label, lo, hi in PART_OF_DAY:
        cond = hour.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr
