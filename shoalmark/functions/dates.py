"""Event date parsing and month arithmetic."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    dayofyear,
    floor,
    lit,
    make_date,
    nullif,
    regexp_extract,
    struct,
    trim,
    when,
)

from shoalmark.functions.columns import ColumnOrName, as_column

DAYS_PER_YEAR = 365.25

_YEAR = r"(?!0000)\d{4}"
_DAY = rf"{_YEAR}-\d\d?-\d\d?"
DATE_ONLY_PATTERN = rf"\A *{_DAY} *\z"


def parse_day(text: ColumnOrName) -> Column:
    """Parse ``text`` as a ``yyyy-M-d`` date, ignoring surrounding spaces. Return null if it is invalid.

    The pattern rejects timestamps, ranges and partial dates first, because the cast would accept some of them.
    """
    text = as_column(text)
    return when(text.rlike(DATE_ONLY_PATTERN), text.try_cast("date"))


def event_period(text: ColumnOrName) -> Column:
    """Parse common event date formats into ``struct<date_form, first_day, last_day>``.

    ``date_form`` is day, timestamp, range, month, year, missing or invalid; the last two have null bounds.
    Timestamps use the date as written, without time zone conversion.
    """
    text = trim(as_column(text))

    def extract_date(pattern: str) -> Column:
        return nullif(regexp_extract(text, pattern, 1), lit("")).try_cast("date")

    def build_period(date_form: str, first_day: Column, last_day: Column) -> Column:
        return struct(
            lit(date_form).alias("date_form"),
            first_day.alias("first_day"),
            last_day.alias("last_day"),
        )

    null_date = lit(None).cast("date")
    day = parse_day(text)
    timestamp_date = extract_date(rf"\A({_DAY})[T ]\d\d:\d\d")
    start = extract_date(rf"\A({_DAY})/{_DAY}\z")
    end = extract_date(rf"\A{_DAY}/({_DAY})\z")
    month = extract_date(rf"\A({_YEAR}-\d\d)\z")
    year = extract_date(rf"\A({_YEAR})\z")
    return (
        when(
            text.isNull() | (text == ""), build_period("missing", null_date, null_date)
        )
        .when(day.isNotNull(), build_period("day", day, day))
        .when(
            timestamp_date.isNotNull(),
            build_period("timestamp", timestamp_date, timestamp_date),
        )
        .when(start <= end, build_period("range", start, end))
        .when(month.isNotNull(), build_period("month", month, F.last_day(month)))
        .when(
            year.isNotNull(),
            build_period("year", year, F.last_day(add_months(year, 11))),
        )
        .otherwise(build_period("invalid", null_date, null_date))
    )


def season_angle(day: ColumnOrName = "event_date") -> Column:
    """Return the day of the year as an angle in radians."""
    return dayofyear(day) * (2 * math.pi / DAYS_PER_YEAR)


def month_start(year: ColumnOrName = "year", month: ColumnOrName = "month") -> Column:
    """Return the first day of the month."""
    return make_date(year, month, lit(1))


def month_index(year: ColumnOrName = "year", month: ColumnOrName = "month") -> Column:
    """Convert a year and month to an index that increases by one each month."""
    return as_column(year) * 12 + as_column(month) - 1


def split_month_index(index: ColumnOrName) -> dict[str, Column]:
    """Convert a ``month_index`` back to ``year`` and ``month`` columns."""
    index = as_column(index)
    return {"year": floor(index / 12), "month": index % 12 + 1}
