"""Timezone-naive date and timestamp functions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour, minute, month, unix_date, when, year

from apronworks.functions.columns import ColumnOrName, as_column

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Spark's casts also accept partial dates, time zones and trailing text, so validate the format first.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"


def iso_date(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DD``. Other formats and invalid dates become null."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def iso_time(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DD[T ]HH:MM:SS[.ffffff]``. Other formats and invalid timestamps become null."""
    text = as_column(text)
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def epoch_micros(time: ColumnOrName) -> Column:
    """Return microseconds since 1970-01-01, treating every day as 24 hours."""
    elapsed = as_column(time) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (elapsed.cast("decimal(18,6)") * 1_000_000).cast("long")


def _day_number(time: Column) -> Column:
    return unix_date(time.cast("date"))


def _month_number(time: Column) -> Column:
    return year(time) * 12 + month(time)


def _minute_number(time: Column) -> Column:
    return (_day_number(time).cast("long") * 24 + hour(time)) * 60 + minute(time)


_UNIT_NUMBERS = {"minute": _minute_number, "day": _day_number, "month": _month_number}


def boundary_diff(unit: str, start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the minute, day or month boundaries crossed: January 31 to February 1 is one month."""
    if unit not in _UNIT_NUMBERS:
        raise ValueError(f"unit must be one of {sorted(_UNIT_NUMBERS)}, not {unit!r}")
    to_ordinal = _UNIT_NUMBERS[unit]
    return to_ordinal(as_column(end)) - to_ordinal(as_column(start))
