"""Construct, shift, parse, format and extract fields from timezone-naive timestamps."""

import datetime as dt
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    datediff,
    dayofmonth,
    least,
    lit,
    make_dt_interval,
    quarter,
    regexp_replace,
    try_make_timestamp_ntz,
    weekday,
    weekofyear,
    when,
)

from panelcast.functions.columns import ColumnOrName, as_column
from panelcast.functions.frequencies import (
    HOUR,
    BusinessHours,
    Days,
    FixedInterval,
    Frequency,
    frequency,
)

# Map strftime directives to Spark datetime patterns. A minus sign disables zero padding.
_DATE_PATTERNS = {
    "%Y": "yyyy",
    "%y": "yy",
    "%m": "MM",
    "%-m": "M",
    "%B": "MMMM",
    "%b": "MMM",
    "%d": "dd",
    "%-d": "d",
    "%j": "DDD",
    "%A": "EEEE",
    "%a": "EEE",
}
_TIME_PATTERNS = {
    "%H": "HH",
    "%-H": "H",
    "%I": "hh",
    "%-I": "h",
    "%p": "a",
    "%M": "mm",
    "%S": "ss",
    "%f": "SSSSSS",
}
_DIRECTIVE = re.compile(r"(%-?.)")

# Directives supported for parsing, with the default used when a format omits the field.
_FIELD_DEFAULTS = {"Y": "1900", "m": "1", "d": "1", "H": "0", "M": "0", "S": "0"}


def make_time(
    year: Column | int,
    month: Column | int = 1,
    day: Column | int = 1,
    hour: Column | int = 0,
    minute: Column | int = 0,
    second: Column | float = 0,
) -> Column:
    """Build a timestamp from its components, returning NULL if they are invalid."""
    return try_make_timestamp_ntz(*map(lit, (year, month, day, hour, minute, second)))


def is_weekend(time: ColumnOrName) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (weekday(time) >= 5).cast("int")


_DATE_PART_FUNCTIONS = {
    "year": F.year,
    "quarter": quarter,
    "month": F.month,
    "week": weekofyear,
    "day": dayofmonth,
    "weekday": weekday,
    "weekend": is_weekend,
    "hour": F.hour,
    "minute": F.minute,
    "second": F.second,
}


def date_part(time: ColumnOrName, part: str) -> Column:
    """Extract a date or time field as an integer. ``week`` is the ISO week; ``weekday`` is 0 for Monday."""
    if part not in _DATE_PART_FUNCTIONS:
        raise ValueError(
            f"part must be one of {sorted(_DATE_PART_FUNCTIONS)}, not {part!r}"
        )
    return _DATE_PART_FUNCTIONS[part](time)


def period_label(time: ColumnOrName, freq: Frequency | str) -> Column:
    """Return the label of the period containing ``time``. For ``H``, ``D``, ``MS`` or ``AS``, this is truncation."""
    freq = frequency(freq)
    return freq.label(freq.period(time))


def duration(amount: Column | dt.timedelta | str, unit: str | None = None) -> Column:
    """Build an interval from a timedelta, a string such as ``"4 hours 15 min"``, or a numeric column and ``unit``."""
    if not isinstance(amount, Column):
        return lit(pd.Timedelta(amount).to_pytimedelta())
    if unit is None:
        raise ValueError("a column of amounts needs a unit")
    return amount * lit(pd.Timedelta(1, unit).to_pytimedelta())


def add_duration(
    time: ColumnOrName, amount: Column | dt.timedelta | str, unit: str | None = None
) -> Column:
    """Add a fixed :func:`duration` to a timestamp."""
    return as_column(time).cast("timestamp_ntz") + duration(amount, unit)


def _shift_business_hours(time: Column, hours: int, freq: BusinessHours) -> Column:
    """Shift a timestamp by business hours.

    Closing time and the next opening time are equivalent. A result on that boundary resolves to the opening
    time when shifting forward and to the closing time otherwise.
    """
    period = freq.period(time)
    elapsed = least(time - freq.label(period), lit(HOUR.width))
    carry = (
        (elapsed == HOUR.width).cast("int")
        if hours >= 0
        else -(elapsed == dt.timedelta(0)).cast("int")
    )
    return freq.label(period + hours + carry) + (elapsed - carry * lit(HOUR.width))


def shift_time(time: ColumnOrName, periods: int, freq: Frequency | str) -> Column:
    """Shift a timestamp by a whole number of periods.

    Fixed-length frequencies add a multiple of their length, and business hours count only working time. Other
    frequencies shift to the n-th anchor date strictly after the input date, or before it for negative ``periods``,
    and preserve the time of day.
    """
    freq = frequency(freq)
    time = as_column(time).cast("timestamp_ntz")
    if isinstance(freq, FixedInterval | Days):
        return add_duration(time, freq.width * periods)
    if isinstance(freq, BusinessHours):
        return _shift_business_hours(time, periods, freq)
    date = time.cast("date")
    period = freq.period(date)
    anchor = freq.label(period)
    adjustment = (
        -(anchor > date).cast("int") if periods > 0 else (anchor < date).cast("int")
    )
    return time + make_dt_interval(
        datediff(freq.label(period + adjustment + periods), date)
    )


def format_time(time: ColumnOrName, fmt: str) -> Column:
    """Format a timestamp using strftime directives, with English month and day names."""
    time = as_column(time).cast("timestamp_ntz")
    date = time.cast("date")
    # Spark formats in the session time zone, so format the time of day on a date with no DST transition.
    time_of_day = make_time(2001) + (time - date.cast("timestamp_ntz"))
    parts = []
    for token in filter(None, _DIRECTIVE.split(fmt)):
        if not token.startswith("%"):
            parts.append(lit(token))
        elif token in _DATE_PATTERNS:
            parts.append(date_format(date, _DATE_PATTERNS[token]))
        elif token in _TIME_PATTERNS:
            parts.append(date_format(time_of_day, _TIME_PATTERNS[token]))
        else:
            raise ValueError(f"cannot format the directive {token!r}")
    return concat(*parts)


def _to_iso_string(text: Column, fmt: str) -> Column:
    """Rewrite a string in ISO field order, returning NULL if it does not match ``fmt``."""
    fields, pattern = dict(_FIELD_DEFAULTS), ""
    for token in _DIRECTIVE.split(fmt):
        if not token.startswith("%"):
            pattern += re.escape(token)
            continue
        field = token[-1]
        if field not in fields:
            raise ValueError(f"cannot parse the directive {token!r}")
        digits = (
            "(?!0000)[0-9]{4}"
            if field == "Y"
            else "[0-9]{1,2}" if "-" in token else "[0-9]{2}"
        )
        pattern += f"(?<{field}>{digits})"
        fields[field] = f"${{{field}}}"
    pattern = rf"\A{pattern}\z"
    replacement = "{Y}-{m}-{d} {H}:{M}:{S}".format(**fields)
    return when(text.rlike(pattern), regexp_replace(text, pattern, replacement))


def parse_time(text: ColumnOrName, *formats: str) -> Column:
    """Parse a timestamp using the first matching strftime format; NULL if none matches or the value is invalid.

    Directives such as ``%m`` require two digits, while ``%-m`` accepts one or two. Spark's lenient parser is
    avoided because it uses the session time zone and would shift timestamps that fall in a DST gap.
    """
    text = as_column(text)
    return coalesce(*(_to_iso_string(text, fmt) for fmt in formats)).try_cast(
        "timestamp_ntz"
    )
