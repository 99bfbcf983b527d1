"""Calendar frequencies identified by pandas offset aliases.

A frequency indexes its periods with consecutive integers. For any calendar rule, resampling is then a
``groupBy`` on the period index, and missing periods are gaps in that index. Timestamps are timezone-naive,
so results do not depend on the session time zone.
"""

import datetime as dt
import re
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    date_add,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    greatest,
    last_day,
    least,
    lit,
    make_dt_interval,
    pmod,
    unix_date,
    when,
    year,
)

from panelcast.functions import arrays
from panelcast.functions.columns import ColumnOrName, as_column, let
from panelcast.functions.numbers import floor_div

EPOCH = dt.datetime(1970, 1, 1)
# 1 January 1970 was a Thursday (Monday = 0).
EPOCH_WEEKDAY = 3


class Frequency(Protocol):
    """A rule that buckets dates and timestamps into consecutively indexed periods."""

    def period(self, time: ColumnOrName) -> Column:
        """Return the index of the period containing a date or timestamp."""

    def label(self, period: ColumnOrName) -> Column:
        """Return the period's label: a date, or a timestamp for periods shorter than a day."""


def _to_date(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def _from_day_number(days: Column) -> Column:
    return date_from_unix_date(days.cast("int"))


@dataclass(frozen=True)
class FixedInterval:
    """Fixed-length periods, counted from ``origin`` and labelled by their start time."""

    width: dt.timedelta
    origin: dt.datetime = EPOCH

    def _origin(self) -> Column:
        return lit(self.origin.isoformat(sep=" ")).cast("timestamp_ntz")

    def period(self, time: ColumnOrName) -> Column:
        elapsed = as_column(time).cast("timestamp_ntz") - self._origin()
        microseconds = call_function("div", elapsed, lit(dt.timedelta.resolution))
        width = lit(self.width // dt.timedelta.resolution)
        return call_function("div", microseconds - pmod(microseconds, width), width)

    def label(self, period: ColumnOrName) -> Column:
        return self._origin() + lit(self.width) * as_column(period)


@dataclass(frozen=True)
class Days:
    """Periods of ``count`` days, labelled by their start date. Period 0 starts ``offset`` days after the epoch."""

    count: int = 1
    offset: int = 0

    @property
    def width(self) -> dt.timedelta:
        return dt.timedelta(days=self.count)

    def period(self, time: ColumnOrName) -> Column:
        return floor_div(unix_date(_to_date(time)) - self.offset, self.count)

    def label(self, period: ColumnOrName) -> Column:
        return _from_day_number(as_column(period) * self.count + self.offset)


@dataclass(frozen=True)
class AnchoredInterval:
    """Fixed-length periods anchored at midnight of the date in the ``origin`` column instead of the epoch."""

    length: FixedInterval | Days
    origin: str

    def _days(self) -> Column:
        return make_dt_interval(unix_date(self.origin))

    def period(self, time: ColumnOrName) -> Column:
        return self.length.period(as_column(time).cast("timestamp_ntz") - self._days())

    def label(self, period: ColumnOrName) -> Column:
        start = self.length.label(period).cast("timestamp_ntz") + self._days()
        return start if isinstance(self.length, FixedInterval) else _to_date(start)


@dataclass(frozen=True)
class Weeks:
    """Weeks running Monday through Sunday, labelled by the Sunday."""

    def period(self, time: ColumnOrName) -> Column:
        return floor_div(unix_date(_to_date(time)) + EPOCH_WEEKDAY, 7)

    def label(self, period: ColumnOrName) -> Column:
        return _from_day_number(as_column(period) * 7 + (6 - EPOCH_WEEKDAY))


@dataclass(frozen=True)
class Months:
    """Calendar months, quarters (``count=3``) or years (``count=12``), labelled by their first or last day."""

    count: int = 1
    at_end: bool = False

    def period(self, time: ColumnOrName) -> Column:
        date = _to_date(time)
        return floor_div((year(date) - EPOCH.year) * 12 + F.month(date) - 1, self.count)

    def label(self, period: ColumnOrName) -> Column:
        first_month = (as_column(period) * self.count).cast("int")
        epoch_date = _from_day_number(lit(0))
        if self.at_end:
            return last_day(add_months(epoch_date, first_month + (self.count - 1)))
        return add_months(epoch_date, first_month)


@dataclass(frozen=True)
class HalfMonths:
    """Semi-monthly periods starting on the 1st and 15th, or on the 15th and month end if ``at_end`` is set."""

    at_end: bool = False

    def period(self, time: ColumnOrName) -> Column:
        date = _to_date(time)
        index = Months().period(date) * 2 + (dayofmonth(date) >= 15).cast("int")
        return index + (date == last_day(date)).cast("int") if self.at_end else index

    def label(self, period: ColumnOrName) -> Column:
        period = as_column(period)
        days_from_first = when(period % 2 != 0, 14).otherwise(-1 if self.at_end else 0)
        return date_add(Months().label(floor_div(period, 2)), days_from_first)


@dataclass(frozen=True)
class BusinessDays:
    """Monday to Friday, excluding ``holidays``. Non-business days roll back to the previous business day."""

    holidays: frozenset[dt.date] = frozenset()

    def _closed_weekdays(self) -> list[int]:
        """Return the sorted indices of the holidays in a weekday-only calendar."""
        days = (
            divmod((day - EPOCH.date()).days + EPOCH_WEEKDAY, 7)
            for day in self.holidays
        )
        return sorted(week * 5 + weekday for week, weekday in days if weekday < 5)

    @staticmethod
    def _step_over(index: Column, thresholds: list[int], direction: int) -> Column:
        """Shift ``index`` by one in ``direction`` for each threshold less than or equal to it."""
        if not thresholds:
            return index
        return let(index, lambda n: n + direction * arrays.count_at_most(thresholds, n))

    def period(self, time: ColumnOrName) -> Column:
        weekday_index = Weeks().period(time) * 5 + least(
            F.weekday(_to_date(time)), lit(4)
        )
        return self._step_over(weekday_index, self._closed_weekdays(), -1)

    def label(self, period: ColumnOrName) -> Column:
        post_holiday_periods = [
            holiday_index - i for i, holiday_index in enumerate(self._closed_weekdays())
        ]
        weekday_index = self._step_over(as_column(period), post_holiday_periods, 1)
        return _from_day_number(
            weekday_index + floor_div(weekday_index, 5) * 2 - EPOCH_WEEKDAY
        )


@dataclass(frozen=True)
class BusinessMonths:
    """Periods anchored on the first or last business day of each ``months`` period.

    A date maps to the latest anchor on or before it, or to the earliest on or after it if ``closing`` is set.
    """

    months: Months
    days: BusinessDays = BusinessDays()
    closing: bool = False

    def period(self, time: ColumnOrName) -> Column:
        date = _to_date(time)
        month = self.months.period(date)
        anchor = self.label(month)
        return (
            month + (date > anchor).cast("int")
            if self.closing
            else month - (date < anchor).cast("int")
        )

    def label(self, period: ColumnOrName) -> Column:
        boundary = self.months.label(period)
        if self.months.at_end:
            return self.days.label(self.days.period(boundary))
        return self.days.label(self.days.period(date_sub(boundary, 1)) + 1)


@dataclass(frozen=True)
class BusinessHours:
    """Hourly periods within weekday business hours. Other times roll back to the previous business hour."""

    opens: int = 9
    hours: int = 8

    def period(self, time: ColumnOrName) -> Column:
        time = as_column(time).cast("timestamp_ntz")
        last_slot = lit(self.hours - 1)
        hours_since_open = greatest(
            least(F.hour(time) - self.opens, last_slot), lit(-1)
        )
        slot = when(F.weekday(_to_date(time)) < 5, hours_since_open).otherwise(
            last_slot
        )
        return BusinessDays().period(time) * self.hours + slot

    def label(self, period: ColumnOrName) -> Column:
        period = as_column(period)
        day = BusinessDays().label(floor_div(period, self.hours))
        hour = (pmod(period, lit(self.hours)) + self.opens).cast("int")
        return day.cast("timestamp_ntz") + make_dt_interval(hours=hour)


HOUR = FixedInterval(dt.timedelta(hours=1))
DAY = Days()
WEEK = Weeks()
MONTH = Months()
MONTH_END = Months(at_end=True)
QUARTER_END = Months(3, at_end=True)
YEAR_END = Months(12, at_end=True)

# Map offset aliases that accept a multiplier, such as "2T", to their timedelta units.
_TIME_UNITS = {
    "H": "hours",
    "T": "minutes",
    "S": "seconds",
    "L": "milliseconds",
    "U": "microseconds",
}

# Map aliases from newer pandas versions to their legacy equivalents.
_FREQUENCY_ALIASES = {
    "ME": "M",
    "SME": "SM",
    "BME": "BM",
    "CBME": "CBM",
    "QE": "Q",
    "BQE": "BQ",
    "Y": "A",
    "YE": "A",
    "YS": "AS",
    "BYE": "BA",
    "BYS": "BAS",
    "bh": "BH",
    "h": "H",
    "min": "T",
    "s": "S",
    "ms": "L",
    "us": "U",
}


def is_sub_hourly(freq: Frequency) -> bool:
    """Check whether periods are shorter than an hour, in which case a single series may be too large for one task."""
    return isinstance(freq, FixedInterval) and freq.width < HOUR.width


def needs_origin(freq: Frequency) -> bool:
    """Check whether periods have a fixed length that does not evenly divide a day, making them origin-dependent."""
    return isinstance(freq, FixedInterval | Days) and bool(DAY.width % freq.width)


def _calendar_rules(custom_calendar: BusinessDays) -> dict[str, Frequency]:
    """Map calendar offset aliases to frequencies. Aliases starting with C use the holidays in ``custom_calendar``."""
    return {
        "B": BusinessDays(),
        "C": custom_calendar,
        "W": WEEK,
        "M": MONTH_END,
        "SM": HalfMonths(at_end=True),
        "BM": BusinessMonths(MONTH_END, closing=True),
        "CBM": BusinessMonths(MONTH_END, custom_calendar),
        "MS": MONTH,
        "SMS": HalfMonths(),
        "BMS": BusinessMonths(MONTH),
        "CBMS": BusinessMonths(MONTH, custom_calendar),
        "Q": QUARTER_END,
        "BQ": BusinessMonths(QUARTER_END, closing=True),
        "QS": Months(3),
        "BQS": BusinessMonths(Months(3)),
        "A": YEAR_END,
        "BA": BusinessMonths(YEAR_END, closing=True),
        "AS": Months(12),
        "BAS": BusinessMonths(Months(12)),
        "BH": BusinessHours(),
    }


def frequency(
    alias: Frequency | str,
    holidays: Iterable[dt.date] = (),
    origin: dt.datetime = EPOCH,
) -> Frequency:
    """Resolve an alias such as ``"W"``, ``"MS"`` or ``"2T"`` to a frequency. Frequency objects are returned as is.

    ``holidays`` apply to ``C``, ``CBM`` and ``CBMS``. Fixed-length periods are counted from
    ``origin``, which matters when their length does not evenly divide a day.
    """
    if not isinstance(alias, str):
        return alias
    digits, name = re.fullmatch(r"([1-9][0-9]*)?(.*)", alias).groups()
    multiplier = int(digits or 1)
    name = _FREQUENCY_ALIASES.get(name, name)
    if name in _TIME_UNITS:
        return FixedInterval(dt.timedelta(**{_TIME_UNITS[name]: multiplier}), origin)
    if name == "D":
        return Days(multiplier, (origin - EPOCH).days)
    rules = _calendar_rules(BusinessDays(frozenset(holidays)))
    if multiplier == 1 and name in rules:
        return rules[name]
    raise ValueError(f"unsupported frequency {alias!r}")
