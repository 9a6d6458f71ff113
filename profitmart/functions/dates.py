"""Calendar and time helpers."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


@dataclass(frozen=True)
class Calendar:
    """A contiguous daily calendar, both ends inclusive.

    ``date_id`` is the 0-based day offset from ``start``, so a date's key is
    plain arithmetic and the fact never has to join the calendar.
    """

    start: dt.date = dt.date(2016, 1, 1)
    end: dt.date = dt.date(2016, 12, 31)

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(f"calendar end {self.end} is before start {self.start}")

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def contains(self, date_col: Column) -> Column:
        return date_col.between(F.lit(self.start), F.lit(self.end))

    def date_id(self, date_col: Column) -> Column:
        """``date_id`` of the day, NULL when the day is NULL or outside."""
        return F.when(
            self.contains(date_col),
            F.datediff(date_col, F.lit(self.start)).cast("bigint"),
        )

    def id_of(self, day: dt.date) -> int:
        return (day - self.start).days

    def date_of_id(self, date_id: Column) -> Column:
        return F.date_add(F.lit(self.start), date_id.cast("int"))


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of a timestamp, in UTC whatever the session zone."""
    return F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(utc_day_number(ts))


def day_start_micros(date_col: Column, plus_days: int = 0) -> Column:
    """Microseconds since the epoch of midnight UTC starting ``date + plus_days``."""
    return (F.unix_date(date_col).cast("bigint") + plus_days) * MICROS_PER_DAY
