"""Run time resolution, reporting periods and wall-clock arithmetic.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert TIMESTAMP_NTZ values through the session
time zone, which shifts them around daylight saving transitions. These helpers avoid that conversion.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

HOME_ZONE = "Asia/Kolkata"

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1)

TimeLike = datetime | date | str


def _now(zone: str) -> datetime:
    return datetime.now(ZoneInfo(zone))


def run_clock(as_of: TimeLike | None = None, zone: str = HOME_ZONE) -> datetime:
    """Return ``as_of`` as a naive datetime in ``zone``, defaulting to the current time."""
    if as_of is None:
        as_of = _now(zone)
    elif isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of)
    elif not isinstance(as_of, datetime):
        as_of = datetime.combine(as_of, time.min)
    return (
        as_of.astimezone(ZoneInfo(zone)).replace(tzinfo=None) if as_of.tzinfo else as_of
    )


def format_run_label(as_of: TimeLike) -> str:
    """Format a run time as a folder name that sorts chronologically and can be parsed by ``run_clock``."""
    return run_clock(as_of).strftime("%Y%m%dT%H%M%S.%f")


def month_start(timestamp: TimeLike, month_offset: int = 0) -> date:
    """Return the first day of the month containing ``timestamp``, shifted by ``month_offset`` months."""
    timestamp = run_clock(timestamp)
    year, month = divmod(timestamp.year * 12 + timestamp.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def timestamp_ntz_literal(timestamp: TimeLike) -> Column:
    """Return ``timestamp`` as a TIMESTAMP_NTZ literal."""
    return F.expr(_timestamp_sql(timestamp))


def _timestamp_sql(timestamp: TimeLike) -> str:
    return f"TIMESTAMP_NTZ '{run_clock(timestamp).isoformat(' ')}'"


def interval_literal(length: timedelta) -> Column:
    """Return ``length`` as an interval literal."""
    return F.expr(f"INTERVAL {length // MICROSECOND} MICROSECONDS")


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"a period cannot end on {self.last}, before its start on {self.first}"
            )

    @classmethod
    def months(cls, first: TimeLike | None, last: TimeLike) -> Period:
        """Build a period of whole months from ``first`` (unbounded if ``None``) through ``last``."""
        return cls(
            date.min if first is None else month_start(first),
            month_start(last, 1) - DAY,
        )

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    def holds(self, column: str) -> Column:
        """Check whether a timestamp is in the period. Compares the column directly to allow predicate pushdown."""
        return F.expr(
            f"{column} >= {_timestamp_sql(self.first)} AND {column} < {_timestamp_sql(self.last + DAY)}"
        )


def previous_month(as_of: TimeLike, include_last_day: bool = True) -> Period:
    """Return the calendar month before ``as_of``, optionally excluding its last day."""
    month_end = month_start(as_of) - DAY
    return Period(
        month_start(as_of, -1), month_end if include_last_day else month_end - DAY
    )


def day_period(as_of: TimeLike) -> Period:
    """Return the single-day period containing ``as_of``."""
    day = run_clock(as_of).date()
    return Period(day, day)


def in_lookback_window(column: str, as_of: TimeLike, lookback: timedelta) -> Column:
    """Check whether a timestamp is between ``as_of - lookback`` and ``as_of``, inclusive."""
    end = run_clock(as_of)
    return F.expr(
        f"{column} >= {_timestamp_sql(end - lookback)} AND {column} <= {_timestamp_sql(end)}"
    )


def year_month(column: str) -> list[Column]:
    """Extract ``year`` and ``month`` columns from a timestamp or date."""
    return [F.expr(f"year({column}) AS year"), F.expr(f"month({column}) AS month")]


def is_last_day_of_month(column: str) -> Column:
    """Check whether a timestamp falls on the last calendar day of its month."""
    return F.expr(f"to_date({column}) = last_day({column})")


def elapsed_whole_units(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the number of whole ``unit``s between two timestamps, truncated towards zero."""
    return F.call_function("div", end - start, interval_literal(unit))


def elapsed(start: str, end: str, unit: timedelta) -> Column:
    """Return the elapsed time between two columns in fractional ``unit``s."""
    return elapsed_whole_units(F.col(start), F.col(end), MICROSECOND) / (
        unit // MICROSECOND
    )


def epoch_micros(column: str) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01, without time zone conversion."""
    return elapsed_whole_units(
        timestamp_ntz_literal(EPOCH), F.expr(column), MICROSECOND
    )


def floor_time(column: str, step: timedelta) -> Column:
    """Floor a timestamp to the start of its tumbling window. Rows with a null timestamp are dropped."""
    return F.window(column, f"{step // MICROSECOND} microseconds").getField("start")


def next_midnight(column: str) -> Column:
    """Return the date of the first midnight at or after a timestamp."""
    return F.expr(f"to_date({column} - INTERVAL 1 MICROSECOND) + 1")
