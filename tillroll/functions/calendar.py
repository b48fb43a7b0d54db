"""Calendar arithmetic on Julian-day date keys.

Date keys are Julian day numbers, so a calendar range maps to a key range that
can be written directly against a fact's own date column. That predicate reaches
the Parquet scan (row-group min/max skipping, partition pruning on a date-keyed
layout) before any join; the join to ``date_dim`` still applies the exact filter.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset between Python's proleptic ordinal (0001-01-01 = 1) and the Julian day number.
_JULIAN_OFFSET = 1721425


def julian(day: _dt.date | str) -> int:
    """Julian day number of a date (1995-01-01 -> 2449719)."""
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    return day.toordinal() + _JULIAN_OFFSET


def date_of(key: int) -> _dt.date:
    return _dt.date.fromordinal(key - _JULIAN_OFFSET)


def add_days(day: _dt.date | str, days: int) -> _dt.date:
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    return day + _dt.timedelta(days=days)


def year_keys(first: int, last: int | None = None) -> tuple[int, int]:
    """Key range of whole calendar years ``first``..``last``."""
    last = first if last is None else last
    return julian(_dt.date(first, 1, 1)), julian(_dt.date(last, 12, 31))


def month_keys(year: int, month: int, months: int = 1) -> tuple[int, int]:
    """Key range of ``months`` calendar months starting at ``year``-``month``."""
    start = _dt.date(year, month, 1)
    end_index = year * 12 + month - 1 + months
    end = _dt.date(end_index // 12, end_index % 12 + 1, 1) - _dt.timedelta(days=1)
    return julian(start), julian(end)


def month_seq_keys(first_seq: int, last_seq: int) -> tuple[int, int]:
    """Key range of month sequence numbers (``(year - 1900) * 12 + month - 1``)."""
    year, month0 = divmod(first_seq, 12)
    return month_keys(1900 + year, month0 + 1, last_seq - first_seq + 1)


def quarter_keys(year: int, quarter: int, quarters: int = 1) -> tuple[int, int]:
    return month_keys(year, 3 * quarter - 2, 3 * quarters)


def day_keys(start: _dt.date | str, days_after: int) -> tuple[int, int]:
    """Key range from ``start`` to ``start + days_after`` inclusive."""
    first = julian(start)
    return first, first + days_after


def week_keys(day: _dt.date | str, weeks: int = 1) -> tuple[int, int]:
    """Key range of the Sunday-based week(s) holding ``day`` (widened by a day each side)."""
    key = julian(day)
    # Julian day 0 is a Monday; (key + 1) % 7 == 0 on Sundays.
    sunday = key - (key + 1) % 7
    return sunday - 1, sunday + 7 * weeks


def in_keys(col: str | Column, keys: tuple[int, int]) -> Column:
    """``col BETWEEN lo AND hi`` for a key range."""
    c = F.col(col) if isinstance(col, str) else col
    return c.between(F.lit(keys[0]), F.lit(keys[1]))


def cover(*ranges: tuple[int, int]) -> tuple[int, int]:
    """The smallest key range covering all of ``ranges``."""
    return min(r[0] for r in ranges), max(r[1] for r in ranges)
