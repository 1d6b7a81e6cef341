"""Timetable clock texts (``HH:MM:SS``, hours of 24 and over allowed)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# H:MM:SS or HH:MM:SS; hours past 23 mean the service day runs on.
CLOCK_PATTERN = r"^(\d{1,2}):(\d{2}):(\d{2})$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def departure_hour(text: Column | str) -> Column:
    """Hour of day 0-23 from the integer before the first ``:``.

    Surrounding spaces and a sign are allowed (``' 7:05'`` is 7, ``'-1:00'``
    is 23, ``'25:10:00'`` is 1); text without ``:`` or without an integer
    before it gives NULL.
    """
    t = _c(text)
    head = F.substring_index(t, ":", 1)
    value = F.trim(head).try_cast("bigint")
    return F.when(F.instr(t, ":") > 0, F.pmod(value, F.lit(24))).cast("int")


def clock_seconds(text: Column | str) -> Column:
    """Seconds after midnight of an ``H:MM:SS``/``HH:MM:SS`` text, else NULL."""
    t = _c(text)
    ok = t.rlike(CLOCK_PATTERN)

    def part(i: int) -> Column:
        return F.regexp_extract(t, CLOCK_PATTERN, i).cast("bigint")

    return F.when(ok, part(1) * 3600 + part(2) * 60 + part(3))


def is_clock(text: Column | str) -> Column:
    """True when the text is a well-formed ``H:MM:SS``/``HH:MM:SS`` clock."""
    return _c(text).rlike(CLOCK_PATTERN)


def sequence_number(text: Column | str) -> Column:
    """A stop_sequence text read as an integer; unreadable gives NULL."""
    return F.trim(_c(text)).try_cast("bigint")
