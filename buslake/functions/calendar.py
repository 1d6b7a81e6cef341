"""Service day types from the seven GTFS calendar flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# GTFS calendar day columns, Monday first.
DAY_COLUMNS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]

# Day-type labels of planned service.
WEEKDAY, SATURDAY, SUNDAY, OTHER = "Dia útil", "Sábado", "Domingo", "Outro"

# Flag patterns, Monday to Sunday, that name a day type.
_PATTERNS = [
    ([1, 1, 1, 1, 1, 0, 0], WEEKDAY),
    ([0, 0, 0, 0, 0, 1, 0], SATURDAY),
    ([0, 0, 0, 0, 0, 0, 1], SUNDAY),
]


def day_flags(calendar: DataFrame) -> list[Column]:
    """The seven flags as integers; a missing column counts as 0, a blank cell is NULL."""
    cols = set(calendar.columns)
    return [F.trim(F.col(d)).try_cast("int") if d in cols else F.lit(0) for d in DAY_COLUMNS]


def calendar_day_type(flags: list[Column]) -> Column:
    """``Dia útil``, ``Sábado`` or ``Domingo`` for an exact flag pattern, else ``Outro``.

    A NULL flag never matches a pattern, so a blank cell gives ``Outro``.
    """
    expr = None
    for pattern, label in _PATTERNS:
        cond = F.lit(True)
        for flag, want in zip(flags, pattern):
            cond = cond & (flag == want)
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OTHER))
