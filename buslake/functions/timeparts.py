"""Time columns derived from vehicle fixes and collection hours.

Every expression works on TIMESTAMP_NTZ values through field extractors and
interval arithmetic, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed's local time is UTC-3 all year: São Paulo has had no daylight
# saving since 2019, and the summaries use this fixed offset.
LOCAL_OFFSET_HOURS = 3

# Weekday names, Sunday first, as published in the summaries.
WEEKDAY_NAMES = ["Domingo", "Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado"]

# Labels used when a value cannot be derived.
UNKNOWN = "Desconhecido"
WEEKDAY_TYPE = "Dia útil"
SATURDAY = "Sábado"
SUNDAY = "Domingo"

# Parts of the day, keyed on the collection hour.
MORNING, AFTERNOON, EVENING, NIGHT = "Manhã", "Tarde", "Noite", "Madrugada"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def position_time_utc(text: Column | str) -> Column:
    """ISO-8601 fix time as a zoneless UTC timestamp; unreadable text gives NULL.

    Accepts a ``T`` or space separator, an optional fraction and a trailing
    ``Z``; a numeric offset is ignored.
    """
    return _c(text).try_cast("timestamp_ntz")


def position_time_local(ts_utc: Column | str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Local time as a fixed offset behind UTC, with no daylight saving."""
    return _c(ts_utc) - F.make_dt_interval(F.lit(0), F.lit(offset_hours))


def minute_label(ts: Column | str) -> Column:
    """``HH:mm`` of a timestamp; NULL stays NULL."""
    ts = _c(ts)
    return F.concat(F.lpad(F.hour(ts).cast("string"), 2, "0"), F.lit(":"),
                    F.lpad(F.minute(ts).cast("string"), 2, "0"))


def weekday_number(ts: Column | str) -> Column:
    """Weekday as text, ``'0'`` for Sunday to ``'6'`` for Saturday."""
    return (F.dayofweek(_c(ts)) - 1).cast("string")


def weekday_name(ts: Column | str) -> Column:
    """Portuguese weekday name, or ``Desconhecido`` for a NULL time."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.coalesce(F.get(names, F.dayofweek(_c(ts)) - 1), F.lit(UNKNOWN))


def observed_day_type(ts: Column | str) -> Column:
    """``Dia útil`` Monday to Friday, else ``Sábado`` or ``Domingo``; no holidays."""
    dow = F.dayofweek(_c(ts))
    return (F.when(dow.isNull(), F.lit(UNKNOWN))
            .when(dow == 1, F.lit(SUNDAY))
            .when(dow == 7, F.lit(SATURDAY))
            .otherwise(F.lit(WEEKDAY_TYPE)))


def day_period(hh: Column | str) -> Column:
    """Part of day from the collection hour text, not from the fix time."""
    h = F.trim(_c(hh)).try_cast("int")
    return (F.when(h.between(5, 11), F.lit(MORNING))
            .when(h.between(12, 17), F.lit(AFTERNOON))
            .when(h.between(18, 23), F.lit(EVENING))
            .otherwise(F.lit(NIGHT)))


def records_per_vehicle(records: Column | str, vehicles: Column | str) -> Column:
    """Records divided by vehicles as a double; NULL when there are no vehicles."""
    return F.try_divide(_c(records).cast("double"), _c(vehicles))


def minute_index(ts: Column | str) -> Column:
    """Whole minutes since 1970-01-01 00:00 of a zoneless timestamp."""
    ts = _c(ts)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 1440 + F.hour(ts) * 60 + F.minute(ts)


def operating_span_minutes(first: Column | str, last: Column | str) -> Column:
    """Minute boundaries crossed between two times (10:00:59 to 10:01:00 is 1)."""
    return minute_index(last) - minute_index(first)


def epoch_micros_ntz(ts: Column | str) -> Column:
    """Microseconds since the epoch, reading a zoneless timestamp as UTC."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), _c(ts))


def hour_start(ts: Column | str) -> Column:
    """A zoneless timestamp truncated to its hour, still zoneless."""
    ts = _c(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))
