"""Planned service from a GTFS timetable, and checks and profiles of the timetable."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from buslake.functions.calendar import OTHER, calendar_day_type, day_flags
from buslake.functions.clock import clock_seconds, departure_hour, is_clock, sequence_number
from buslake.functions.geo import coerce_coordinate
from buslake.schemas import PLAN_KEYS, ROUTE_COLUMNS

# Rows of one task after dealing a timetable table by trip.
ROWS_PER_TASK = 500_000


def by_trip(rows: DataFrame) -> DataFrame:
    """``rows`` dealt to tasks by trip_id, about ``ROWS_PER_TASK`` to each.

    Timetables compress so well that partitions sized by their bytes would
    hold many millions of rows, and a task's memory would grow with the table.
    """
    return rows.repartition(rows.count() // ROWS_PER_TASK + 1, "trip_id")


def service_day_types(calendar: DataFrame) -> DataFrame:
    """(service_id, tipo_dia) for every calendar row."""
    return calendar.select("service_id", calendar_day_type(day_flags(calendar)).alias("tipo_dia"))


def default_service_types(trips: DataFrame) -> DataFrame:
    """Without a calendar, every service used by trips (NULL included) is ``Outro``."""
    return trips.select("service_id").distinct().withColumn("tipo_dia", F.lit(OTHER))


def first_departure(stop_times: DataFrame) -> DataFrame:
    """Per trip, the departure of its first timed stop in numeric sequence order.

    Rows with a NULL departure are skipped, but junk text is not. NULL or
    unreadable sequences sort last; equal sequences take the smallest text.
    A min-of-struct aggregate: one pass, combined map-side.
    """
    seq = sequence_number("stop_sequence")
    timed = stop_times.filter(F.col("trip_id").isNotNull() & F.col("departure_time").isNotNull())
    order = F.struct(seq.isNull().alias("k0"), seq.alias("k1"), F.col("departure_time").alias("k2"))
    return (timed.groupBy("trip_id").agg(F.min(order).alias("m"))
            .select("trip_id", F.col("m.k2").alias("departure_time")))


def trip_departures(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Trips (repeats kept) with their first departure, NULL without stop times."""
    first = first_departure(stop_times)
    return (trips.select("trip_id", "route_id", "service_id", "direction_id")
            .join(first, "trip_id", "left")
            .select("trip_id", "route_id", "service_id", "direction_id", "departure_time"))


def trip_day_types(trips: DataFrame, service_types: DataFrame) -> DataFrame:
    """Each trips row with its service's day type; unknown services get NULL."""
    return trips.join(service_types, "service_id", "left")


def trips_with_hour(trips: DataFrame, stop_times: DataFrame,
                    service_types: DataFrame | None) -> DataFrame:
    """Trips with departure, day type and hour; trips without a readable hour are dropped.

    ``service_types`` of None means the feed has no calendar: every trip,
    whatever its service (NULL included), is ``Outro``.
    """
    deps = trip_departures(trips, stop_times)
    if service_types is None:
        typed = deps.withColumn("tipo_dia", F.lit(OTHER))
    else:
        typed = trip_day_types(deps, service_types)
    return (typed.select("trip_id", "route_id", "service_id",
                         F.trim("direction_id").try_cast("int").alias("direction_id"),
                         "departure_time", "tipo_dia",
                         departure_hour("departure_time").alias("hh"))
            .filter(F.col("hh").isNotNull()))


def trip_routes(trips_hour: DataFrame, routes: DataFrame | None) -> DataFrame:
    """Attach short name, long name and type from every routes row with the trip's route.

    A repeated route_id multiplies the trip; no match (or no routes table)
    gives NULL attributes.
    """
    cols = trips_hour.columns
    if routes is None:
        return trips_hour.select(*cols,
                                 F.lit(None).cast("string").alias("route_short_name"),
                                 F.lit(None).cast("string").alias("route_long_name"),
                                 F.lit(None).cast("int").alias("route_type"))
    attrs = _route_attributes(routes)
    joined = trips_hour.join(attrs, "route_id", "left")
    return joined.select(*cols, "route_short_name", "route_long_name", "route_type")


def _route_attributes(routes: DataFrame) -> DataFrame:
    def col(name: str, dtype: str) -> F.Column:
        if name in routes.columns:
            c = F.col(name)
            return (F.trim(c).try_cast(dtype) if dtype == "int" and
                    dict(routes.dtypes)[name] == "string" else c.cast(dtype)).alias(name)
        return F.lit(None).cast(dtype).alias(name)

    return routes.select("route_id", col("route_short_name", "string"),
                         col("route_long_name", "string"), col("route_type", "int"))


def planned_trips_per_hour(trips_routes: DataFrame) -> DataFrame:
    """Trips per route (four columns), direction, day type and hour, with headway.

    NULL keys form groups. The count is a partial aggregate, so a busy route
    is combined map-side.
    """
    return (trips_routes.groupBy(*PLAN_KEYS)
            .agg(F.count(F.lit(1)).alias("qtd_viagens_planejadas"))
            .select(*PLAN_KEYS, "qtd_viagens_planejadas",
                    planned_headway("qtd_viagens_planejadas").alias("headway_medio_min")))


def planned_headway(trips: F.Column | str) -> F.Column:
    """Average minutes between trips of an hour: 60 divided by the trips."""
    t = F.col(trips) if isinstance(trips, str) else trips
    return F.try_divide(F.lit(60.0), t.cast("double"))


def planned_service(trips: DataFrame, stop_times: DataFrame, calendar: DataFrame | None,
                    routes: DataFrame | None) -> DataFrame:
    """Planned trips and headway per route, direction, day type and departure hour."""
    types = service_day_types(calendar) if calendar is not None else None
    with_hour = trips_with_hour(trips, stop_times, types)
    return planned_trips_per_hour(trip_routes(with_hour, routes))


def load_routes(raw: DataFrame) -> DataFrame:
    """The standard route columns present, in standard order; route_type as integer."""
    present = [c for c in ROUTE_COLUMNS if c in raw.columns]
    if not present:
        raise ValueError("routes file has none of the standard GTFS route columns")
    return raw.select(*[(F.trim(F.col(c)).try_cast("int") if c == "route_type" else F.col(c)).alias(c)
                        for c in present])


def stop_hourly_departures(stop_times: DataFrame, trips: DataFrame,
                           service_types: DataFrame) -> DataFrame:
    """Planned departures per stop, day type and hour of day.

    Each stop time takes the day type of every trips row with its trip_id.
    Trips are first reduced to (trip_id, tipo_dia, multiplicity) so the big
    join carries one row per trip and day type.
    """
    typed = trip_day_types(trips.select("trip_id", "service_id"), service_types)
    mult = typed.groupBy("trip_id", "tipo_dia").agg(F.count(F.lit(1)).alias("n"))
    timed = (stop_times.select("trip_id", "stop_id", departure_hour("departure_time").alias("hh"))
             .filter(F.col("hh").isNotNull()))
    return (timed.join(mult, "trip_id", "inner")
            .groupBy("stop_id", "tipo_dia", "hh")
            .agg(F.sum("n").cast("bigint").alias("partidas")))


def timetable_span(trips: DataFrame, stop_times: DataFrame,
                   service_types: DataFrame) -> DataFrame:
    """First and last planned start (seconds) and trips per route, direction and day type."""
    deps = trip_day_types(trip_departures(trips, stop_times), service_types)
    secs = clock_seconds("departure_time")
    return (deps.select("route_id", "direction_id", "tipo_dia", secs.alias("s"))
            .filter(F.col("s").isNotNull())
            .groupBy("route_id", "direction_id", "tipo_dia")
            .agg(F.min("s").alias("primeira_s"), F.max("s").alias("ultima_s"),
                 F.count(F.lit(1)).alias("viagens")))


def trip_planned_duration(stop_times: DataFrame) -> DataFrame:
    """Running time from first to last timed stop of each trip, in sequence order."""
    seq, secs = sequence_number("stop_sequence"), clock_seconds("departure_time")
    timed = (stop_times.select("trip_id", seq.alias("q"), secs.alias("s"))
             .filter(F.col("q").isNotNull() & F.col("s").isNotNull()))
    agg = (timed.groupBy("trip_id")
           .agg(F.min(F.struct("q", "s")).alias("a"), F.max(F.struct("q", "s")).alias("b"),
                F.count(F.lit(1)).alias("n_horarios")))
    return agg.select("trip_id", F.col("a.s").alias("inicio_s"), F.col("b.s").alias("fim_s"),
                      ((F.col("b.s") - F.col("a.s")) / 60.0).alias("duracao_min"), "n_horarios")


def stop_time_order_violations(stop_times: DataFrame) -> DataFrame:
    """Timed stops departing earlier than the previous timed stop of the same trip.

    A window per trip; trips are short, so no partition grows with the data.
    """
    seq, secs = sequence_number("stop_sequence"), clock_seconds("departure_time")
    timed = (stop_times.select("trip_id", seq.alias("stop_sequence"), secs.alias("s"),
                               "departure_time")
             .filter(F.col("stop_sequence").isNotNull() & F.col("s").isNotNull()))
    w = Window.partitionBy("trip_id").orderBy("stop_sequence", "s", "departure_time")
    prev = timed.select("*", F.lag("s").over(w).alias("prev_s"),
                        F.lag("departure_time").over(w).alias("partida_anterior"))
    return (prev.filter(F.col("s") < F.col("prev_s"))
            .select("trip_id", "stop_sequence", "departure_time", "partida_anterior"))


def route_stop_patterns(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Distinct ordered stop patterns per route and direction, and the trips running each.

    A pattern is one trip's stop list, so each array is bounded by the trip
    length; the count per pattern is a partial aggregate.
    """
    seq = sequence_number("stop_sequence")
    ordered = (stop_times.groupBy("trip_id")
               .agg(F.sort_array(F.collect_list(F.struct(seq.isNull().alias("k0"), seq.alias("k1"),
                                                          F.col("stop_id").alias("k2")))).alias("st")))
    patterns = ordered.select("trip_id", F.transform("st", lambda x: x.getField("k2")).alias("paradas"))
    keys = trips.select("route_id", "direction_id", "trip_id").distinct()
    return (keys.join(patterns, "trip_id", "inner")
            .groupBy("route_id", "direction_id", "paradas")
            .agg(F.count_distinct("trip_id").alias("viagens"))
            .select("route_id", "direction_id", "paradas",
                    F.size("paradas").cast("bigint").alias("n_paradas"), "viagens"))


def calendar_service_dates(calendar: DataFrame) -> DataFrame:
    """Every date a service runs between its start and end dates (both inclusive).

    Only flags exactly ``'1'`` count; exception files are not read.
    """
    start = F.to_date(F.try_to_timestamp(F.col("start_date"), F.lit("yyyyMMdd")))
    end = F.to_date(F.try_to_timestamp(F.col("end_date"), F.lit("yyyyMMdd")))
    names = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
    cols = set(calendar.columns)
    flags = F.array(*[(F.col(d) == "1") if d in cols else F.lit(False) for d in names])
    ranged = (calendar.select("service_id", start.alias("a"), end.alias("b"), flags.alias("f"))
              .filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") <= F.col("b"))))
    days = ranged.select("service_id", "f", F.explode(F.sequence("a", "b")).alias("data"))
    # weekday(): 0 = Monday ... 6 = Sunday, the order of the flag array.
    return (days.filter(F.coalesce(F.get("f", F.weekday("data")), F.lit(False)))
            .select("service_id", "data"))


def trip_dates(trips: DataFrame, dates: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, trip_id, datas): the dates on which each trip runs under ``keys``, each once however often its row repeats.

    ``dates`` holds (service_id, data). A trip takes part with one row until
    its dates are exploded.
    """
    per_service = dates.groupBy("service_id").agg(F.collect_set("data").alias("datas"))
    return (trips.join(per_service, "service_id").groupBy(*keys, "trip_id")
            .agg(F.array_distinct(F.flatten(F.collect_set("datas"))).alias("datas")))


def fleet_requirement(trips: DataFrame, stop_times: DataFrame, calendar: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(route_id, data, hora, frota_necessaria): the most trips of a route under way at one moment of an hour.

    Service dates from ``first`` to ``last`` count; their trips may run on into
    the next date. A trip needs its vehicle from its first to just before its
    last timed stop. Trips are cut at full hours, and their starts and ends
    are added up by second before they are ordered. A route's hour therefore
    never has more than 3,600 rows to go through, however many trips it has.
    """
    dates = calendar_service_dates(calendar).filter(F.col("data").between(F.lit(first), F.lit(last)))
    spans = trip_planned_duration(stop_times).filter("fim_s > inicio_s").select("trip_id", "inicio_s", "fim_s")
    hours = (trip_dates(trips, dates, ["route_id"]).join(spans, "trip_id")
             .select("route_id", "datas", "inicio_s", "fim_s", F.explode(F.expr("sequence(inicio_s div 3600, (fim_s - 1) div 3600)")).alias("h"))
             .select("route_id", F.explode("datas").alias("dia"), "h", F.greatest(F.col("inicio_s") - F.col("h") * 3600, F.lit(0)).alias("de"),
                     F.least(F.col("fim_s") - F.col("h") * 3600, F.lit(3600)).alias("ate")))
    moments = F.array(F.struct(F.col("de").alias("s"), F.lit(1).alias("n")), F.struct(F.col("ate").alias("s"), F.lit(-1).alias("n")))
    hour = ["route_id", "data", "hora"]
    changes = (hours.select("route_id", F.expr("date_add(dia, cast(h div 24 as int))").alias("data"), F.expr("cast(h % 24 as int)").alias("hora"),
                            F.inline(moments))
               .filter("s < 3600").groupBy(*hour, "s").agg(F.sum("n").alias("n")))
    under_way = F.sum("n").over(Window.partitionBy(*hour).orderBy("s"))
    return changes.select(*hour, under_way.alias("n")).groupBy(*hour).agg(F.max("n").alias("frota_necessaria"))


def feed_validation(trips: DataFrame, stop_times: DataFrame, calendar: DataFrame,
                    routes: DataFrame, stops: DataFrame) -> DataFrame:
    """Counts of reference and value violations in a timetable, one row per check.

    Stop times are reduced per (trip, sequence) and then per trip, trips to
    distinct rows with their multiplicity. Almost all of these keys are
    distinct, so both are dealt to tasks by trip first: grouping them where
    they are read would only fill memory. The two trip-level summaries meet in
    one full outer join, so no join is larger than the number of trips. Unknown
    stops are looked up once per stop_id.
    """
    route_ids = routes.select("route_id").distinct().withColumn("__route", F.lit(True))
    service_ids = calendar.select("service_id").distinct().withColumn("__service", F.lit(True))
    unknown_stops = (stop_times.groupBy("stop_id").agg(F.count(F.lit(1)).alias("c"))
                     .join(stops.select("stop_id"), "stop_id", "left_anti")
                     .agg(F.sum("c").alias("stop_times_unknown_stop")))

    # The id lists are outputs of distinct() shuffles: adaptive execution measures
    # them and broadcasts the small ones, with no separate counting pass.
    flagged = by_trip(stop_times.select("trip_id", "stop_sequence",
                                        (F.col("departure_time").isNotNull() & ~is_clock("departure_time")).alias("__bad")))
    per_seq = (flagged.groupBy("trip_id", "stop_sequence")
               .agg(F.count(F.lit(1)).alias("c"), F.count_if("__bad").alias("ub")))
    per_trip_st = (per_seq.groupBy("trip_id")
                   .agg(F.sum("c").alias("st_rows"),
                        F.sum(F.when(F.col("c") > 1, F.col("c")).otherwise(0)).alias("st_rep"),
                        F.sum("ub").alias("st_bad")))

    groups = by_trip(trips).groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("c"))
    typed = groups.join(route_ids, "route_id", "left").join(service_ids, "service_id", "left")
    per_trip = (typed.groupBy("trip_id")
                .agg(F.sum("c").alias("rows"), F.sum(F.col("c") - 1).alias("copies"),
                     F.sum(F.when(F.col("__route").isNull(), F.col("c")).otherwise(0)).alias("no_route"),
                     F.sum(F.when(F.col("__service").isNull(), F.col("c")).otherwise(0)).alias("no_service")))

    both = per_trip.join(per_trip_st, "trip_id", "full_outer")
    totals = both.agg(
        F.sum("no_route").alias("trips_unknown_route"),
        F.sum("no_service").alias("trips_unknown_service"),
        F.sum("copies").alias("trips_repeated"),
        F.count_if(F.col("rows").isNotNull() & F.col("st_rows").isNull()).alias("trips_without_stop_times"),
        F.sum(F.when(F.col("rows").isNull(), F.col("st_rows")).otherwise(0)).alias("stop_times_unknown_trip"),
        F.sum("st_rep").alias("stop_times_repeated_sequence"),
        F.sum("st_bad").alias("stop_times_unreadable_departure"))
    route_rep = (routes.groupBy("route_id").agg(F.count(F.lit(1)).alias("c")).filter(F.col("c") > 1)
                 .agg(F.sum("c").alias("routes_repeated_id")))
    bad_stops = stops.agg(F.count_if(coerce_coordinate("stop_lat").isNull()
                                     | coerce_coordinate("stop_lon").isNull()).alias("stops_unreadable_coordinate"))

    def rows(df: DataFrame) -> DataFrame:
        cols = df.columns
        stack = ", ".join(f"'{c}', cast(coalesce(`{c}`, 0) as bigint)" for c in cols)
        return df.selectExpr(f"stack({len(cols)}, {stack}) as (check, n)")

    return reduce(DataFrame.unionByName, [rows(totals), rows(unknown_stops), rows(route_rep), rows(bad_stops)])
