"""Trips that buses ran and their running times, from dense vehicle fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslake.functions.geo import haversine_m
from buslake.functions.timeparts import observed_day_type, position_time_local
from buslake.operators.sequences import running_count, with_previous
from buslake.operators.timetable import calendar_service_dates, trip_dates, trip_planned_duration
from buslake.session import cut_lineage

VEHICLE_KEYS = ["prefixo", "cod_linha", "sentido"]
# An operating day lasts from 04:00 to 04:00, so late trips belong to the evening before.
DAY_START_S = 4 * 3600


def _micros_since_previous():
    return F.timestamp_diff("MICROSECOND", F.col("prev_ts_utc"), F.col("ts_utc"))


def trips_run(fixes: DataFrame, break_s: int = 900, shortest_s: int = 600) -> DataFrame:
    """(prefixo, cod_linha, sentido, inicio_utc, fim_utc): the trips seen in a vehicle's fixes.

    A fix more than ``break_s`` after the one before starts a new trip. Trips
    under ``shortest_s`` are left out, as are fixes without time or direction.
    """
    seen = (fixes.select(*VEHICLE_KEYS, "ts_utc").filter("ts_utc is not null and sentido is not null").distinct()
            .withColumn("dia", F.to_date("ts_utc")))
    paired = with_previous(seen, VEHICLE_KEYS, "dia", ["ts_utc"], ["ts_utc"])
    starts = F.coalesce(_micros_since_previous() > break_s * 1_000_000, F.lit(True))
    numbered = running_count(paired, VEHICLE_KEYS, "dia", ["ts_utc"], starts, "viagem")
    return (numbered.groupBy(*VEHICLE_KEYS, "viagem").agg(F.min("ts_utc").alias("inicio_utc"), F.max("ts_utc").alias("fim_utc"))
            .filter(F.timestamp_diff("MICROSECOND", F.col("inicio_utc"), F.col("fim_utc")) >= shortest_s * 1_000_000)
            .drop("viagem"))


def trip_completion(run: DataFrame, trips: DataFrame, stop_times: DataFrame, calendar: DataFrame) -> DataFrame:
    """Trips run (see ``trips_run``) next to planned ones per line, direction, operating day and hour of the start.

    Only days on which any line ran a trip are compared. ``cumprimento`` is the
    share of the plan that was run, NULL where nothing was planned.
    """
    keys = ["cod_linha", "sentido", "data", "hh"]
    start = position_time_local("inicio_utc")
    observed = cut_lineage(run.select("cod_linha", "sentido", F.to_date(start - F.make_dt_interval(secs=F.lit(DAY_START_S))).alias("data"),
                                      F.hour(start).alias("hh"))
                           .groupBy(*keys).agg(F.count(F.lit(1)).alias("viagens_realizadas")))
    days = observed.select("data").distinct()
    # Clocks run up to 99:59:59, so a trip starts at most three operating days after its service
    # date, or on the one before.
    near = days.select(F.explode(F.sequence(F.date_sub("data", 3), F.date_add("data", 1))).alias("data")).distinct()
    dates = calendar_service_dates(calendar).join(near, "data", "left_semi")
    directed = trips.select("trip_id", "service_id", F.col("route_id").alias("cod_linha"),
                            (F.trim("direction_id").try_cast("long") + 1).alias("sentido")).filter("sentido is not null")
    begins = trip_planned_duration(stop_times).select("trip_id", "inicio_s")
    shift = F.floor((F.col("inicio_s") - DAY_START_S) / 86400).cast("int")
    planned = (trip_dates(directed, dates, ["cod_linha", "sentido"]).join(begins, "trip_id")
               .select("cod_linha", "sentido", F.explode("datas").alias("dia"), "inicio_s")
               .select("cod_linha", "sentido", F.date_add("dia", shift).alias("data"), F.expr("cast(inicio_s div 3600 % 24 as int)").alias("hh"))
               .join(days, "data", "left_semi")
               .groupBy(*keys).agg(F.count(F.lit(1)).alias("viagens_planejadas")))
    both = planned.unionByName(observed, allowMissingColumns=True).groupBy(*keys).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("viagens_planejadas", "viagens_realizadas")])
    return both.withColumn("cumprimento", F.col("viagens_realizadas") / F.nullif("viagens_planejadas", F.lit(0)))


def segment_times(snapped: DataFrame, stops: DataFrame, longest_s: int = 900) -> DataFrame:
    """Mean seconds, distance and speed between stops that buses pass one after the other, by day type and hour.

    ``snapped`` holds fixes snapped to ``stops``, with line and direction. Two
    neighbouring fixes of a vehicle at different stops are one passage, unless
    more than ``longest_s`` lie between them. It counts for the hour it begins in.
    """
    calls = snapped.select(*VEHICLE_KEYS, "ts_utc", "stop_id").distinct().withColumn("dia", F.to_date("ts_utc"))
    paired = with_previous(calls, VEHICLE_KEYS, "dia", ["ts_utc", "stop_id"], ["ts_utc", "stop_id"])
    local = position_time_local("prev_ts_utc")
    passages = (paired.withColumn("micros", _micros_since_previous())
                .filter((F.col("prev_stop_id") != F.col("stop_id")) & (F.col("micros") > 0) & (F.col("micros") <= longest_s * 1_000_000))
                .select("cod_linha", "sentido", F.col("prev_stop_id").alias("de_stop_id"), F.col("stop_id").alias("ate_stop_id"),
                        observed_day_type(local).alias("tipo_dia"), F.hour(local).alias("hh"), "micros"))
    keys = [c for c in passages.columns if c != "micros"]
    means = passages.groupBy(*keys).agg(F.count(F.lit(1)).alias("passagens"), (F.avg("micros") / 1e6).alias("tempo_medio_s"))

    def ends(side: str) -> DataFrame:
        return stops.select(F.col("stop_id").alias(f"{side}_stop_id"), F.col("stop_lat").alias(f"{side}_lat"), F.col("stop_lon").alias(f"{side}_lon"))

    return (means.join(ends("de"), "de_stop_id").join(ends("ate"), "ate_stop_id")
            .select(*keys, "passagens", "tempo_medio_s", haversine_m("de_lat", "de_lon", "ate_lat", "ate_lon").alias("distancia_m"))
            .withColumn("velocidade_kmh", F.col("distancia_m") / F.col("tempo_medio_s") * 3.6))
