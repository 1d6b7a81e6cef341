"""Observed service against planned service, observed headways and fleet forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslake.functions.timeparts import UNKNOWN, observed_day_type, position_time_local
from buslake.operators.sequences import with_previous
from buslake.operators.spatial import nearest_stop

MATCH_KEYS = ["route_id", "direction_id", "tipo_dia", "hh"]


def planned_by_hour(plan: DataFrame) -> DataFrame:
    """Planned trips summed over route name variants, NULL keys left out."""
    p = plan.groupBy(*MATCH_KEYS).agg(F.sum("qtd_viagens_planejadas").cast("bigint").alias("viagens_planejadas"))
    return p.filter(F.col("route_id").isNotNull() & F.col("direction_id").isNotNull()
                    & F.col("tipo_dia").isNotNull() & F.col("hh").isNotNull())


def observed_by_hour(active_fleet: DataFrame) -> DataFrame:
    """Observed fleet rows on the planning keys: direction 1/2 becomes 0/1, hour as integer."""
    o = active_fleet.select(
        F.col("cod_linha").alias("route_id"),
        (F.col("sentido") - 1).cast("int").alias("direction_id"),
        "tipo_dia",
        F.trim("hh").try_cast("int").alias("hh"),
        "frota_ativa")
    return o.filter(F.col("route_id").isNotNull() & F.col("direction_id").isNotNull()
                    & F.col("tipo_dia").isNotNull() & F.col("hh").isNotNull())


def observed_vs_planned(plan: DataFrame, active_fleet: DataFrame) -> DataFrame:
    """Planned trips next to mean observed fleet per route, direction, day type and hour.

    Both sides are reduced to one row per key before a full outer join, so
    the join is as large as the key space, not the data.
    """
    planned = planned_by_hour(plan)
    observed = (observed_by_hour(active_fleet).groupBy(*MATCH_KEYS)
                .agg(F.avg(F.col("frota_ativa").cast("double")).alias("frota_media_observada"),
                     F.count(F.lit(1)).alias("horas_observadas")))
    j = planned.join(observed, MATCH_KEYS, "full_outer")
    return j.select(*MATCH_KEYS,
                    F.coalesce("viagens_planejadas", F.lit(0)).cast("bigint").alias("viagens_planejadas"),
                    "frota_media_observada",
                    F.coalesce("horas_observadas", F.lit(0)).cast("bigint").alias("horas_observadas"))


def unserved_hours(plan: DataFrame, active_fleet: DataFrame) -> DataFrame:
    """Planned hours with trips where no matching observed hour saw a vehicle."""
    planned = planned_by_hour(plan).filter(F.col("viagens_planejadas") > 0)
    seen = observed_by_hour(active_fleet).filter(F.col("frota_ativa") > 0).select(*MATCH_KEYS).distinct()
    return planned.join(seen, MATCH_KEYS, "left_anti").select(*MATCH_KEYS, "viagens_planejadas")


def fleet_forecast(active_fleet: DataFrame, before_date: str | None = None) -> DataFrame:
    """Expected active fleet per line, direction, day type and hour of day.

    The fleet of each (date, line, direction, hour) is the sum over headsign
    spellings. Each hour's forecast is a credibility-weighted mean (Bühlmann):
    the hour's mean over the dates it was observed, weighted by n / (n + k),
    plus the line's day-type mean for the rest, where k is the line's pooled
    within-hour variance over the variance between its hour means. Hours that
    barely differ, or that were seen on few dates, lean on the line's mean.
    ``before_date`` (``yyyy-MM-dd``) keeps only earlier dates, for back-testing.
    """
    base = (active_fleet.filter(F.col("tipo_dia") != UNKNOWN)
            .groupBy("dt", "cod_linha", "sentido", "tipo_dia", F.trim("hh").try_cast("int").alias("hh"))
            .agg(F.sum("frota_ativa").cast("double").alias("frota")))
    if before_date is not None:
        base = base.filter(F.col("dt") < F.lit(before_date))
    line = ["cod_linha", "sentido", "tipo_dia"]
    hourly = (base.groupBy(*line, "hh")
              .agg(F.count(F.lit(1)).alias("dias_observados"), F.avg("frota").alias("media_hora"),
                   F.coalesce(F.var_samp("frota"), F.lit(0.0)).alias("var_hora"),
                   F.coalesce(F.stddev_samp("frota"), F.lit(0.0)).alias("frota_desvio"),
                   F.max("frota").alias("frota_maxima")))
    n = F.col("dias_observados")
    spread = (hourly.groupBy(*line)
              .agg(F.avg("media_hora").alias("media_linha"),
                   F.coalesce(F.var_samp("media_hora"), F.lit(0.0)).alias("var_entre"),
                   F.try_divide(F.sum((n - 1) * F.col("var_hora")), F.sum(n - 1)).alias("var_dentro"),
                   F.avg(n).alias("n_medio")))
    between = F.greatest(F.col("var_entre") - F.coalesce(F.col("var_dentro"), F.lit(0.0)) / F.col("n_medio"),
                         F.lit(0.0))
    k = F.try_divide(F.coalesce(F.col("var_dentro"), F.lit(0.0)), between)
    weight = F.when(between <= 0, F.lit(0.0)).otherwise(n / (n + F.coalesce(k, F.lit(0.0))))
    forecast = weight * F.col("media_hora") + (F.lit(1.0) - weight) * F.col("media_linha")
    return (hourly.join(spread, line, "left")
            .select(*line, "hh", "dias_observados", forecast.alias("frota_prevista"), "frota_desvio",
                    "frota_maxima"))


def passing_fixes(fixes: DataFrame, stops: DataFrame, radius_m: float = 50.0) -> DataFrame:
    """Fixes within ``radius_m`` of a stop, with that stop, line and direction."""
    snapped = nearest_stop(fixes, stops, radius_m)
    lines = fixes.select("prefixo", "ts_utc", "lat", "lon", "cod_linha", "sentido").distinct()
    return snapped.join(lines, ["prefixo", "ts_utc", "lat", "lon"])


HEADWAY_KEYS = ["cod_linha", "sentido", "stop_id"]


def stop_visits(snapped: DataFrame, visit_gap_s: int = 600) -> DataFrame:
    """(line, direction, stop, prefixo, ts_utc): when each vehicle's visits to a stop began.

    Fixes of one vehicle at one stop closer than ``visit_gap_s`` apart are one visit.
    """
    calls = (snapped.select(*HEADWAY_KEYS, "prefixo", "ts_utc").distinct()
             .withColumn("dia", F.to_date("ts_utc")))
    paired = with_previous(calls, [*HEADWAY_KEYS, "prefixo"], "dia", ["ts_utc"], ["ts_utc"])
    gap_us = F.timestamp_diff("MICROSECOND", F.col("prev_ts_utc"), F.col("ts_utc"))
    return paired.filter(F.coalesce(gap_us > visit_gap_s * 1_000_000, F.lit(True))).drop("prev_ts_utc")


def single_headways(visits: DataFrame) -> DataFrame:
    """The visits that follow another vehicle's, with the minutes between the two as ``h``.

    A line's visits to a stop form one sequence, whatever the date: no interval is lost at midnight.
    """
    paired = with_previous(visits, HEADWAY_KEYS, "dia", ["ts_utc", "prefixo"], ["ts_utc", "prefixo"])
    minutes = F.timestamp_diff("MICROSECOND", F.col("prev_ts_utc"), F.col("ts_utc")) / 6e7
    return (paired.filter(F.col("prev_prefixo") != F.col("prefixo"))
            .select(*HEADWAY_KEYS, "prefixo", "ts_utc", minutes.alias("h")))


def observed_headways(snapped: DataFrame, visit_gap_s: int = 600) -> DataFrame:
    """Observed minutes between buses of a line passing a stop, per line, direction and stop.

    ``snapped`` holds fixes snapped to stops, with line and direction.
    """
    visits = stop_visits(snapped, visit_gap_s)
    passes = visits.select(*HEADWAY_KEYS, F.lit(None).cast("double").alias("h"), F.lit(1).alias("pass"))
    heads = single_headways(visits).select(*HEADWAY_KEYS, "h", F.lit(0).alias("pass"))
    return (passes.unionByName(heads).groupBy(*HEADWAY_KEYS)
            .agg(F.sum("pass").alias("passagens"), F.nullif(F.count("h"), F.lit(0)).alias("intervalos"),
                 F.avg("h").alias("headway_medio_min"), F.percentile_approx("h", 0.5, 10_000).alias("headway_mediano_min"),
                 F.min("h").alias("headway_min_min"), F.max("h").alias("headway_max_min")))


def excess_waiting(headways: DataFrame, trips_hour: DataFrame) -> DataFrame:
    """Mean wait of riders who arrive at random, observed and as planned, per line, direction, day type and hour.

    A long gap is met by more riders than a short one, so the observed wait is
    the sum of squared headways over twice their sum. Evenly spaced trips give
    half the planned headway. ``trips_hour`` holds the planned trips with route,
    direction, day type and departure hour.
    """
    keys = ["cod_linha", "sentido", "tipo_dia", "hh"]
    local = position_time_local("ts_utc")
    observed = (headways.select("cod_linha", "sentido", observed_day_type(local).alias("tipo_dia"), F.hour(local).alias("hh"), "h")
                .groupBy(*keys).agg(F.sum("h").alias("total"), F.sum(F.col("h") * F.col("h")).alias("squares"))
                .filter("total > 0"))
    planned = (trips_hour.groupBy(F.col("route_id").alias("cod_linha"), (F.col("direction_id") + 1).cast("long").alias("sentido"),
                                  "tipo_dia", "hh").agg(F.count_distinct("trip_id").alias("viagens")))
    waits = (observed.join(planned, keys, "left")
             .select(*keys, (F.col("squares") / (2 * F.col("total"))).alias("espera_observada_min"),
                     F.coalesce("viagens", F.lit(0)).alias("viagens_planejadas"),
                     (F.lit(30.0) / F.col("viagens")).alias("espera_planejada_min")))
    return waits.withColumn("excesso_min", F.col("espera_observada_min") - F.col("espera_planejada_min"))
