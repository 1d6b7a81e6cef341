"""Fleet and vehicle analytics over flat positions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from buslake.functions import timeparts as T
from buslake.functions.geo import haversine_m, usable_fix
from buslake.operators.sequences import running_count, with_previous


def fixes(positions: DataFrame) -> DataFrame:
    """Positions with a vehicle id, a readable fix time and usable coordinates."""
    ts = T.position_time_utc("ts_posicao")
    return (positions.withColumn("ts_utc", ts)
            .filter(F.col("prefixo").isNotNull() & F.col("ts_utc").isNotNull()
                    & usable_fix("lat", "lon")))


def accessible_share(positions: DataFrame) -> DataFrame:
    """Distinct vehicles, and those reported accessible at least once, per line and date."""
    pos = positions.filter(F.col("prefixo").isNotNull())
    per_vehicle = (pos.groupBy("dt", "cod_linha", "prefixo")
                   .agg(F.max(F.coalesce(F.col("acessivel"), F.lit(False))).alias("acc")))
    return (per_vehicle.groupBy("dt", "cod_linha")
            .agg(F.count(F.lit(1)).alias("veiculos"), F.count_if("acc").alias("acessiveis"))
            .withColumn("fracao", F.col("acessiveis") / F.col("veiculos")))


def duplicate_positions(positions: DataFrame) -> DataFrame:
    """Rows, distinct (vehicle, fix time) pairs and repeats per line hour."""
    keys = ["dt", "hh", "cod_linha", "sentido"]
    pairs = (positions.groupBy(*keys, "prefixo", "ts_posicao")
             .agg(F.count(F.lit(1)).alias("n")))
    return (pairs.groupBy(*keys)
            .agg(F.sum("n").cast("bigint").alias("registros"), F.count(F.lit(1)).alias("distintos"))
            .withColumn("repetidos", F.col("registros") - F.col("distintos")))


@pandas_udf(StringType())
def nfc_trim(text: pd.Series) -> pd.Series:
    """Unicode NFC composition with outer white space removed."""
    return text.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip())


def headsign_variants(positions: DataFrame) -> DataFrame:
    """Headsign spellings per line and direction, exact and after NFC and trimming.

    Spellings are collapsed per line first, so the Python normalisation runs
    once per distinct spelling, not once per position.
    """
    line = ["cod_linha", "sentido"]
    pairs = (positions.groupBy(*line, "letreiro_origem", "letreiro_destino")
             .agg(F.count(F.lit(1)).alias("registros")))
    norm = pairs.select("*", nfc_trim("letreiro_origem").alias("o"), nfc_trim("letreiro_destino").alias("d"))
    counts = (norm.groupBy(F.col("cod_linha").alias("__l"), F.col("sentido").alias("__s"))
              .agg(F.count(F.lit(1)).alias("variantes"),
                   F.count_distinct(F.struct(F.col("o").alias("o"), F.col("d").alias("d")))
                   .alias("variantes_normalizadas")))
    cond = F.col("cod_linha").eqNullSafe(F.col("__l")) & F.col("sentido").eqNullSafe(F.col("__s"))
    return (pairs.join(counts, cond, "left")
            .select(*line, "letreiro_origem", "letreiro_destino", "registros",
                    "variantes", "variantes_normalizadas"))


def busiest_lines(positions: DataFrame, k: int = 10) -> DataFrame:
    """Per collection date, the ``k`` lines with most records (ties by code)."""
    counts = (positions.filter(F.col("cod_linha").isNotNull())
              .groupBy("dt", "cod_linha").agg(F.count(F.lit(1)).alias("registros")))
    w = Window.partitionBy("dt").orderBy(F.desc("registros"), F.asc("cod_linha"))
    return (counts.withColumn("posicao", F.row_number().over(w))
            .filter(F.col("posicao") <= k)
            .select("dt", "posicao", "cod_linha", "registros"))


def density_grid(enriched: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Records and distinct vehicles per grid cell and day period."""
    scale = 1.0 / cell_deg
    usable = enriched.filter(usable_fix("lat", "lon"))
    return (usable.groupBy(F.floor(F.col("lat") * scale).cast("bigint").alias("cel_lat"),
                           F.floor(F.col("lon") * scale).cast("bigint").alias("cel_lon"),
                           "periodo_dia")
            .agg(F.count(F.lit(1)).alias("registros"), F.count_distinct("prefixo").alias("veiculos")))


def delay_percentiles(positions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of seconds from fix (local) to collection, per date.

    ``percentile_approx`` keeps a fixed-size summary per group, so memory does
    not grow with the rows of a date; its rank error is 1/accuracy.
    """
    local = T.position_time_local(T.position_time_utc("ts_posicao"))
    delay = (F.timestamp_diff("MICROSECOND", local, F.col("collected_at")) / 1e6).alias("atraso_s")
    d = positions.select("dt", delay).filter(F.col("atraso_s").isNotNull())
    q = F.percentile_approx("atraso_s", [0.5, 0.9, 0.99], accuracy)
    return (d.groupBy("dt").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("dt", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def distinct_vehicles_approx(positions: DataFrame, lg_size: int = 14) -> DataFrame:
    """Theta-sketch estimate of distinct vehicles per line and date, exact record count.

    The sketch holds up to 2**``lg_size`` hashes and is exact until it is
    full; from there its relative error is about 1 / sqrt(2**``lg_size``).
    """
    pos = positions.filter(F.col("prefixo").isNotNull())
    return (pos.groupBy("dt", "cod_linha")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("prefixo", lg_size)).cast("double").alias("veiculos_aprox"),
                 F.count(F.lit(1)).alias("registros")))


def daily_report(positions: DataFrame) -> DataFrame:
    """Per date and line, both directions together: vehicles, records, hours, peak hour and kilometres.

    The peak hour is the ``hh`` with the most vehicles, ties to the smallest
    text. Kilometres join each vehicle's fixes of that date and line in time
    order, one fix per moment (smallest latitude, then longitude).
    """
    line = ["dt", "cod_linha"]
    hourly = (positions.groupBy(*line, "hh", "prefixo").agg(F.count(F.lit(1)).alias("n"))
              .groupBy(*line, "hh").agg(F.sum("n").alias("n"), F.count("prefixo").alias("frota")))
    hours = hourly.groupBy(*line).agg(
        F.sum("n").alias("registros"), F.count("hh").alias("horas"),
        F.min(F.struct((-F.col("frota")).alias("k"), "hh")).alias("pico"))
    vehicles = positions.filter(F.col("prefixo").isNotNull()).groupBy(*line).agg(F.count_distinct("prefixo").alias("veiculos"))
    one = fixes(positions).groupBy(*line, "prefixo", "ts_utc").agg(F.min(F.struct("lat", "lon")).alias("at"))
    order = Window.partitionBy(*line, "prefixo").orderBy("ts_utc")
    step = haversine_m(F.lag("at.lat").over(order), F.lag("at.lon").over(order), F.col("at.lat"), F.col("at.lon"))
    driven = one.select(*line, step.alias("m")).groupBy(*line).agg((F.sum("m") / 1000).alias("km"))

    def matching(other: DataFrame) -> DataFrame:
        return other.withColumnsRenamed({c: f"_{c}" for c in line})

    same = F.col("dt").eqNullSafe(F.col("_dt")) & F.col("cod_linha").eqNullSafe(F.col("_cod_linha"))
    joined = hours.join(matching(vehicles), same, "left").drop("_dt", "_cod_linha").join(matching(driven), same, "left")
    return joined.select(*line, F.coalesce("veiculos", F.lit(0)).alias("veiculos"), "registros", "horas",
                         F.col("pico.hh").alias("hora_pico"), (-F.col("pico.k")).alias("frota_pico"),
                         F.coalesce("km", F.lit(0.0)).alias("km_rodados"))


# Levels of the network roll-up and the columns each groups by.
ROLLUP_LEVELS = {
    "dia": ["dt"],
    "dia_hora": ["dt", "hh"],
    "dia_linha": ["dt", "cod_linha"],
    "dia_hora_linha": ["dt", "hh", "cod_linha"],
}


def network_rollup(positions: DataFrame) -> DataFrame:
    """Exact distinct vehicles, records and lines for the network and per line, by day and hour.

    A vehicle on two lines or in two hours counts once in the totals above
    them, so line counts cannot be added up. Records are first reduced to one
    row per hour, line and vehicle; all levels are grouping sets over those.
    """
    seen = (positions.filter(F.col("prefixo").isNotNull())
            .groupBy("dt", "hh", "cod_linha", "prefixo").agg(F.count(F.lit(1)).alias("n")))
    columns = ["dt", "hh", "cod_linha"]
    # A bit of the grouping id is set for each column that a level leaves out.
    level = F.lit(None)
    for name, keys in ROLLUP_LEVELS.items():
        left_out = sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in keys)
        level = F.when(F.grouping_id() == left_out, F.lit(name)).otherwise(level)
    # Grouping clears the columns a level leaves out, so the lines are counted from a copy.
    return (seen.withColumn("linha", F.col("cod_linha"))
            .groupingSets([[F.col(k) for k in keys] for keys in ROLLUP_LEVELS.values()], *columns)
            .agg(level.alias("nivel"), F.count_distinct("prefixo").alias("veiculos"),
                 F.sum("n").alias("registros"), F.count_distinct("linha").alias("linhas"))
            .select("nivel", *columns, "veiculos", "registros", "linhas"))


def event_hour_fleet(enriched: DataFrame) -> DataFrame:
    """Distinct vehicles and records per line and direction by local hour of the fix."""
    e = enriched.filter(F.col("ts_local").isNotNull())
    return (e.groupBy("cod_linha", "sentido", T.hour_start("ts_local").alias("hora_local"))
            .agg(F.count_distinct("prefixo").alias("frota_ativa"),
                 F.count(F.lit(1)).alias("registros")))


def stale_positions(positions: DataFrame, stale_after_s: int = 300) -> DataFrame:
    """Positions without a fix time, stale, or dated after collection, per hour and line."""
    local = T.position_time_local(T.position_time_utc("ts_posicao"))
    p = positions.select("dt", "hh", "cod_linha", "collected_at", local.alias("ts_local"))
    lag_us = F.timestamp_diff("MICROSECOND", F.col("ts_local"), F.col("collected_at"))
    return (p.groupBy("dt", "hh", "cod_linha")
            .agg(F.count(F.lit(1)).alias("registros"),
                 F.count_if(F.col("ts_local").isNull()).alias("sem_horario"),
                 F.count_if(lag_us > stale_after_s * 1_000_000).alias("antigas"),
                 F.count_if(F.col("ts_local") > F.col("collected_at")).alias("futuras"),
                 F.max(F.timestamp_diff("SECOND", F.col("ts_local"), F.col("collected_at")))
                 .alias("atraso_max_s")))


def daily_utilization(enriched: DataFrame) -> DataFrame:
    """Per vehicle and date: hours seen, records, lines and first and last local fix."""
    e = enriched.filter(F.col("prefixo").isNotNull())
    return (e.groupBy("dt", "prefixo")
            .agg(F.count_distinct("hh").alias("horas"), F.count(F.lit(1)).alias("registros"),
                 F.count_distinct("cod_linha").alias("linhas"),
                 F.min("ts_local").alias("primeira_local"), F.max("ts_local").alias("ultima_local")))


def line_switches(positions: DataFrame) -> DataFrame:
    """Vehicles seen on two or more lines on one collection date, with the lines sorted."""
    p = positions.filter(F.col("prefixo").isNotNull() & F.col("cod_linha").isNotNull())
    pairs = p.select("dt", "prefixo", "cod_linha").distinct()
    return (pairs.groupBy("dt", "prefixo")
            .agg(F.sort_array(F.collect_list("cod_linha")).alias("linhas"))
            .withColumn("n_linhas", F.size("linhas").cast("bigint"))
            .filter(F.col("n_linhas") >= 2))


def latest_state(positions_with_path: DataFrame) -> DataFrame:
    """Each vehicle's latest fix: greatest time, then path, lat, lon (NULLs smallest).

    One max-of-struct aggregate with map-side partials, so a vehicle with many
    fixes is reduced on every executor before the shuffle.
    """
    f = (positions_with_path.withColumn("ts_utc", T.position_time_utc("ts_posicao"))
         .filter(F.col("prefixo").isNotNull() & F.col("ts_utc").isNotNull()))
    best = f.groupBy("prefixo").agg(
        F.max(F.struct("ts_utc", "path", "lat", "lon", "cod_linha", "sentido")).alias("m"))
    return best.select("prefixo", "m.ts_utc", "m.cod_linha", "m.sentido", "m.lat", "m.lon", "m.path")


def speed_segments(positions: DataFrame) -> DataFrame:
    """Distance and speed between each vehicle's consecutive distinct fix times.

    One fix per (vehicle, time): the smallest lat, then lon. Pairs are found
    per vehicle and day, with day boundaries stitched, so a vehicle with a
    very long history is still spread over many tasks.
    """
    f = fixes(positions)
    one = (f.groupBy("prefixo", "ts_utc").agg(F.min(F.struct("lat", "lon")).alias("m"))
           .select("prefixo", "ts_utc", "m.lat", "m.lon", F.to_date("ts_utc").alias("dia")))
    paired = with_previous(one, ["prefixo"], "dia", ["ts_utc"], ["ts_utc", "lat", "lon"])
    seg = paired.filter(F.col("prev_ts_utc").isNotNull())
    dist = haversine_m("prev_lat", "prev_lon", "lat", "lon")
    secs = F.timestamp_diff("MICROSECOND", F.col("prev_ts_utc"), F.col("ts_utc")) / 1e6
    return seg.select("prefixo", F.col("prev_ts_utc").alias("de_ts"), F.col("ts_utc").alias("ate_ts"),
                      dist.alias("distancia_m"), (dist / secs * 3.6).alias("velocidade_kmh"))


def service_runs(positions: DataFrame, gap_s: int = 600) -> DataFrame:
    """Split each vehicle's fixes into runs broken by gaps over ``gap_s`` or line changes."""
    f = fixes(positions)
    triples = (f.select("prefixo", "ts_utc", "cod_linha", "sentido").distinct()
               .withColumn("dia", F.to_date("ts_utc")))
    order = ["ts_utc", "cod_linha", "sentido"]
    prev = with_previous(triples, ["prefixo"], "dia", order, order)
    gap_us = F.timestamp_diff("MICROSECOND", F.col("prev_ts_utc"), F.col("ts_utc"))
    starts = (F.col("prev_ts_utc").isNull() | (gap_us > gap_s * 1_000_000)
              | ~F.col("cod_linha").eqNullSafe(F.col("prev_cod_linha"))
              | ~F.col("sentido").eqNullSafe(F.col("prev_sentido")))
    numbered = running_count(prev, ["prefixo"], "dia", order, starts, "run")
    return (numbered.groupBy("prefixo", "run")
            .agg(F.min("ts_utc").alias("inicio"), F.max("ts_utc").alias("fim"),
                 F.min("cod_linha").alias("cod_linha"), F.min("sentido").alias("sentido"),
                 F.count(F.lit(1)).alias("n_fixes"))
            .select("prefixo", "inicio", "fim", "cod_linha", "sentido", "n_fixes"))
