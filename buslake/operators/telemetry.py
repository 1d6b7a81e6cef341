"""Hourly line summary and the four Gold indicators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslake.functions import timeparts as T
from buslake.schemas import KPI_KEYS, POSITION_COLUMNS, PROFILE_KEYS, SUMMARY_COLUMNS, SUMMARY_KEYS


def enrich_positions(positions: DataFrame, offset_hours: int = T.LOCAL_OFFSET_HOURS) -> DataFrame:
    """Add UTC and local fix time, minute label, weekday, day type and day period.

    ``hr`` is dropped; other columns pass through unchanged. The day period
    comes from the collection hour ``hh``, the rest from the fix time.
    """
    base = [c for c in POSITION_COLUMNS if c != "hr"]
    extra = [c for c in positions.columns if c not in POSITION_COLUMNS]
    with_utc = positions.select(*extra, *base, T.position_time_utc("ts_posicao").alias("ts_utc"))
    with_local = with_utc.withColumn("ts_local", T.position_time_local("ts_utc", offset_hours))
    return with_local.select(
        *extra, *base, "ts_utc", "ts_local",
        T.minute_label("ts_local").alias("minuto_local"),
        T.weekday_number("ts_local").alias("dia_semana_num"),
        T.weekday_name("ts_local").alias("dia_semana"),
        T.observed_day_type("ts_local").alias("tipo_dia"),
        T.day_period("hh").alias("periodo_dia"),
    )


def line_hour_summary(enriched: DataFrame) -> DataFrame:
    """Per line, direction, headsigns, collection hour and local day: fleet and records.

    NULLs form their own groups and text compares exactly. The distinct
    vehicle count is exact; Spark plans it as two partial aggregations, so a
    busy line is combined map-side before any shuffle.
    """
    return (enriched.groupBy(*SUMMARY_KEYS)
            .agg(F.count_distinct("prefixo").alias("qtd_veiculos_distintos"),
                 F.count(F.lit(1)).alias("qtd_registros"),
                 F.min("ts_local").alias("primeira_posicao_local"),
                 F.max("ts_local").alias("ultima_posicao_local"))
            .select(*SUMMARY_COLUMNS))


def summary_from_positions(positions: DataFrame) -> DataFrame:
    """The hourly summary straight from Silver positions."""
    return line_hour_summary(enrich_positions(positions))


def enrich_summary(summary: DataFrame) -> DataFrame:
    """Add records per vehicle and the operating span in minute boundaries."""
    return summary.select(
        *SUMMARY_COLUMNS,
        T.records_per_vehicle("qtd_registros", "qtd_veiculos_distintos").alias("registros_por_veiculo"),
        T.operating_span_minutes("primeira_posicao_local", "ultima_posicao_local")
        .alias("duracao_operacao_min"),
    )


def kpi_active_fleet(summary: DataFrame) -> DataFrame:
    """Indicator 1: distinct vehicles per summary row."""
    return summary.select(*KPI_KEYS, F.col("qtd_veiculos_distintos").alias("frota_ativa"))


def kpi_telemetry_intensity(summary: DataFrame) -> DataFrame:
    """Indicator 2: fleet, records and records per vehicle per summary row."""
    e = enrich_summary(summary)
    return e.select(*KPI_KEYS, F.col("qtd_veiculos_distintos").alias("frota_ativa"),
                    "qtd_registros", "registros_por_veiculo")


def kpi_operating_coverage(summary: DataFrame) -> DataFrame:
    """Indicator 3: fleet and minutes between first and last local position."""
    e = enrich_summary(summary)
    return e.select(*KPI_KEYS, F.col("qtd_veiculos_distintos").alias("frota_ativa"),
                    "duracao_operacao_min")


def kpi_period_profile(summary: DataFrame) -> DataFrame:
    """Indicator 4: unweighted means over summary rows per line, day type and period."""
    e = enrich_summary(summary)
    return (e.groupBy(*PROFILE_KEYS)
            .agg(F.avg(F.col("qtd_veiculos_distintos").cast("double")).alias("frota_media"),
                 F.avg("registros_por_veiculo").alias("intensidade_media"),
                 F.avg(F.col("duracao_operacao_min").cast("double")).alias("duracao_media_min"))
            .select(*PROFILE_KEYS, "frota_media", "intensidade_media", "duracao_media_min"))


# Published row orders.
HOURLY_ORDER = ["dt", "hh", "cod_linha", "sentido"]
PROFILE_ORDER = ["cod_linha", "sentido", "tipo_dia", "periodo_dia"]


def nulls_last(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def published_order(table: DataFrame, keys: list[str]) -> DataFrame:
    """Rows in ascending key order with NULLs after all values (a range-partitioned sort)."""
    return table.orderBy(*nulls_last(keys))
