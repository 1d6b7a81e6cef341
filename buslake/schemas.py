"""Fixed schemas and published column lists."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampNTZType, TimestampType)

# One feed answer: lines, each with its vehicles. Fields not read here are ignored.
VEHICLE = StructType([
    StructField("p", StringType()),
    StructField("a", BooleanType()),
    StructField("ta", StringType()),
    StructField("py", DoubleType()),
    StructField("px", DoubleType()),
])
LINE = StructType([
    StructField("c", StringType()),
    StructField("sl", LongType()),
    StructField("lt0", StringType()),
    StructField("lt1", StringType()),
    StructField("vs", ArrayType(VEHICLE)),
])
# A line whose vehicles are still JSON texts.
LINE_OF_TEXTS = StructType([*LINE.fields[:-1], StructField("vs", ArrayType(StringType()))])
SNAPSHOT = StructType([
    StructField("hr", StringType()),
    StructField("l", ArrayType(LINE)),
])

# Landed snapshot files: one row per file.
SNAPSHOT_FILES = StructType([
    StructField("path", StringType()),
    StructField("collected_at", TimestampNTZType()),
    StructField("modified_at", TimestampType()),
    StructField("payload", StringType()),
])

# Flat positions (Silver), in stored column order.
POSITIONS = StructType([
    StructField("dt", StringType()),
    StructField("hh", StringType()),
    StructField("hr", StringType()),
    StructField("cod_linha", StringType()),
    StructField("letreiro_origem", StringType()),
    StructField("letreiro_destino", StringType()),
    StructField("sentido", LongType()),
    StructField("prefixo", StringType()),
    StructField("acessivel", BooleanType()),
    StructField("ts_posicao", StringType()),
    StructField("lat", DoubleType()),
    StructField("lon", DoubleType()),
])
POSITION_COLUMNS = [f.name for f in POSITIONS.fields]

# Silver as stored: the positions plus the path of each row's source file.
SILVER = StructType(POSITIONS.fields + [StructField("path", StringType())])

# Group keys of the hourly summary, in stored order.
SUMMARY_KEYS = ["dt", "hh", "cod_linha", "letreiro_origem", "letreiro_destino", "sentido",
                "dia_semana", "tipo_dia", "periodo_dia"]
SUMMARY = StructType(
    [POSITIONS[k] if k in POSITION_COLUMNS else StructField(k, StringType()) for k in SUMMARY_KEYS]
    + [
        StructField("qtd_veiculos_distintos", LongType()),
        StructField("qtd_registros", LongType()),
        StructField("primeira_posicao_local", TimestampNTZType()),
        StructField("ultima_posicao_local", TimestampNTZType()),
    ])
SUMMARY_COLUMNS = [f.name for f in SUMMARY.fields]

# Group keys as the hourly indicators publish them (direction before headsigns).
KPI_KEYS = ["dt", "hh", "cod_linha", "sentido", "letreiro_origem", "letreiro_destino",
            "dia_semana", "tipo_dia", "periodo_dia"]

# Group keys of the period profile.
PROFILE_KEYS = ["cod_linha", "sentido", "letreiro_origem", "letreiro_destino", "tipo_dia",
                "periodo_dia"]

# Standard GTFS columns kept by the loaders, in standard order, with their types.
ROUTE_COLUMNS = ["route_id", "agency_id", "route_short_name", "route_long_name", "route_desc",
                 "route_type", "route_url"]
STOP_COLUMNS = ["stop_id", "stop_code", "stop_name", "stop_desc", "stop_lat", "stop_lon",
                "zone_id", "stop_url", "location_type", "parent_station"]

# Group keys of planned service, in published order.
PLAN_KEYS = ["route_id", "route_short_name", "route_long_name", "route_type", "direction_id",
             "tipo_dia", "hh"]
