"""Source tables stored as one Parquet file or folder per table under a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buslake.functions.geo import usable_fix
from buslake.operators.snapshots import snapshot_positions
from buslake.schemas import SILVER
from buslake.sources.snapshots import read_bronze
from buslake.sources.storage import read_hours, read_table, table_exists


def source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return read_table(spark, f"{tables_dir.rstrip('/')}/{name}.parquet", f"table {name}")


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed snapshot files: path, collected_at, modified_at, payload."""
    return source(spark, tables_dir, "position_snapshots")


def gtfs(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One GTFS file as read from its CSV (every column text)."""
    return source(spark, tables_dir, f"gtfs_{name}")


def geocoder_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source(spark, tables_dir, "geocoder_responses")


def vehicle_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense fixes along the stops: prefixo, cod_linha, sentido, ts_utc, lat, lon; those without time or place left out."""
    return source(spark, tables_dir, "vehicle_fixes").filter(F.col("ts_utc").isNotNull() & usable_fix("lat", "lon"))


# Folders of a lake below its root.
BRONZE_FOLDER, SILVER_FOLDER = "bronze/posicao", "silver/posicao"


def positions(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Vehicle positions with their file's path: the stored ones if ``tables_dir`` is a lake, else parsed from its snapshots.

    ``keep`` names file columns carried along, such as ``collected_at``. A lake
    has them in its Bronze table.
    """
    stored = f"{tables_dir.rstrip('/')}/{SILVER_FOLDER}"
    if not table_exists(spark, stored):
        return snapshot_positions(snapshots(spark, tables_dir), keep=keep)
    rows = read_hours(spark, stored, SILVER, "Silver positions")
    extra = [c for c in keep or [] if c != "path"]
    if extra:
        files = read_bronze(spark, f"{tables_dir.rstrip('/')}/{BRONZE_FOLDER}").select("path", *extra)
        rows = rows.join(files, "path", "left")
    return rows
