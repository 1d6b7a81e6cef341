"""Importing a timetable feed: CSV files in, stored tables and a profile of their columns out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from buslake.sources.gtfs import FEED_FILES, read_feed_table
from buslake.sources.storage import overwrite_table, read_table

# Files without which there is no timetable.
REQUIRED = ("trips", "stop_times")

PROFILE = StructType([
    StructField("arquivo", StringType()),
    StructField("coluna", StringType()),
    StructField("linhas", LongType()),
    StructField("preenchidas", LongType()),
    StructField("distintos", LongType()),
    StructField("menor", StringType()),
    StructField("maior", StringType()),
])


def import_feed(spark: SparkSession, feed_dir: str, tables_root: str) -> DataFrame:
    """Store each file of a feed as a table of text columns, and profile every column.

    Fails before anything is stored when trips or stop times are missing; the
    other files are optional. The profile is stored last, under
    ``<tables_root>/perfil``, and says which files the feed had, so a table
    left over from an earlier feed is not taken for part of this one.
    """
    files = {name: read_feed_table(spark, feed_dir, name, required=name in REQUIRED)
             for name in sorted(FEED_FILES, key=lambda n: n not in REQUIRED)}
    profiles = []
    for name, raw in files.items():
        if raw is not None:
            overwrite_table(raw, f"{tables_root.rstrip('/')}/{name}")
            stored = read_table(spark, f"{tables_root.rstrip('/')}/{name}", f"table {name}", schema=raw.schema)
            profiles.append(column_profile(stored, FEED_FILES[name]))
    overwrite_table(reduce(DataFrame.unionByName, profiles), _profile_path(tables_root))
    return read_profile(spark, tables_root)


def _profile_path(tables_root: str) -> str:
    return f"{tables_root.rstrip('/')}/perfil"


def read_profile(spark: SparkSession, tables_root: str) -> DataFrame:
    """The column profile of the feed imported last."""
    return read_table(spark, _profile_path(tables_root), "feed profile", schema=PROFILE)


def read_feed(spark: SparkSession, tables_root: str) -> dict[str, DataFrame | None]:
    """The tables of the feed imported last, by name; None for a file it did not have.

    ``plans.timetable.build_planned_service`` takes the result as its feed.
    """
    present = {r["arquivo"] for r in read_profile(spark, tables_root).select("arquivo").distinct().collect()}
    return {name: read_table(spark, f"{tables_root.rstrip('/')}/{name}", f"table {name}") if file in present else None
            for name, file in FEED_FILES.items()}


def column_profile(table: DataFrame, file: str) -> DataFrame:
    """One row per column: rows, filled and distinct values, first and last value in code-point order.

    Values are counted before they are compared, so a column with few values
    costs little however long the table is. A table without rows keeps its columns.
    """
    names = table.sparkSession.createDataFrame([(c,) for c in table.columns], "coluna string")
    cells = table.select(F.explode(F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(f"`{c}`").cast("string").alias("valor"))
                                             for c in table.columns])).alias("c")).select("c.coluna", "c.valor")
    stats = (cells.groupBy("coluna", "valor").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("coluna").agg(F.sum("n").alias("linhas"),
                                    F.sum(F.when(F.col("valor").isNotNull(), F.col("n"))).alias("preenchidas"),
                                    F.count("valor").alias("distintos"),
                                    F.min("valor").alias("menor"), F.max("valor").alias("maior")))
    return names.join(stats, "coluna", "left").select(
        F.lit(file).alias("arquivo"), "coluna",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("linhas", "preenchidas", "distintos")], "menor", "maior")
