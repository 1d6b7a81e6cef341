"""Bronze-to-Gold telemetry jobs, and the telemetry reports over a landed-files table.

Jobs take input and output locations; each step reads what the previous one
stored. Report functions take ``(spark, tables_dir)`` and build their result
from the ``position_snapshots`` table found there.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buslake.functions import documents as D
from buslake.operators import fleet
from buslake.operators import snapshots as snap
from buslake.operators import telemetry as tel
from buslake.plans import tables
from buslake.schemas import POSITIONS, SILVER, SUMMARY, SUMMARY_COLUMNS
from buslake.session import cut_lineage, scratch_path
from buslake.sources import snapshots as src
from buslake.sources.storage import (overwrite_hours, overwrite_table, read_hours, read_table,
                                     read_touched_hours, table_exists)

log = logging.getLogger(__name__)

# Gold folder of each indicator, which is also the name it is published under.
GOLD_TABLES = {
    "frota_ativa_hora": tel.kpi_active_fleet,
    "intensidade_telemetria_hora": tel.kpi_telemetry_intensity,
    "cobertura_operacional_hora": tel.kpi_operating_coverage,
    "perfil_operacao_periodo": tel.kpi_period_profile,
}
LATEST_FOLDER = "ultimo_json"


def _landed(spark: SparkSession, snapshots: DataFrame | str) -> DataFrame:
    """A landed-files DataFrame, or a scan of the snapshot folder at that path."""
    if isinstance(snapshots, str):
        return src.scan_snapshot_files(spark, snapshots)
    return snapshots


def lake_paths(lake_root: str) -> dict[str, str]:
    """Folders of one lake: Bronze, Silver positions, summary, quarantine and Gold."""
    root = lake_root.rstrip("/")
    return {
        "bronze": f"{root}/{tables.BRONZE_FOLDER}",
        "silver": f"{root}/{tables.SILVER_FOLDER}",
        "summary": f"{root}/silver/resumo_linhas_horas",
        "quarantine": f"{root}/silver/quarentena",
        "gold": f"{root}/gold",
    }


# ---- jobs ---------------------------------------------------------------------------------

def ingest_positions(spark: SparkSession, snapshots: DataFrame | str, silver_root: str) -> DataFrame:
    """Bronze to Silver: flatten every valid snapshot into hourly position partitions.

    Only hours that receive rows are replaced, so a rerun over the same files
    stores the same rows and untouched hours survive.
    """
    write_positions(snap.snapshot_positions(_landed(spark, snapshots)), silver_root)
    return read_positions(spark, silver_root)


def read_positions(spark: SparkSession, silver_root: str) -> DataFrame:
    """All stored hourly partitions as one table, ``dt``/``hh`` kept as text."""
    return read_hours(spark, silver_root, POSITIONS, "Silver positions")


def write_positions(positions: DataFrame, silver_root: str) -> None:
    """Replace the hours present in ``positions`` and leave the others alone.

    Each stored row also keeps the ``path`` of its source file (NULL when the
    caller has none), so an incremental merge can replace one file's rows;
    readers of the twelve position columns never see it.
    """
    if "path" not in positions.columns:
        positions = positions.withColumn("path", F.lit(None).cast("string"))
    overwrite_hours(positions.select(*SILVER.fieldNames()), silver_root)


def rows_per_hour(positions: DataFrame) -> DataFrame:
    """(dt, hh, linhas): rows per hourly partition."""
    return positions.groupBy("dt", "hh").agg(F.count(F.lit(1)).alias("linhas"))


def refresh_summary(spark: SparkSession, silver_root: str, summary_root: str) -> DataFrame:
    """Rebuild the hourly summary from every stored position and replace the stored table.

    It is stored by dt/hh, as ``merge_hours`` keeps it, each file in published order; empty input leaves the stored
    summary as it is.
    """
    positions = read_positions(spark, silver_root)
    if positions.isEmpty():
        log.warning("no stored positions under %s; summary left unchanged", silver_root)
    else:
        overwrite_hours(tel.summary_from_positions(positions), summary_root,
                        order_within=tel.nulls_last(tel.HOURLY_ORDER), whole=True)
    return read_summary(spark, summary_root)


def read_summary(spark: SparkSession, summary_root: str) -> DataFrame:
    return read_hourly_summary(spark, summary_root).select(*SUMMARY_COLUMNS)


def publish_gold(spark: SparkSession, summary_root: str, gold_root: str) -> DataFrame:
    """Write the four indicators from one stored summary, one folder each under ``gold_root``.

    Returns (kpi, linhas) per published table. An empty summary publishes
    nothing and leaves old output in place.
    """
    summary = read_summary(spark, summary_root)
    if summary.isEmpty():
        log.warning("summary at %s is empty; Gold left unchanged", summary_root)
        return spark.createDataFrame([], "kpi string, linhas bigint")
    counts = []
    for name, build in GOLD_TABLES.items():
        order = tel.PROFILE_ORDER if name == "perfil_operacao_periodo" else tel.HOURLY_ORDER
        path = f"{gold_root.rstrip('/')}/{name}"
        if name in HOURLY_GOLD:
            overwrite_hours(build(summary), path, order_within=tel.nulls_last(order), whole=True)
        else:
            overwrite_table(build(summary), path, order_by=tel.nulls_last(order))
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("linhas"))
                      .select(F.lit(name).alias("kpi"), "linhas"))
    return reduce(DataFrame.unionByName, counts)


HOURLY_GOLD = ("frota_ativa_hora", "intensidade_telemetria_hora", "cobertura_operacional_hora")


def publish_gold_hours(spark: SparkSession, summary_root: str, gold_root: str, touched: DataFrame) -> None:
    """Refresh Gold after a merge that changed only the ``touched`` hours.

    The three hourly indicators are row-wise projections of summary rows, so
    they are stored by dt/hh and only the touched hours are rewritten, from
    the touched summary rows (read through partition pruning). The period
    profile averages over all hours and is recomputed from the summary,
    which holds one row per line, direction, headsigns and hour.
    """
    summary = read_hourly_summary(spark, summary_root)
    recent = read_touched_hours(spark, summary_root, SUMMARY, "hourly summary", touched)
    for name in HOURLY_GOLD:
        overwrite_hours(GOLD_TABLES[name](recent), f"{gold_root.rstrip('/')}/{name}")
    overwrite_table(tel.kpi_period_profile(summary), f"{gold_root.rstrip('/')}/perfil_operacao_periodo",
                    order_by=tel.nulls_last(tel.PROFILE_ORDER))


def read_gold(spark: SparkSession, gold_root: str, name: str) -> DataFrame:
    """One Gold table; those stored by hour get dt/hh back as text."""
    path = f"{gold_root.rstrip('/')}/{name}"
    if name not in HOURLY_GOLD:
        return read_table(spark, path, f"Gold table {name}")
    schema = GOLD_TABLES[name](spark.createDataFrame([], SUMMARY)).schema
    return read_hours(spark, path, schema, f"Gold table {name}")


def export_latest(spark: SparkSession, snapshots: DataFrame | str, gold_root: str) -> DataFrame:
    """Publish each collector's most recently modified snapshot file as the latest-snapshot table.

    Fails when no file is a candidate at all.
    """
    latest = cut_lineage(snap.latest_per_collector(_landed(spark, snapshots)))
    if latest.isEmpty():
        raise RuntimeError("no landed snapshot file to publish as the latest snapshot")
    path = f"{gold_root.rstrip('/')}/{LATEST_FOLDER}"
    overwrite_table(latest, path)
    return spark.read.parquet(path)


def quarantine_files(spark: SparkSession, snapshots: DataFrame | str, quarantine_root: str) -> DataFrame:
    """Store the files that yield no positions, with the first reason each fails."""
    overwrite_table(snap.quarantine(_landed(spark, snapshots)), quarantine_root)
    return spark.read.parquet(quarantine_root)


def telemetry_refresh(spark: SparkSession, snapshots: DataFrame | str, lake_root: str) -> DataFrame:
    """The whole refresh in order: positions, summary, four indicators, latest snapshot.

    Returns the published period profile.
    """
    p = lake_paths(lake_root)
    landed = _landed(spark, snapshots)
    ingest_positions(spark, landed, p["silver"])
    refresh_summary(spark, p["silver"], p["summary"])
    publish_gold(spark, p["summary"], p["gold"])
    export_latest(spark, landed, p["gold"])
    return spark.read.parquet(f"{p['gold']}/perfil_operacao_periodo")


def merge_hours(spark: SparkSession, update: DataFrame, silver_root: str, summary_root: str) -> DataFrame:
    """Fold newly landed files into Silver and the hourly summary, rewriting only touched hours.

    Every (dt, hh) named by the path of an ``update`` file is rebuilt: the
    stored rows of that hour (read through partition pruning) minus any rows
    of the same files, plus the new positions. Those hours are then replaced
    in Silver and in the summary, both partitioned by dt/hh; other hours stay.
    A replayed or re-delivered file replaces its own rows, so applying an
    update twice stores the same rows. Returns the touched hours.
    """
    paths = src.json_files(update).select("path").distinct()
    touched = cut_lineage(paths.select(D.partition_value("path", "dt").alias("dt"), D.partition_value("path", "hh").alias("hh"))
                          .filter("dt is not null and hh is not null").distinct())
    merged = snap.snapshot_positions(update).select(*SILVER.fieldNames())
    if table_exists(spark, silver_root):
        stored = (read_touched_hours(spark, silver_root, SILVER, "Silver positions", touched)
                  .join(paths, "path", "left_anti"))
        merged = stored.unionByName(merged)
    # Materialised before writing, since the write replaces the partitions just read.
    merged = cut_lineage(merged)
    write_positions(merged, silver_root)
    summary = tel.summary_from_positions(merged.select(*POSITIONS.fieldNames()))
    overwrite_hours(summary, summary_root)
    return touched


def merge_latest(spark: SparkSession, update: DataFrame, gold_root: str) -> None:
    """Let newly landed files compete with the published latest snapshot of their collector."""
    path, columns = f"{gold_root.rstrip('/')}/{LATEST_FOLDER}", ["path", "modified_at", "payload"]
    files = update.select(*columns)
    if table_exists(spark, path):
        files = files.unionByName(spark.read.parquet(path).select(*columns))
    latest = cut_lineage(snap.latest_per_collector(files))
    if not latest.isEmpty():
        overwrite_table(latest, path)


def refresh_landed(spark: SparkSession, update: DataFrame, lake_root: str) -> None:
    """Bring a lake up to date with newly landed files, late ones included.

    Afterwards every table equals a ``telemetry_refresh`` over all files, but
    only the hours the files belong to were read and rewritten. Both refreshes
    share one lake and may alternate; repeating one changes nothing.
    """
    p = lake_paths(lake_root)
    touched = merge_hours(spark, update, p["silver"], p["summary"])
    publish_gold_hours(spark, p["summary"], p["gold"], touched)
    merge_latest(spark, update, p["gold"])


def lake_contents(spark: SparkSession, lake_root: str) -> DataFrame:
    """Rows of the stored tables by hour: positions, summary, records and fleet of the indicators."""
    p = lake_paths(lake_root)
    tables_by_name = {
        "posicoes": read_positions(spark, p["silver"]).groupBy("dt", "hh").agg(F.count(F.lit(1)).alias("posicoes")),
        "linhas_resumo": read_summary(spark, p["summary"]).groupBy("dt", "hh").agg(F.count(F.lit(1)).alias("linhas_resumo")),
        "registros": read_gold(spark, p["gold"], "intensidade_telemetria_hora").groupBy("dt", "hh").agg(F.sum("qtd_registros").alias("registros")),
        "frota": read_gold(spark, p["gold"], "frota_ativa_hora").groupBy("dt", "hh").agg(F.sum("frota_ativa").alias("frota")),
    }
    joined = reduce(lambda a, b: a.join(b, ["dt", "hh"], "full_outer"), tables_by_name.values())
    return joined.select("dt", "hh", *[F.coalesce(c, F.lit(0)).alias(c) for c in tables_by_name])


def read_hourly_summary(spark: SparkSession, summary_root: str) -> DataFrame:
    """A summary stored by hour (as ``merge_hours`` writes it), in summary column order."""
    return read_hours(spark, summary_root, SUMMARY, "hourly summary")


# ---- reports over the landed-files table ----------------------------------------------------

def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.snapshots(spark, tables_dir)


def _positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snap.positions(_snapshots(spark, tables_dir))


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tel.summary_from_positions(_positions(spark, tables_dir))


def snapshot_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every landed file once in a new Bronze table and read it back."""
    bronze = lake_paths(scratch_path(spark, "landing"))["bronze"]
    stored = src.land_snapshots(_snapshots(spark, tables_dir), bronze)
    return stored.select("dt", "hh", "path", "collected_at", "payload")


def snapshot_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.scan_table_as_files(_snapshots(spark, tables_dir))


def snapshot_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.catalog(_snapshots(spark, tables_dir))


def valid_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snap.valid_snapshots(_snapshots(spark, tables_dir))


def path_partition_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = _snapshots(spark, tables_dir).select("path").distinct()
    return paths.select("path", D.partition_value("path", "dt").alias("dt"),
                        D.partition_value("path", "hh").alias("hh"))


def flatten_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snap.flatten_positions(_snapshots(spark, tables_dir))


def partitioned_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snap.partitioned_rows(snap.flatten_positions(_snapshots(spark, tables_dir)))


def positions_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = lake_paths(scratch_path(spark, "ingest"))["silver"]
    return ingest_positions(spark, _snapshots(spark, tables_dir), silver)


def positions_partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = lake_paths(scratch_path(spark, "positions"))["silver"]
    positions = _positions(spark, tables_dir)
    write_positions(positions, silver)
    return rows_per_hour(read_positions(spark, silver))


def positions_partitioned_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = lake_paths(scratch_path(spark, "positions"))["silver"]
    write_positions(_positions(spark, tables_dir), silver)
    return read_positions(spark, silver)


def enrich_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tel.enrich_positions(_positions(spark, tables_dir))


def line_hour_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _summary(spark, tables_dir)


def line_hour_summary_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = lake_paths(scratch_path(spark, "summary"))
    ingest_positions(spark, _snapshots(spark, tables_dir), p["silver"])
    return refresh_summary(spark, p["silver"], p["summary"])


def enrich_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tel.enrich_summary(_summary(spark, tables_dir))


def kpi_active_fleet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tel.kpi_active_fleet(_summary(spark, tables_dir))


def kpi_telemetry_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tel.kpi_telemetry_intensity(_summary(spark, tables_dir))


def kpi_operating_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tel.kpi_operating_coverage(_summary(spark, tables_dir))


def kpi_period_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tel.kpi_period_profile(_summary(spark, tables_dir))


def ordered_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tel.published_order(_summary(spark, tables_dir), tel.HOURLY_ORDER)


def gold_kpi_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = lake_paths(scratch_path(spark, "gold"))
    ingest_positions(spark, _snapshots(spark, tables_dir), p["silver"])
    refresh_summary(spark, p["silver"], p["summary"])
    return publish_gold(spark, p["summary"], p["gold"])


def latest_snapshot_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = lake_paths(scratch_path(spark, "latest"))
    return export_latest(spark, _snapshots(spark, tables_dir), p["gold"])


def telemetry_refresh_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry_refresh(spark, _snapshots(spark, tables_dir), scratch_path(spark, "lake"))


def snapshot_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = lake_paths(scratch_path(spark, "quarantine"))
    return quarantine_files(spark, _snapshots(spark, tables_dir), p["quarantine"])


def snapshot_lag_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snap.landing_lag(_snapshots(spark, tables_dir))


def collection_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls that the collectors missed, as gaps with start, end and length."""
    return snap.collection_gaps(_snapshots(spark, tables_dir))


def snapshot_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots and characters of every hour after its one-poll files were compacted."""
    bronze = lake_paths(scratch_path(spark, "compaction"))["bronze"]
    src.land_snapshots(_snapshots(spark, tables_dir), bronze, polls_per_file=1)
    src.compact_snapshots(spark, bronze)
    return (src.read_bronze(spark, bronze).groupBy("dt", "hh")
            .agg(F.count(F.lit(1)).alias("snapshots"), F.sum(F.length("payload")).cast("long").alias("caracteres"),
                 F.min("collected_at").alias("primeira_coleta"), F.max("collected_at").alias("ultima_coleta")))


DAILY_REPORT = "relatorio_diario"


def publish_daily_report(spark: SparkSession, lake_root: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Report each line's day from stored positions, replacing only the reported dates.

    ``first`` and ``last`` (``yyyy-MM-dd``, both included) choose the dates;
    only their partitions are read. Returns the whole stored report.
    """
    p = lake_paths(lake_root)
    positions = read_positions(spark, p["silver"])
    if first is not None:
        positions = positions.filter(F.col("dt") >= first)
    if last is not None:
        positions = positions.filter(F.col("dt") <= last)
    report = fleet.daily_report(positions)
    path = f"{p['gold']}/{DAILY_REPORT}"
    (report.hint("rebalance", "dt").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dt").parquet(path))
    stored = spark.read.schema(report.schema).parquet(path)
    return stored.withColumn("dt", F.coalesce("dt", F.lit(""))).select(*report.columns)


def daily_operations_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles, hours in service, peak hour and kilometres of every line and date."""
    lake = scratch_path(spark, "daily")
    ingest_positions(spark, _snapshots(spark, tables_dir), lake_paths(lake)["silver"])
    return publish_daily_report(spark, lake)
