"""Landed position snapshots: file scans, the Bronze table and its catalog."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType, TimestampType

from buslake.functions.documents import CATALOG_PATTERN, first_segment
from buslake.session import cut_lineage, scratch_path
from buslake.sources.storage import MissingInputError, is_missing_path, read_table, table_exists


def scan_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*.json`` file under ``root``, at any depth, as (path, payload).

    One whole-text row per file; ``path`` is relative to ``root`` so the
    first segment is the collector. Zero-byte files yield no row, and names
    such as ``.json.tmp`` are not read.
    """
    tail = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", "", root.rstrip("/"))
    tail = re.sub(r"^/+", "/", tail)
    rel = F.regexp_extract(F.col("_metadata.file_path"), "^.*?" + re.escape(tail) + "/(.*)$", 1)
    try:
        raw = (spark.read.option("wholetext", "true")
               .option("recursiveFileLookup", "true")
               .option("pathGlobFilter", "*.json")
               .text(root))
    except AnalysisException as exc:
        if is_missing_path(exc):
            raise MissingInputError(f"snapshot folder not found at {root}") from exc
        raise
    return raw.select(rel.alias("path"),
                      F.col("_metadata.file_modification_time").alias("modified_at"),
                      F.col("value").alias("payload"))


def distinct_files(snapshots: DataFrame) -> DataFrame:
    """One row per path: rows sharing a path are exact copies of one landed file.

    Paths that landed more than once are found from the path column alone and
    stored, so Spark knows how few they are. Only their payloads are compared;
    all other files go on straight from the scan, without a shuffle.
    """
    spark = snapshots.sparkSession
    repeated = snapshots.groupBy(F.col("path").alias("repeated")).count().filter("count > 1").select("repeated")
    store = scratch_path(spark, "repeated-files")
    repeated.write.parquet(store)
    repeated = spark.read.schema(repeated.schema).parquet(store)
    same = F.col("path").eqNullSafe(F.col("repeated"))
    return (snapshots.join(repeated, same, "left_anti")
            .unionByName(snapshots.join(repeated, same, "left_semi").distinct()))


def json_files(snapshots: DataFrame) -> DataFrame:
    """Rows whose path ends in ``.json`` (case-sensitive)."""
    return snapshots.filter(F.col("path").endswith(".json"))


def scan_table_as_files(snapshots: DataFrame) -> DataFrame:
    """Read a table of landed files the way a scan of the folder would.

    Only ``.json`` names, one row per path, zero-byte files skipped.
    """
    files = json_files(snapshots).filter(F.length("payload") > 0)
    return distinct_files(files.select("path", "payload"))


def land_snapshots(snapshots: DataFrame, bronze_root: str, polls_per_file: int | None = None) -> DataFrame:
    """Append collected payloads to the Bronze table, partitioned by collection hour.

    Payloads are stored unfiltered. ``dt``/``hh`` come from ``collected_at``;
    a path already stored (in the same hour) is not stored again, so landing
    the same input twice adds nothing. ``polls_per_file`` limits the snapshots
    in one stored file. Returns the stored Bronze table.
    """
    spark = snapshots.sparkSession
    modified = "modified_at" if "modified_at" in snapshots.columns else F.lit(None).cast("timestamp").alias("modified_at")
    incoming = (distinct_files(snapshots.select("path", "collected_at", "payload", modified))
                .select(F.to_date("collected_at").cast("string").alias("dt"),
                        F.lpad(F.hour("collected_at").cast("string"), 2, "0").alias("hh"),
                        "path", "collected_at", "payload", "modified_at"))
    if table_exists(spark, bronze_root):
        # Only the hours being landed can hold these paths: a semi-join with
        # those few hours lets dynamic partition pruning skip the rest of Bronze.
        hours = F.broadcast(incoming.select("dt", "hh").distinct())
        stored = (read_bronze(spark, bronze_root).select("dt", "hh", "path")
                  .join(hours, ["dt", "hh"], "left_semi"))
        incoming = incoming.join(stored, ["dt", "hh", "path"], "left_anti")
    (incoming.write.mode("append").option("maxRecordsPerFile", polls_per_file or 0)
     .partitionBy("dt", "hh").parquet(bronze_root))
    return read_bronze(spark, bronze_root)


BRONZE = StructType([
    StructField("path", StringType()),
    StructField("collected_at", TimestampNTZType()),
    StructField("payload", StringType()),
    StructField("modified_at", TimestampType()),
    StructField("dt", StringType()),
    StructField("hh", StringType()),
])


def read_bronze(spark: SparkSession, bronze_root: str) -> DataFrame:
    """The Bronze table with ``dt``/``hh`` as text.

    Hours that a broken-off compaction left behind are completed from its
    copy, each snapshot once.
    """
    stored = read_table(spark, bronze_root, "Bronze snapshots", schema=BRONZE)
    copy = _unfinished_copy(spark, bronze_root)
    if copy is None:
        return stored
    hours = copy.select("dt", "hh").distinct()
    mended = stored.join(hours, ["dt", "hh"], "left_semi").unionByName(copy).dropDuplicates(["dt", "hh", "path"])
    return stored.join(hours, ["dt", "hh"], "left_anti").unionByName(mended).select(*BRONZE.fieldNames())


def _copy_path(bronze_root: str) -> str:
    """Where a compaction keeps a whole copy of the hours it is replacing."""
    return f"{bronze_root.rstrip('/')}-compaction"


def _unfinished_copy(spark: SparkSession, bronze_root: str) -> DataFrame | None:
    """The copy left by a compaction that did not finish, if there is one."""
    if not table_exists(spark, _copy_path(bronze_root)):
        return None
    copy = spark.read.schema(BRONZE).parquet(_copy_path(bronze_root))
    return None if copy.isEmpty() else copy


def files_per_hour(spark: SparkSession, bronze_root: str) -> DataFrame:
    """(dt, hh, arquivos, snapshots) of the stored hours, without reading their payloads."""
    stored = spark.read.schema(BRONZE).parquet(bronze_root).select("dt", "hh", F.col("_metadata.file_path").alias("file"))
    return (stored.groupBy("dt", "hh", "file").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("dt", "hh").agg(F.count(F.lit(1)).alias("arquivos"), F.sum("n").alias("snapshots")))


def compact_snapshots(spark: SparkSession, bronze_root: str, polls_per_file: int = 2000) -> DataFrame:
    """Rewrite the hours of the Bronze table that lie in more files than their snapshots need.

    An hour needs one file for every ``polls_per_file`` snapshots. That number
    does not depend on how the hour is stored, so a compacted hour is never
    rewritten again. Before an hour is replaced, all of it is copied to a
    folder beside the table, which is emptied at the end. If the run breaks
    off, ``read_bronze`` still returns each snapshot once, and the next run
    completes the work. Nothing may land in the table meanwhile.

    Returns (dt, hh, snapshots, arquivos_antes, arquivos_depois) for every hour.
    """
    before = cut_lineage(files_per_hour(spark, bronze_root))
    needed = before.select("dt", "hh", "arquivos", F.ceil(F.col("snapshots") / polls_per_file).alias("files"))
    todo = needed.filter("arquivos > files").select("dt", "hh", "files")
    unfinished = _unfinished_copy(spark, bronze_root)
    if unfinished is not None:
        left = unfinished.groupBy("dt", "hh").agg(F.ceil(F.count_distinct("path") / polls_per_file).alias("files"))
        todo = todo.unionByName(left).groupBy("dt", "hh").agg(F.max("files").alias("files"))
    todo = cut_lineage(todo)
    if not todo.isEmpty():
        copy = _copy_path(bronze_root)
        hours = read_bronze(spark, bronze_root).join(todo.select("dt", "hh"), ["dt", "hh"], "left_semi")
        hours.select(*BRONZE.fieldNames()).write.mode("append").parquet(copy)
        whole = spark.read.schema(BRONZE).parquet(copy)
        if unfinished is not None:
            whole = whole.dropDuplicates(["dt", "hh", "path"])
        # All rows of one part of an hour meet in one task, which writes them as one file.
        parts = (whole.join(todo, ["dt", "hh"]).withColumn("part", F.pmod(F.xxhash64("path"), "files"))
                 .repartition("dt", "hh", "part").select(*BRONZE.fieldNames()))
        (parts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("dt", "hh").parquet(bronze_root))
        spark.createDataFrame([], BRONZE).write.mode("overwrite").parquet(copy)
    after = files_per_hour(spark, bronze_root).select("dt", "hh", "snapshots", F.col("arquivos").alias("arquivos_depois"))
    return (after.join(before.select("dt", "hh", F.col("arquivos").alias("arquivos_antes")), ["dt", "hh"], "left")
            .select("dt", "hh", "snapshots", F.coalesce("arquivos_antes", F.lit(0)).alias("arquivos_antes"), "arquivos_depois"))


def catalog(snapshots: DataFrame) -> DataFrame:
    """Landed files laid out as ``collector/dt=X/hh=Y/posicao_Z.json``.

    One row per such path, with the partition texts unvalidated and the
    modification time; zero-byte files are excluded.
    """
    files = snapshots.filter(F.col("path").rlike(CATALOG_PATTERN) & (F.length("payload") > 0))
    files = files.select("path", "modified_at").distinct()
    return files.select(
        first_segment("path").alias("collector"),
        "path",
        F.regexp_extract("path", CATALOG_PATTERN, 2).alias("dt"),
        F.regexp_extract("path", CATALOG_PATTERN, 3).alias("hh"),
        "modified_at",
    )
