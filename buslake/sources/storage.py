"""Parquet tables: whole-table and hourly-partition writes, fixed-schema reads, input guards."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class MissingInputError(FileNotFoundError):
    """A job's required input folder or file does not exist."""


def is_missing_path(exc: AnalysisException) -> bool:
    """True when Spark refused a read because the path does not exist."""
    return "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc)


def require_input(spark: SparkSession, path: str, what: str) -> None:
    """Fail with a clear message when the file or folder ``path`` does not exist.

    Meant for single files such as one GTFS table; folders read as tables
    fail the same way when they are read.
    """
    try:
        spark.read.format("binaryFile").load(path).limit(0).collect()
    except AnalysisException as exc:
        if is_missing_path(exc):
            raise MissingInputError(f"{what} not found at {path}") from exc
        raise


def read_table(spark: SparkSession, path: str, what: str = "table",
               schema: StructType | None = None) -> DataFrame:
    """Read a stored Parquet table, failing clearly when it is missing."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if is_missing_path(exc):
            raise MissingInputError(f"{what} not found at {path}") from exc
        raise


def table_exists(spark: SparkSession, path: str) -> bool:
    """False when ``path`` is missing or an empty folder; any other trouble in reading it is raised."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as exc:
        if is_missing_path(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise


def overwrite_table(df: DataFrame, path: str, order_by: list | None = None) -> None:
    """Replace a whole table. With ``order_by`` the files hold rows in that order."""
    if order_by:
        df = df.orderBy(*order_by)
    df.write.mode("overwrite").parquet(path)


def overwrite_hours(df: DataFrame, path: str, order_within: list | None = None, whole: bool = False) -> None:
    """Write rows partitioned by ``dt``/``hh``, replacing only the hours that get rows, or the ``whole`` table.

    A rebalance on the hour lets adaptive execution size the files: small
    hours are packed into one task each, and an hour larger than the
    advisory partition size (a busy or skewed hour) is split over several
    writers, so file sizes follow the data instead of a fixed count.
    """
    out = df.hint("rebalance", "dt", "hh")
    if order_within:
        out = out.sortWithinPartitions("dt", "hh", *order_within)
    (out.write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if whole else "dynamic")
        .partitionBy("dt", "hh")
        .parquet(path))


def read_hours(spark: SparkSession, path: str, schema: StructType, what: str) -> DataFrame:
    """Read an hourly-partitioned table with ``dt``/``hh`` kept as the stored text."""
    return _with_empty_texts(read_table(spark, path, what, schema=schema)).select(*schema.fieldNames())


def read_touched_hours(spark: SparkSession, path: str, schema: StructType, what: str, touched: DataFrame) -> DataFrame:
    """The stored rows of the (dt, hh) in ``touched``, through partition pruning.

    Hours with an empty text as dt or hh are stored as NULL partitions, which
    a join on the keys would miss; they are read and matched apart.
    """
    stored = read_table(spark, path, what, schema=schema).select(*schema.fieldNames())
    hours = F.broadcast(touched.select("dt", "hh"))
    unnamed = F.col("dt").isNull() | F.col("hh").isNull()
    return (stored.filter(~unnamed).join(hours, ["dt", "hh"], "left_semi")
            .unionByName(_with_empty_texts(stored.filter(unnamed)).join(hours, ["dt", "hh"], "left_semi")))


def _with_empty_texts(df: DataFrame) -> DataFrame:
    """Spark stores an empty partition text as NULL; no stored row has a NULL dt or hh of its own."""
    return df.withColumns({c: F.coalesce(c, F.lit("")) for c in ("dt", "hh")})
