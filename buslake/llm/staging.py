"""Intermediate tables in the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslake.session import scratch_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage, survives lost executors, and gives later joins the
    table's real size, so Spark itself decides whether it is small enough to
    broadcast.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rewritten(docs: DataFrame, changes: DataFrame, text: Column, how: str = "left", extra: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``text`` as its text, computed from the text and the columns of ``changes`` (with doc_id).

    The columns named in ``extra`` come first, taken from ``changes``; they
    replace columns of the same names. All other columns stay, whatever their
    names. With ``how`` "left", documents without changes stay as they are.
    """
    packed = docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_document"))
    marked = changes.withColumn("_changed", F.lit(True))
    new = F.when(F.col("_changed"), text).otherwise(F.col("text")).alias("text")
    kept = [new if c == "text" else F.col(f"_document.`{c}`") for c in docs.columns if c not in extra]
    return packed.join(marked, "doc_id", how).select(*extra, *kept)
