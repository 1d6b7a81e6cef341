"""Ordered per-key operations that stay balanced when one key is very large.

A plain window partitioned by vehicle sends all of a vehicle's fixes to one
task. Here rows are windowed per (key, day) and the boundary between a day
and the previous non-empty day is stitched from one summary row per day, so
no task holds more than one key-day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def with_previous(df: DataFrame, keys: list[str], bucket: str, order: list[str],
                  carry: list[str]) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: its value on the previous row of the key.

    Rows are ordered by ``order`` within a key; ``bucket`` must grow with that
    order (for example the day of a timestamp). ``order`` must be unique
    within a key for a deterministic result.
    """
    w = Window.partitionBy(*keys, bucket).orderBy(*order)
    fields = list(dict.fromkeys(order + carry))
    rowwise = df.select("*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in carry],
                        (F.row_number().over(w) == 1).alias("__first"))
    last = (df.groupBy(*keys, bucket)
            .agg(F.max(F.struct(*[F.col(c) for c in fields])).alias("__last")))
    wb = Window.partitionBy(*keys).orderBy(bucket)
    edge = last.select(*keys, bucket, F.lag("__last").over(wb).alias("__before"))
    joined = rowwise.join(*_matching(edge, [*keys, bucket]), "left")
    fixed = [F.when(F.col("__first"), F.col("__before").getField(c)).otherwise(F.col(f"prev_{c}"))
             .alias(f"prev_{c}") for c in carry]
    return joined.select(*df.columns, *fixed)


def running_count(df: DataFrame, keys: list[str], bucket: str, order: list[str],
                  flag: Column, name: str) -> DataFrame:
    """Add ``name`` = number of rows with ``flag`` true up to and including this row, per key.

    The count is a running sum within (key, bucket) plus the totals of the
    key's earlier buckets, taken from one summary row per bucket.
    """
    marked = df.withColumn("__f", flag.cast("bigint"))
    w = (Window.partitionBy(*keys, bucket).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = marked.withColumn("__run", F.sum("__f").over(w))
    totals = marked.groupBy(*keys, bucket).agg(F.sum("__f").alias("__t"))
    wb = (Window.partitionBy(*keys).orderBy(bucket)
          .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*keys, bucket, F.coalesce(F.sum("__t").over(wb), F.lit(0)).alias("__o"))
    return (local.join(*_matching(offsets, [*keys, bucket]), "left")
            .withColumn(name, F.col("__run") + F.col("__o"))
            .select(*df.columns, name))


def _matching(other: DataFrame, keys: list[str]) -> tuple[DataFrame, Column]:
    """``other`` with its keys renamed, and the condition that they are equal, NULL to NULL."""
    renamed = other.withColumnsRenamed({k: f"__key_{k}" for k in keys})
    return renamed, reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"__key_{k}")) for k in keys])
