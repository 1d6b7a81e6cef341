"""Journeys through a timetable: the earliest arrival at every stop, with any number of changes.

The search relaxes whole trips instead of single connections: one round finds,
for each trip, the first call where a rider can get on, and everything behind
it. A round therefore covers one more bus ride, and the number of rounds is
the number of rides of the longest useful journey, not the number of stops.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from buslake.functions.clock import clock_seconds, sequence_number
from buslake.operators.timetable import calendar_service_dates
from buslake.session import cut_lineage


def trips_running(trips: DataFrame, calendar: DataFrame, date: dt.date) -> DataFrame:
    """The trip_ids with a service that runs on ``date``; exception files are not read."""
    running = calendar_service_dates(calendar).filter(F.col("data") == F.lit(date)).select("service_id").distinct()
    return trips.join(running, "service_id", "left_semi").select("trip_id").distinct()


def timed_rides(stop_times: DataFrame, trip_ids: DataFrame) -> DataFrame:
    """(ride, place, stop_id, s): the timed calls of each trip, numbered in order.

    Calls are ordered by sequence, then time, then stop. Where the clock runs
    backwards between two calls nobody can travel from one to the other, so a
    new ride starts there. Each ride's times therefore never decrease.
    """
    timed = (stop_times.select("trip_id", "stop_id", sequence_number("stop_sequence").alias("q"),
                               clock_seconds("departure_time").alias("s"))
             .filter("q is not null and s is not null and stop_id is not null")
             .join(trip_ids, "trip_id", "left_semi"))
    order = Window.partitionBy("trip_id").orderBy("q", "s", "stop_id")
    numbered = timed.select("*", F.row_number().over(order).alias("place"), F.lag("s").over(order).alias("before"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    part = F.count_if(F.col("s") < F.col("before")).over(so_far)
    return numbered.select(F.struct("trip_id", part.alias("part")).alias("ride"), "place", "stop_id", "s")


def earliest_arrivals(rides: DataFrame, origin: str, start_s: int) -> DataFrame:
    """(stop_id, chegada_s): the earliest arrival at each stop for a rider at ``origin`` from ``start_s``.

    Changing buses takes no time. Each round looks only at stops whose arrival
    improved in the round before, and at the part of a ride that was out of
    reach until then. It ends when no arrival improves.
    """
    rides = cut_lineage(rides.filter(F.col("s") >= start_s))
    best = rides.sparkSession.createDataFrame([(origin, start_s)], "stop_id string, chegada_s long")
    improved, boarded = best, None
    while True:
        # The first call of each ride where a rider who has just got there can board.
        boards = (rides.join(improved, "stop_id").filter("s >= chegada_s")
                  .groupBy("ride").agg(F.min("place").alias("from_place")))
        if boarded is None:
            boards = cut_lineage(boards.withColumn("until", F.lit(None).cast("int")))
            boarded = boards.drop("until")
        else:
            known = boarded.withColumnRenamed("from_place", "until")
            boards = cut_lineage(boards.join(known, "ride", "left").filter("until is null or from_place < until"))
            boarded = cut_lineage(boarded.unionByName(boards.drop("until"))
                                  .groupBy("ride").agg(F.min("from_place").alias("from_place")))
        reached = (rides.join(boards, "ride").filter("place > from_place and (until is null or place <= until)")
                   .groupBy("stop_id").agg(F.min("s").alias("s")))
        improved = cut_lineage(reached.join(best, "stop_id", "left").filter("chegada_s is null or s < chegada_s")
                               .select("stop_id", F.col("s").alias("chegada_s")))
        if improved.isEmpty():
            return best
        best = cut_lineage(best.unionByName(improved).groupBy("stop_id").agg(F.min("chegada_s").alias("chegada_s")))
