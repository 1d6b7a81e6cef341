"""Reports joining observed telemetry with planned service, and cleaning-step counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buslake.functions.clock import departure_hour
from buslake.functions.geo import coerce_coordinate
from buslake.operators import running
from buslake.operators import service as sv
from buslake.operators import snapshots as snap
from buslake.operators import telemetry as tel
from buslake.operators import timetable as tt
from buslake.operators.stops import load_stops
from buslake.plans import tables
from buslake.schemas import POSITION_COLUMNS
from buslake.sources.snapshots import distinct_files, json_files


def _plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips, stop_times, calendar, routes = (tables.gtfs(spark, tables_dir, n)
                                           for n in ("trips", "stop_times", "calendar", "routes"))
    return tt.planned_service(trips, stop_times, calendar, tt.load_routes(routes))


def _active_fleet(spark: SparkSession, tables_dir: str) -> DataFrame:
    positions = tables.positions(spark, tables_dir).select(*POSITION_COLUMNS)
    return tel.kpi_active_fleet(tel.summary_from_positions(positions))


def observed_vs_planned_fleet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sv.observed_vs_planned(_plan(spark, tables_dir), _active_fleet(spark, tables_dir))


def unserved_planned_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sv.unserved_hours(_plan(spark, tables_dir), _active_fleet(spark, tables_dir))


def excess_waiting_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much longer riders wait than the timetable promises."""
    trips, stop_times, calendar, stops = (tables.gtfs(spark, tables_dir, n) for n in ("trips", "stop_times", "calendar", "stops"))
    snapped = sv.passing_fixes(tables.vehicle_fixes(spark, tables_dir), load_stops(stops))
    planned = tt.trips_with_hour(trips, stop_times, tt.service_day_types(calendar))
    return sv.excess_waiting(sv.single_headways(sv.stop_visits(snapped)), planned)


def trip_completion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that buses ran against the timetable, to find cancelled service."""
    run = running.trips_run(tables.source(spark, tables_dir, "vehicle_fixes"))
    return running.trip_completion(run, *[tables.gtfs(spark, tables_dir, n) for n in ("trips", "stop_times", "calendar")])


def segment_running_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long buses take from stop to stop by hour, to find slow stretches."""
    stops = load_stops(tables.gtfs(spark, tables_dir, "stops"))
    return running.segment_times(sv.passing_fixes(tables.vehicle_fixes(spark, tables_dir), stops), stops)


def row_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, kept and dropped at each cleaning step, one row per metric.

    Each count is a distributed aggregate; the metrics are stacked with a
    union of one-row results, never collected to the driver.
    """
    landed = tables.snapshots(spark, tables_dir)
    files = distinct_files(json_files(landed).select("path", "payload"))
    flat = snap.flatten_documents(files)
    per_file = flat.groupBy("path").agg(F.count(F.lit(1)).alias("n"),
                                        F.count_if(F.col("dt").isNotNull() & F.col("hh").isNotNull())
                                        .alias("k"))
    stops = tables.gtfs(spark, tables_dir, "stops")
    kept = coerce_coordinate("stop_lat").isNotNull() & coerce_coordinate("stop_lon").isNotNull()
    trips = tables.gtfs(spark, tables_dir, "trips")
    deps = tt.trip_departures(trips, tables.gtfs(spark, tables_dir, "stop_times"))
    has_hour = departure_hour("departure_time").isNotNull()

    def metrics(df: DataFrame, pairs: list[tuple[str, F.Column]]) -> DataFrame:
        agg = df.agg(*[c.cast("bigint").alias(n) for n, c in pairs])
        stack = ", ".join(f"'{n}', `{n}`" for n, _ in pairs)
        return agg.selectExpr(f"stack({len(pairs)}, {stack}) as (metric, valor)")

    parts = [
        metrics(files, [("snapshot_files", F.count(F.lit(1)))]),
        metrics(per_file, [("snapshot_files_valid", F.count(F.lit(1))),
                           ("positions_flat", F.coalesce(F.sum("n"), F.lit(0))),
                           ("positions_partitioned", F.coalesce(F.sum("k"), F.lit(0)))]),
        metrics(stops, [("stops_read", F.count(F.lit(1))), ("stops_kept", F.count_if(kept)),
                        ("stops_dropped", F.count_if(~kept))]),
        metrics(deps, [("trips_read", F.count(F.lit(1))), ("trips_with_hour", F.count_if(has_hour)),
                       ("trips_dropped", F.count_if(~F.coalesce(has_hour, F.lit(False))))]),
    ]
    return reduce(DataFrame.unionByName, parts)
