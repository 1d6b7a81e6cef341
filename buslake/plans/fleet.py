"""Fleet, vehicle and spatial reports over stored positions or landed files (and loaded stops)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buslake.operators import fleet, snapshots as snap, spatial, telemetry as tel
from buslake.operators.service import fleet_forecast, observed_headways, passing_fixes
from buslake.operators.stops import load_stops
from buslake.plans import tables


def _positions(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    return tables.positions(spark, tables_dir, keep)


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tel.enrich_positions(_positions(spark, tables_dir).select(*snap.POSITION_COLUMNS))


def _stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_stops(tables.gtfs(spark, tables_dir, "stops"))


def accessible_fleet_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.accessible_share(_positions(spark, tables_dir))


def duplicate_position_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.duplicate_positions(_positions(spark, tables_dir))


def headsign_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.headsign_variants(_positions(spark, tables_dir))


def busiest_lines_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.busiest_lines(_positions(spark, tables_dir), k=10)


def position_density_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.density_grid(_enriched(spark, tables_dir))


def position_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.delay_percentiles(_positions(spark, tables_dir, keep=["collected_at"]))


def line_day_distinct_vehicles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.distinct_vehicles_approx(_positions(spark, tables_dir))


def network_fleet_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles in service for the whole network and per line, by day and hour."""
    return fleet.network_rollup(_positions(spark, tables_dir))


def event_hour_active_fleet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.event_hour_fleet(_enriched(spark, tables_dir))


def stale_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.stale_positions(_positions(spark, tables_dir, keep=["collected_at"]))


def vehicle_daily_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.daily_utilization(_enriched(spark, tables_dir))


def vehicle_line_switches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.line_switches(_positions(spark, tables_dir))


def vehicle_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.latest_state(_positions(spark, tables_dir, keep=["path"]))


def vehicle_speed_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.speed_segments(_positions(spark, tables_dir))


def vehicle_runs_sessionized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.service_runs(_positions(spark, tables_dir))


def nearest_stop_snapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    fx = fleet.fixes(_positions(spark, tables_dir))
    return spatial.nearest_stop(fx, _stops(spark, tables_dir), radius_m=150.0)


def bus_bunching_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    fx = fleet.fixes(_positions(spark, tables_dir, keep=["path"]))
    return spatial.bunching(fx, radius_m=200.0)


def observed_headways_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headways of buses passing stops, from fixes snapped within 50 m of a stop."""
    return observed_headways(passing_fixes(fleet.fixes(_positions(spark, tables_dir)), _stops(spark, tables_dir)))


def fleet_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = tel.summary_from_positions(_positions(spark, tables_dir).select(*snap.POSITION_COLUMNS))
    return fleet_forecast(tel.kpi_active_fleet(summary))


def stop_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.stop_clusters(_stops(spark, tables_dir))

