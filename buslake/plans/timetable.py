"""Timetable jobs (GTFS feed folder in, Parquet tables out) and timetable reports."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buslake.functions.clock import departure_hour
from buslake.operators import journeys, network, stops as st, timetable as tt
from buslake.operators.telemetry import nulls_last
from buslake.plans import tables
from buslake.schemas import PLAN_KEYS
from buslake.session import scratch_path
from buslake.sources.gtfs import read_feed_table
from buslake.sources.storage import overwrite_table, read_table, table_exists

log = logging.getLogger(__name__)

# Origin of hop distances: the central terminal.
HUB_STOP = "1000"
# The weekday morning of the travel-time report: 07:00 on a Wednesday.
TRAVEL_DATE, TRAVEL_START_S = dt.date(2026, 3, 4), 7 * 3600
# The service week of the fleet requirement.
WEEK = dt.date(2026, 3, 2), dt.date(2026, 3, 8)


# ---- jobs ---------------------------------------------------------------------------------

def load_routes_table(spark: SparkSession, routes: DataFrame | str, routes_out: str) -> DataFrame:
    """Read routes by header name, keep the standard columns and replace the routes table."""
    raw = read_feed_table(spark, routes, "routes") if isinstance(routes, str) else routes
    overwrite_table(tt.load_routes(raw), routes_out)
    return spark.read.parquet(routes_out)


def load_stops_table(spark: SparkSession, stops: DataFrame | str, stops_out: str) -> DataFrame:
    """Read stops by header name, clean coordinates, drop stops lacking one, replace the table."""
    raw = read_feed_table(spark, stops, "stops") if isinstance(stops, str) else stops
    counts = st.stop_load_counts(raw).first() if {"stop_lat", "stop_lon"} <= set(raw.columns) else None
    if counts is not None:
        log.info("stops read %d, kept %d, dropped %d", counts["stops_read"], counts["stops_kept"],
                 counts["stops_dropped"])
    overwrite_table(st.load_stops(raw), stops_out)
    return spark.read.parquet(stops_out)


def build_planned_service(spark: SparkSession, feed: str | dict[str, DataFrame | None],
                          routes_table: str | None, plan_out: str) -> DataFrame:
    """Count planned trips per route, direction, day type and hour; replace the plan table.

    ``feed`` is a GTFS folder (trips and stop times required, calendar
    optional) or a dict of those DataFrames. The stored routes table is used
    when present; without a calendar every service is ``Outro``.
    """
    if isinstance(feed, str):
        trips = read_feed_table(spark, feed, "trips")
        stop_times = read_feed_table(spark, feed, "stop_times")
        calendar = read_feed_table(spark, feed, "calendar", required=False)
    else:
        trips, stop_times, calendar = feed["trips"], feed["stop_times"], feed.get("calendar")
    routes = None
    if routes_table and table_exists(spark, routes_table):
        routes = read_table(spark, routes_table, "routes table")
    plan = tt.planned_service(trips, stop_times, calendar, routes)
    overwrite_table(plan, plan_out, order_by=nulls_last(PLAN_KEYS))
    return spark.read.parquet(plan_out)


# ---- reports over the timetable tables ---------------------------------------------------------

def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return tables.gtfs(spark, tables_dir, name)


def _types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tt.service_day_types(_t(spark, tables_dir, "calendar"))


def _routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tt.load_routes(_t(spark, tables_dir, "routes"))


def gtfs_routes_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = f"{scratch_path(spark, 'gtfs')}/rotas_gtfs"
    return load_routes_table(spark, _t(spark, tables_dir, "routes"), out)


def gtfs_stops_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = f"{scratch_path(spark, 'gtfs')}/paradas_gtfs"
    return load_stops_table(spark, _t(spark, tables_dir, "stops"), out)


def planned_service_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "gtfs")
    load_routes_table(spark, _t(spark, tables_dir, "routes"), f"{root}/rotas_gtfs")
    feed = {n: _t(spark, tables_dir, n) for n in ("trips", "stop_times", "calendar")}
    return build_planned_service(spark, feed, f"{root}/rotas_gtfs", f"{root}/planejamento_linha_hora")


def planned_service_without_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tt.planned_service(_t(spark, tables_dir, "trips"), _t(spark, tables_dir, "stop_times"),
                              None, _routes(spark, tables_dir))


def planned_service_without_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tt.planned_service(_t(spark, tables_dir, "trips"), _t(spark, tables_dir, "stop_times"),
                              _t(spark, tables_dir, "calendar"), None)


def planned_service_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tt.planned_service(_t(spark, tables_dir, "trips"), _t(spark, tables_dir, "stop_times"),
                              _t(spark, tables_dir, "calendar"), _routes(spark, tables_dir))


def planned_headway(spark: SparkSession, tables_dir: str) -> DataFrame:
    plan = planned_service_report(spark, tables_dir)
    return plan.select("route_id", "direction_id", "tipo_dia", "hh", "route_short_name",
                       "route_long_name", "route_type", "qtd_viagens_planejadas",
                       tt.planned_headway("qtd_viagens_planejadas").alias("headway_medio_min"))


def trips_with_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tt.trips_with_hour(_t(spark, tables_dir, "trips"), _t(spark, tables_dir, "stop_times"),
                              _types(spark, tables_dir))


def trip_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tt.trip_routes(trips_with_hour(spark, tables_dir), _routes(spark, tables_dir))


def trip_day_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = _t(spark, tables_dir, "trips").select("trip_id", "service_id")
    return tt.trip_day_types(trips, _types(spark, tables_dir)).select("trip_id", "service_id", "tipo_dia")


def trip_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tt.trip_departures(_t(spark, tables_dir, "trips"), _t(spark, tables_dir, "stop_times"))


def first_departure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tt.first_departure(_t(spark, tables_dir, "stop_times"))


def departure_hour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    texts = (_t(spark, tables_dir, "stop_times").select("departure_time")
             .filter(F.col("departure_time").isNotNull()).distinct())
    return texts.select("departure_time", departure_hour("departure_time").alias("hh"))


def calendar_day_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _types(spark, tables_dir)


def default_service_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tt.default_service_types(_t(spark, tables_dir, "trips"))


def calendar_service_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tt.calendar_service_dates(_t(spark, tables_dir, "calendar"))


def stop_time_order_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tt.stop_time_order_violations(_t(spark, tables_dir, "stop_times"))


def timetable_span_per_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tt.timetable_span(_t(spark, tables_dir, "trips"), _t(spark, tables_dir, "stop_times"),
                             _types(spark, tables_dir))


def trip_planned_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tt.trip_planned_duration(_t(spark, tables_dir, "stop_times"))


def route_stop_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tt.route_stop_patterns(_t(spark, tables_dir, "trips"), _t(spark, tables_dir, "stop_times"))


def stop_hourly_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tt.stop_hourly_departures(_t(spark, tables_dir, "stop_times"), _t(spark, tables_dir, "trips"),
                                     _types(spark, tables_dir))


def gtfs_feed_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tt.feed_validation(*[_t(spark, tables_dir, n)
                                for n in ("trips", "stop_times", "calendar", "routes", "stops")])


def stop_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes, edges = network.stop_graph(_t(spark, tables_dir, "stop_times"))
    comp = network.component_sizes(network.connected_components(nodes, edges))
    return comp.select(F.col("node").alias("stop_id"), F.col("component").alias("componente"), "tamanho")


def hub_hop_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes, edges = network.stop_graph(_t(spark, tables_dir, "stop_times"))
    hops = network.hop_distances(nodes, edges, HUB_STOP)
    return hops.select(F.col("node").alias("stop_id"), F.col("hops").alias("saltos"))


def hub_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest arrival at every stop for a rider who leaves the central terminal on a weekday morning."""
    running = journeys.trips_running(_t(spark, tables_dir, "trips"), _t(spark, tables_dir, "calendar"), TRAVEL_DATE)
    rides = journeys.timed_rides(_t(spark, tables_dir, "stop_times"), running)
    arrivals = journeys.earliest_arrivals(rides, HUB_STOP, TRAVEL_START_S)
    return arrivals.select("stop_id", "chegada_s", ((F.col("chegada_s") - TRAVEL_START_S) / 60.0).alias("minutos"))


def planned_fleet_requirement(spark: SparkSession, tables_dir: str, first: dt.date = WEEK[0], last: dt.date = WEEK[1]) -> DataFrame:
    """Vehicles that the timetable needs at once, per route and hour."""
    return tt.fleet_requirement(*[_t(spark, tables_dir, n) for n in ("trips", "stop_times", "calendar")], first, last)
