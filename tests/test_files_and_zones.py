"""GTFS CSV round trips, a live resolver with failures, and results independent of the session zone."""

import json
import os
from collections import Counter

from buslake.plans import stops as stop_plans
from buslake.plans import tables, telemetry, timetable


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode("utf-8"))


def test_gtfs_feed_round_trip(spark, tmp_path):
    feed = tmp_path / "gtfs"
    # Made-up feed for the test: BOM, quoted commas and quotes, reordered and extra columns.
    _write(feed / "routes.txt", '﻿route_long_name,route_id,route_type,route_color\n'
                                '"Terminal A, via ""Centro""",R1,3,FFFFFF\nOnly name,R2,x,000000\n')
    _write(feed / "stops.txt", 'stop_id,stop_name,stop_lat,stop_lon\n'
                               's1,"Rua A, 10",-23.5,-46.6\ns2,Bad,"-23,5",-46.6\ns3,Far,999,-46.6\ns4,Blank,,-46.6\n')
    _write(feed / "trips.txt", 'route_id,service_id,trip_id,direction_id\nR1,WK,t1,0\nR1,WK,t2,1\nR9,WK,t3,0\n')
    _write(feed / "stop_times.txt", 'trip_id,stop_sequence,departure_time,stop_id\n'
                                    't1,1,07:10:00,s1\nt2,1,25:00:00,s1\nt3,2,08:00:00,s3\n')
    routes = timetable.load_routes_table(spark, str(feed), str(tmp_path / "routes"))
    assert routes.columns == ["route_id", "route_long_name", "route_type"]
    got = {r.route_id: (r.route_long_name, r.route_type) for r in routes.collect()}
    assert got == {"R1": ('Terminal A, via "Centro"', 3), "R2": ("Only name", None)}
    stops = timetable.load_stops_table(spark, str(feed), str(tmp_path / "stops"))
    assert stops.columns == ["stop_id", "stop_name", "stop_lat", "stop_lon"]
    assert {r.stop_id for r in stops.collect()} == {"s1", "s3"}
    plan = timetable.build_planned_service(spark, str(feed), str(tmp_path / "routes"), str(tmp_path / "plan"))
    rows = {(r.route_id, r.direction_id, r.tipo_dia, r.hh, r.route_long_name, r.qtd_viagens_planejadas)
            for r in plan.collect()}
    # No calendar file: every service is Outro.
    assert rows == {("R1", 0, "Outro", 7, 'Terminal A, via "Centro"', 1), ("R1", 1, "Outro", 1, 'Terminal A, via "Centro"', 1),
                    ("R9", 0, "Outro", 8, None, 1)}


def test_live_resolver_failures_keep_stops(spark, tmp_path):
    stops = spark.createDataFrame([("a", -23.5, -46.6), ("b", -23.5, -46.6), ("c", -23.6, -46.7),
                                   ("d", -23.7, -46.8)], "stop_id string, stop_lat double, stop_lon double")
    stops_path = str(tmp_path / "stops")
    stops.write.parquet(stops_path)

    def resolver(lat, lon):
        # Made-up geocoder for the test: one coordinate fails, one answers without an address.
        if lat == -23.6:
            raise TimeoutError("lookup timed out")
        if lat == -23.7:
            return json.dumps({"error": "no match"})
        return json.dumps({"address": {"road": "", "pedestrian": "Calçadão", "city": "São Paulo"}})

    out = stop_plans.stops_with_address(spark, stops_path, resolver, str(tmp_path / "addr"),
                                        str(tmp_path / "out"))
    got = {r.stop_id: (r.endereco_logradouro, r.endereco_cidade) for r in out.collect()}
    assert got == {"a": ("Calçadão", "São Paulo"), "b": ("Calçadão", "São Paulo"), "c": (None, None),
                   "d": (None, None)}
    assert spark.read.parquet(str(tmp_path / "addr")).count() == 3


def test_reports_do_not_depend_on_session_zone(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    reports = [telemetry.enrich_positions, telemetry.line_hour_summary, telemetry.snapshot_lag_audit,
               telemetry.snapshot_landing]
    before = [Counter(map(tuple, f(spark, sf).collect())) for f in reports]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        after = [Counter(map(tuple, f(spark, sf).collect())) for f in reports]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
    assert tables.snapshots(spark, sf).count() > 0
