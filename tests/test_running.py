"""Trips run, running times and the fleet that a timetable needs, on small made-up inputs worked out by hand."""

import datetime as dt

import pytest

from buslake.operators import running, timetable as tt

FIXES = "prefixo long, cod_linha string, sentido long, ts_utc timestamp_ntz"


def feed(spark, trips, times):
    """Trips (trip, route, service, direction), first and last times by trip, and a calendar: W Monday to Friday, X every day."""
    calendar = [(s, *[day] * 5, *[end] * 2, "20260301", "20260331") for s, day, end in (("W", "1", "0"), ("X", "1", "1"))]
    names = "monday tuesday wednesday thursday friday saturday sunday start_date end_date".split()
    return (spark.createDataFrame(trips, "trip_id string, route_id string, service_id string, direction_id string"),
            spark.createDataFrame([(t, str(i), x) for t, ends in times.items() for i, x in enumerate(ends)],
                                  "trip_id string, stop_sequence string, departure_time string"),
            spark.createDataFrame(calendar, ["service_id", *names]))


def test_one_vehicle_can_run_trips_that_follow_each_other(spark):
    tables = feed(spark, [("a", "R", "W", "0"), ("a", "R", "W", "0"), ("a", "R", "X", "0"), ("b", "R", "W", "1"), ("c", "R", "W", None), ("d", "R", "W", "0"),
                          ("e", "R", "W", "0"), ("n", "N", "W", "0"), ("z", "Z", "none", "0")],
                  {"a": ["07:30:00", "08:00:00"], "b": ["08:00:00", "09:10:00"], "c": ["08:59:59", "09:00:00"], "d": ["10:00:00", "10:00:00"],
                   "e": ["12:00:00", "11:00:00"], "n": ["23:30:00", "24:30:00"], "z": ["07:00:00", "08:00:00"]})
    day = dt.date(2026, 3, 6)  # a Friday
    got = {tuple(r) for r in tt.fleet_requirement(*tables, day, day).collect()}
    assert got == {("R", day, 7, 1), ("R", day, 8, 2), ("R", day, 9, 1), ("N", day, 23, 1), ("N", dt.date(2026, 3, 7), 0, 1)}
    saturday = dt.date(2026, 3, 7)
    assert [tuple(r) for r in tt.fleet_requirement(*tables, saturday, saturday).collect()] == [("R", saturday, 7, 1)]


def test_a_long_break_starts_a_new_trip(spark):
    at = lambda h, m, s=0: dt.datetime(2026, 3, 4, h, m, s)
    rows = [at(10, 0), at(10, 15), at(10, 15), at(10, 30, 1), at(10, 40), at(23, 55), None]
    fixes = spark.createDataFrame([(1, "L", 1, t) for t in rows] + [(1, "L", 1, dt.datetime(2026, 3, 5, 0, 5)), (1, "L", None, at(9, 0))], FIXES)
    got = {(r.inicio_utc, r.fim_utc) for r in running.trips_run(fixes).collect()}
    assert got == {(at(10, 0), at(10, 15)), (at(23, 55), dt.datetime(2026, 3, 5, 0, 5))}


def test_trips_before_four_belong_to_the_day_before(spark):
    """Friday's 25:10 trip and one run at 01:20 on Saturday meet; Saturday itself had no trips run and is left out."""
    tables = feed(spark, [("a", "L", "W", "0"), ("a", "L", "W", "0"), ("b", "L", "X", "1"), ("s", "L", "X", None)],
                  {"a": ["25:10:00", "26:00:00"], "b": ["03:59:59", "05:00:00"], "s": ["12:00:00", "13:00:00"]})
    run = spark.createDataFrame([(7, "L", 1, dt.datetime(2026, 3, 7, 4, 20)), (8, "M", 2, dt.datetime(2026, 3, 6, 7, 0))],
                                "prefixo long, cod_linha string, sentido long, inicio_utc timestamp_ntz")
    friday = dt.date(2026, 3, 6)
    got = {tuple(r) for r in running.trip_completion(run, *tables).collect()}
    assert got == {("L", 1, friday, 1, 1, 1, 1.0), ("L", 2, friday, 3, 1, 0, 0.0), ("M", 2, friday, 4, 0, 1, None)}


def test_running_times_between_stops(spark):
    at = lambda h, m, s=0: dt.datetime(2026, 3, 7, h, m, s)  # Saturday in UTC
    calls = [("A", at(2, 59)), ("A", at(2, 59)), ("A", at(2, 59, 30)), ("B", at(3, 1, 30)), ("B", at(3, 2)), ("A", at(3, 17, 1)), ("B", at(3, 19, 1)), ("C", at(3, 19, 1))]
    snapped = spark.createDataFrame([(v, "L", None, t, s) for v in (1, 2) for s, t in calls], FIXES + ", stop_id string")
    stops = spark.createDataFrame([("A", 0.0, 0.0), ("B", 0.0, 0.01), ("C", 0.0, 0.02)], "stop_id string, stop_lat double, stop_lon double")
    metres = 6_371_000 * 3.141592653589793 / 18000
    got = {tuple(r)[2:6]: tuple(r)[6:] for r in running.segment_times(snapped, stops).collect()}
    row = (2, 120.0, pytest.approx(metres), pytest.approx(metres / 120 * 3.6))
    assert got == {("A", "B", "Dia útil", 23): row, ("A", "B", "Sábado", 0): row}
