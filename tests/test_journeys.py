"""Earliest arrivals against a plain connection scan."""

import datetime as dt
import os
import re
from collections import defaultdict

from buslake.operators import journeys
from buslake.operators.timetable import calendar_service_dates
from buslake.plans import tables

CLOCK = re.compile(r"(\d{1,2}):(\d\d):(\d\d)")


def connection_scan(calls, origin, start):
    """``calls``: (trip, sequence, seconds, stop). Connections by departure, repeated until nothing improves."""
    trips = defaultdict(list)
    for trip, q, s, stop in calls:
        trips[trip].append((q, s, stop))
    connections = sorted((a[1], b[1], a[2], b[2]) for t in trips.values() for a, b in zip(sorted(t), sorted(t)[1:]) if b[1] >= a[1])
    best, changed = {origin: start}, True
    while changed:
        changed = False
        for leave, arrive, a, b in connections:
            if a in best and best[a] <= leave and arrive < best.get(b, 10 ** 9):
                best[b], changed = arrive, True
    return best


def search(spark, calls, origin, start):
    texts = [(t, None if q is None else str(q), s if isinstance(s, str) else f"{s // 3600:02}:{s // 60 % 60:02}:{s % 60:02}", stop)
             for t, q, s, stop in calls]
    times = spark.createDataFrame(texts, "trip_id string, stop_sequence string, departure_time string, stop_id string")
    rides = journeys.timed_rides(times, times.select("trip_id").distinct())
    return {r.stop_id: r.chegada_s for r in journeys.earliest_arrivals(rides, origin, start).collect()}


def test_changes_backward_clocks_and_unreachable_stops(spark):
    h = 3600
    calls = [("t1", 1, 7 * h, "A"), ("t1", 2, 7 * h + 600, "B"), ("t1", 10, 8 * h, "C"),
             ("t2", 1, 7 * h + 600, "B"), ("t2", 2, 7 * h + 900, "D"),           # changing takes no time
             ("t3", 1, 7 * h + 800, "D"), ("t3", 2, 7 * h + 850, "C"),           # gone before the rider is there
             ("t4", 1, 9 * h, "C"), ("t4", 2, 8 * h, "E"), ("t4", 3, 10 * h, "F"),  # nobody rides back in time
             ("t5", 1, 6 * h, "A"), ("t5", 2, 7 * h, "G"),                       # left before the start
             ("t6", 1, 25 * h, "D"), ("t6", 2, 26 * h, "A"), ("t6", 3, 27 * h, "H"),
             ("t6", None, 28 * h, "X"), ("t6", 4, "junk", "X")]
    got = search(spark, calls, "A", 7 * h)
    assert got == {"A": 7 * h, "B": 7 * h + 600, "C": 8 * h, "D": 7 * h + 900, "H": 27 * h}


def test_equals_a_connection_scan_on_the_timetable(spark, sf001):
    date = dt.date(2026, 3, 7)  # a Saturday
    trips, calendar, times = (tables.gtfs(spark, sf001, n) for n in ("trips", "calendar", "stop_times"))
    rides = journeys.timed_rides(times, journeys.trips_running(trips, calendar, date))
    got = {r.stop_id: r.chegada_s for r in journeys.earliest_arrivals(rides, "1000", 6 * 3600).collect()}
    services = {r.service_id for r in calendar_service_dates(calendar).filter(f"data = '{date}'").collect()}
    running = {r.trip_id for r in trips.collect() if r.service_id in services}
    calls = []
    for r in times.collect():
        clock = CLOCK.fullmatch(r.departure_time or "")
        if r.trip_id in running and clock and (r.stop_sequence or "").strip().isdigit():
            h, m, s = map(int, clock.groups())
            calls.append((r.trip_id, int(r.stop_sequence), h * 3600 + m * 60 + s, r.stop_id))
    assert got == connection_scan(calls, "1000", 6 * 3600)
    assert len(got) > 20


def test_origin_without_buses_is_reached_alone(spark):
    assert search(spark, [("t1", 1, 100, "A"), ("t1", 2, 200, "B")], "Z", 0) == {"Z": 0}
