"""Importing real CSV files: values come back unchanged, broken feeds fail clearly."""

import datetime as dt

import pytest

from buslake.plans.feed import import_feed, read_feed
from buslake.plans.timetable import build_planned_service
from buslake.sources.storage import MissingInputError

TRIPS = '﻿"trip_id",route_id,service_id,direction_id,trip_headsign\n007,R1,S,0,"Praça ""da"" Sé,\nterminal"\n7,R1,S,0,  Sé \n8,R1,,,\n'
TIMES = "stop_id,trip_id,departure_time,stop_sequence\nA,007,07:00:00,1\nB,007,07:10:00,2\nA,7,08:00:00,1\n"


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "trips.txt").write_text(TRIPS, encoding="utf-8")
    (tmp_path / "feed" / "stop_times.txt").write_text(TIMES, encoding="utf-8")
    return tmp_path


def profile(df):
    return {(r.arquivo, r.coluna): tuple(r)[2:] for r in df.collect()}


def test_values_survive_and_columns_are_profiled(spark, feed):
    got = profile(import_feed(spark, str(feed / "feed"), str(feed / "out")))
    headsign = 'Praça "da" Sé,\nterminal'
    assert got == {
        ("trips.txt", "trip_id"): (3, 3, 3, "007", "8"),
        ("trips.txt", "route_id"): (3, 3, 1, "R1", "R1"),
        ("trips.txt", "service_id"): (3, 2, 1, "S", "S"),
        ("trips.txt", "direction_id"): (3, 2, 1, "0", "0"),
        ("trips.txt", "trip_headsign"): (3, 2, 2, "  Sé ", headsign),
        ("stop_times.txt", "stop_id"): (3, 3, 2, "A", "B"),
        ("stop_times.txt", "trip_id"): (3, 3, 2, "007", "7"),
        ("stop_times.txt", "departure_time"): (3, 3, 3, "07:00:00", "08:00:00"),
        ("stop_times.txt", "stop_sequence"): (3, 3, 2, "1", "2"),
    }
    assert {r.trip_headsign for r in read_feed(spark, str(feed / "out"))["trips"].collect()} == {headsign, "  Sé ", None}


def test_a_calendar_of_an_earlier_feed_is_not_used(spark, feed):
    calendar = feed / "feed" / "calendar.txt"
    days = "monday,tuesday,wednesday,thursday,friday,saturday,sunday"
    calendar.write_text(f"service_id,{days},start_date,end_date\nS,1,1,1,1,1,0,0,20260101,20261231\n")
    import_feed(spark, str(feed / "feed"), str(feed / "out"))
    plan = lambda: {(r.tipo_dia, r.hh, r.qtd_viagens_planejadas) for r in build_planned_service(
        spark, read_feed(spark, str(feed / "out")), None, str(feed / "plan")).collect()}
    assert plan() == {("Dia útil", 7, 1), ("Dia útil", 8, 1)}
    (feed / "second").mkdir()
    for name, text in (("trips.txt", TRIPS), ("stop_times.txt", TIMES)):
        (feed / "second" / name).write_text(text, encoding="utf-8")
    import_feed(spark, str(feed / "second"), str(feed / "out"))
    assert read_feed(spark, str(feed / "out"))["calendar"] is None
    assert plan() == {("Outro", 7, 1), ("Outro", 8, 1)}


def test_missing_stop_times_fail_before_anything_is_stored(spark, tmp_path):
    (tmp_path / "trips.txt").write_text(TRIPS, encoding="utf-8")
    with pytest.raises(MissingInputError, match="stop_times.txt"):
        import_feed(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_files_with_a_header_only_keep_their_columns(spark, feed):
    (feed / "feed" / "stops.txt").write_text("stop_id,stop_name\n")
    got = profile(import_feed(spark, str(feed / "feed"), str(feed / "out")))
    assert got["stops.txt", "stop_name"] == (0, 0, 0, None, None)
