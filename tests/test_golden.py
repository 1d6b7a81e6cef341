"""Hand-computed cases for the telemetry summary, the period profile and planned service."""

import datetime as dt
import json

from pyspark.sql import functions as F

from buslake.functions.calendar import calendar_day_type, day_flags
from buslake.functions.clock import departure_hour
from buslake.operators import snapshots as snap
from buslake.operators import telemetry as tel
from buslake.operators import timetable as tt

LINE = {"c": "L1", "sl": 1, "lt0": "A", "lt1": "B"}


def _snapshot(hh, vehicles):
    doc = {"hr": f"{hh}:00", "l": [dict(LINE, vs=vehicles)]}
    return json.dumps(doc)


def test_telemetry_golden_case(spark):
    # Snapshots made up for the test: one line, two hours, a repeated fix and a vehicle-less row.
    rows = [
        ("c1/dt=2025-11-03/hh=00/posicao_1.json", _snapshot("00", [
            {"p": 1, "ta": "2025-11-03T03:00:59Z"},
            {"p": 2, "ta": "2025-11-03T02:59:30Z"},
            {"p": None, "ta": None}])),
        ("c1/dt=2025-11-03/hh=00/posicao_2.json", _snapshot("00", [
            {"p": 1, "ta": "2025-11-03T03:00:59Z"},
            {"p": 2, "ta": "2025-11-03T03:03:00Z"}])),
        ("c1/dt=2025-11-03/hh=01/posicao_3.json", _snapshot("01", [
            {"p": 1, "ta": "2025-11-03T04:10:00Z"}])),
    ]
    landed = spark.createDataFrame(rows, "path string, payload string")
    summary = tel.summary_from_positions(snap.positions(landed))
    e = tel.enrich_summary(summary).select("hh", "dia_semana", "tipo_dia", "qtd_veiculos_distintos",
                                           "qtd_registros", "registros_por_veiculo", "duracao_operacao_min")
    got = sorted(tuple(r) for r in e.collect())
    assert got == sorted([
        ("00", "Segunda", "Dia útil", 2, 3, 1.5, 3),
        ("00", "Domingo", "Domingo", 1, 1, 1.0, 0),
        ("00", "Desconhecido", "Desconhecido", 0, 1, None, None),
        ("01", "Segunda", "Dia útil", 1, 1, 1.0, 0),
    ])
    assert set(r.periodo_dia for r in summary.collect()) == {"Madrugada"}
    prof = {r.tipo_dia: (r.frota_media, r.intensidade_media, r.duracao_media_min)
            for r in tel.kpi_period_profile(summary).collect()}
    assert prof == {"Dia útil": (1.5, 1.25, 1.5), "Domingo": (1.0, 1.0, 0.0),
                    "Desconhecido": (0.0, None, None)}


def test_day_period_boundaries(spark):
    df = spark.createDataFrame([(h,) for h in ["04", "05", "11", "12", "17", "18", "23", "7", "x", None]], "hh string")
    from buslake.functions.timeparts import day_period
    got = [r[0] for r in df.select(day_period("hh")).collect()]
    assert got == ["Madrugada", "Manhã", "Manhã", "Tarde", "Tarde", "Noite", "Noite", "Manhã",
                   "Madrugada", "Madrugada"]


def test_minute_boundaries(spark):
    from buslake.functions.timeparts import operating_span_minutes
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 10, 0, 59), dt.datetime(2026, 1, 1, 10, 1, 0))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(operating_span_minutes("a", "b")).first()[0] == 1


def test_departure_hour_examples(spark):
    texts = [" 7:05", "+8:xx", "-1:00", "25:10:00", "7", ":30", "25h10", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(departure_hour("t")).collect()]
    assert got == [7, 8, 23, 1, None, None, None, None]


def test_calendar_day_types(spark):
    cal = spark.createDataFrame([
        ("WK", "1", "1", "1", "1", "1", "0", "0"), ("ALL", "1", "1", "1", "1", "1", "1", "1"),
        ("SAT", "0", "0", "0", "0", "0", "1", "0"), ("SUN", "0", "0", "0", "0", "0", "0", "1"),
        ("BLANK", "1", "1", "1", "1", "1", "0", None)],
        "service_id string, monday string, tuesday string, wednesday string, thursday string, "
        "friday string, saturday string, sunday string")
    got = dict(cal.select("service_id", calendar_day_type(day_flags(cal))).collect())
    assert got == {"WK": "Dia útil", "ALL": "Outro", "SAT": "Sábado", "SUN": "Domingo", "BLANK": "Outro"}
    no_sunday = cal.drop("sunday").filter("service_id = 'BLANK'")
    assert no_sunday.select(calendar_day_type(day_flags(no_sunday))).first()[0] == "Dia útil"


def test_planned_service_golden_case(spark):
    # A made-up timetable: numeric sequence order, a blank first time, an hour past 24, junk text.
    cal = spark.createDataFrame([
        ("WK", "1", "1", "1", "1", "1", "0", "0"), ("ALL", "1", "1", "1", "1", "1", "1", "1"),
        ("SAT", "0", "0", "0", "0", "0", "1", "0")],
        "service_id string, monday string, tuesday string, wednesday string, thursday string, "
        "friday string, saturday string, sunday string")
    routes = spark.createDataFrame([("R1", "1", "Route one", "3")],
                                   "route_id string, route_short_name string, route_long_name string, route_type string")
    trips = spark.createDataFrame([("t1", "R1", "WK", "0"), ("t2", "R1", "WK", "0"), ("t3", "R1", "ALL", "0"),
                                   ("t4", "R9", "XX", "1"), ("t5", "R1", "SAT", "0"), ("t6", "R1", "SAT", "0")],
                                  "trip_id string, route_id string, service_id string, direction_id string")
    st = spark.createDataFrame([("t1", "10", "07:00:00"), ("t1", "2", "06:10:00"), ("t2", "1", None),
                                ("t2", "2", "06:40:00"), ("t3", "1", "25:10:00"), ("t4", "1", "08:00:00"),
                                ("t6", "1", "abc"), ("t6", "2", "09:00:00")],
                               "trip_id string, stop_sequence string, departure_time string")
    plan = tt.planned_service(trips, st, cal, tt.load_routes(routes))
    got = sorted((r.route_id, r.direction_id, r.tipo_dia, r.hh, r.qtd_viagens_planejadas, r.headway_medio_min)
                 for r in plan.collect())
    assert got == [("R1", 0, "Dia útil", 6, 2, 30.0), ("R1", 0, "Outro", 1, 1, 60.0), ("R9", 1, None, 8, 1, 60.0)]
    no_cal = tt.planned_service(trips, st, None, None)
    assert {r.tipo_dia for r in no_cal.collect()} == {"Outro"}
    assert no_cal.filter(F.col("route_short_name").isNotNull()).count() == 0
