"""Reports on small made-up inputs, with rows worked out by hand."""

import datetime as dt

import pytest

from buslake.operators import fleet, service, snapshots as snap, stops as st
from buslake.plans import stops, telemetry
from buslake.schemas import POSITIONS


def positions(spark, rows):
    """Positions from (dt, hh, line, vehicle, time, lat, lon)."""
    return spark.createDataFrame([(d, hh, None, line, None, None, 1, p, None, ts, lat, lon) for d, hh, line, p, ts, lat, lon in rows], POSITIONS)


def test_rollup_counts_a_vehicle_once_and_keeps_unknown_lines_apart(spark):
    at = ("2026-03-04T10:00:00Z", -23.5, -46.6)
    got = {tuple(r) for r in fleet.network_rollup(positions(spark, [
        ("d", "7", "A", "1", *at), ("d", "07", "A", "1", *at), ("d", "07", "B", "1", *at), ("d", "07", None, "2", *at),
        ("d", "07", None, "2", *at), ("d", "07", "A", None, *at)])).collect()}
    assert got == {
        ("dia", "d", None, None, 2, 5, 2),
        ("dia_hora", "d", "7", None, 1, 1, 1), ("dia_hora", "d", "07", None, 2, 4, 2),
        ("dia_linha", "d", None, "A", 1, 2, 1), ("dia_linha", "d", None, "B", 1, 1, 1), ("dia_linha", "d", None, None, 1, 2, 0),
        ("dia_hora_linha", "d", "7", "A", 1, 1, 1), ("dia_hora_linha", "d", "07", "A", 1, 1, 1),
        ("dia_hora_linha", "d", "07", "B", 1, 1, 1), ("dia_hora_linha", "d", "07", None, 1, 2, 0)}


def test_gaps_between_polls(spark):
    t = lambda *a: dt.datetime(2026, 3, *a)
    files = [("c1/a.json", t(4, 23, 50, 3), "{}"), ("c1/b.json", t(4, 23, 52), " "), ("c1/c.json", t(5, 0, 5, 59), "{}"),
             ("c1/d.json", t(5, 0, 6), "{}"), ("c1/e.json", t(5, 0, 7), "{}"), ("c1/f.json", t(5, 0, 10), "{}"),
             ("c2/a.json", t(4, 1, 0), "{}"), ("c2/b.json", t(4, 1, 2), "{}"), ("c2/c.json.tmp", t(4, 2, 0), "{}")]
    got = sorted(map(tuple, snap.collection_gaps(spark.createDataFrame(files, "path string, collected_at timestamp_ntz, payload string")).collect()))
    assert got == [("c1", t(4, 23, 52), t(5, 0, 2), 6), ("c1", t(5, 0, 8), t(5, 0, 8), 1)]


def test_headways_run_on_over_midnight_utc(spark):
    """Buses at 20:50, 21:05 and 21:20 local time are two intervals of 15 minutes."""
    rows = [(1, dt.datetime(2026, 3, 4, 23, 50)), (1, dt.datetime(2026, 3, 4, 23, 51)), (2, dt.datetime(2026, 3, 5, 0, 5)),
            (3, dt.datetime(2026, 3, 5, 0, 20))]
    snapped = spark.createDataFrame([("L", None, "S", p, ts) for p, ts in rows],
                                    "cod_linha string, sentido long, stop_id string, prefixo long, ts_utc timestamp_ntz")
    got = service.observed_headways(snapped).first()
    assert (got.passagens, got.intervalos, got.headway_medio_min) == (3, 2, 15.0)


def test_excess_wait_grows_with_uneven_headways(spark):
    """Gaps of 5 and 25 minutes give a mean wait of 650/60 minutes; four planned trips promise 7.5."""
    at = dt.datetime(2026, 3, 7, 2, 30)  # Friday 23:30 local
    heads = spark.createDataFrame([("L", 1, "S", 1, at, 5.0), ("L", 1, "T", 2, at, 25.0), ("M", 2, "S", 1, at, 4.0), ("N", 1, "S", 1, at, 0.0)],
                                  "cod_linha string, sentido long, stop_id string, prefixo long, ts_utc timestamp_ntz, h double")
    trips = spark.createDataFrame([(f"t{i % 4}", "L", 0, "Dia útil", 23) for i in range(5)] + [("x", "L", 1, "Dia útil", 23), ("y", "L", 0, "Sábado", 23)],
                                  "trip_id string, route_id string, direction_id int, tipo_dia string, hh int")
    got = {r.cod_linha: tuple(r)[1:] for r in service.excess_waiting(heads, trips).collect()}
    assert got == {"L": (1, "Dia útil", 23, pytest.approx(650 / 60), 4, 7.5, pytest.approx(650 / 60 - 7.5)),
                   "M": (2, "Dia útil", 23, 2.0, 0, None, None)}


def test_daily_report_replaces_only_reported_dates(spark, tmp_path):
    lake = str(tmp_path)
    silver = telemetry.lake_paths(lake)["silver"]
    day = lambda d, extra=(): [(d, "07", "A", "1", f"{d}T10:00:00Z", 0.0, 1.0), (d, "07", "A", "1", f"{d}T10:05:00Z", 0.0, 2.0),
                               (d, "08", "A", "1", f"{d}T11:00:00Z", 0.0, 2.0), (d, "08", "A", "2", None, None, None),
                               (d, "09", "A", None, None, None, None), *extra]
    telemetry.write_positions(positions(spark, day("2026-03-04") + day("2026-03-05")), silver)
    degree = 6371.0 * 3.141592653589793 / 180
    report = lambda **dates: {r.dt: tuple(r)[1:] for r in telemetry.publish_daily_report(spark, lake, **dates).collect()}
    row = ("A", 2, 5, 3, "08", 2, pytest.approx(degree))
    assert report() == {"2026-03-04": row, "2026-03-05": row}
    for d in ("2026-03-04", "2026-03-05"):
        telemetry.write_positions(positions(spark, day(d, [(d, "09", "A", "3", None, None, None)])), silver)
    assert report(first="2026-03-05", last="2026-03-05") == {"2026-03-04": row, "2026-03-05": ("A", 3, 6, 3, "08", 2, pytest.approx(degree))}


def test_only_failed_lookups_are_repeated(spark, tmp_path):
    """Each call is written down in a file, so the test sees how often the resolver was asked."""
    calls = tmp_path / "calls"
    calls.mkdir()

    def resolver(lat, lon):
        import uuid
        (calls / f"{lat}_{uuid.uuid4()}").touch()
        if lat == 2.0:
            raise TimeoutError
        return {1.0: '{"address": {"road": "Rua A", "state": "SP"}}', 3.0: '{"address": {}}', 4.0: '{"error": "x"}',
                5.0: '{"address": {}} junk'}[lat]

    found = spark.createDataFrame([(float(i % 5 + 1), 0.0) for i in range(10)], "stop_lat double, stop_lon double")
    for run in (1, 2, 3):
        store = stops.refresh_addresses(spark, found, resolver, str(tmp_path / "store"), lookups_per_task=2)
        got = {r.stop_lat: (r.consultas, r.resolvido, r.endereco_logradouro, r.endereco_uf) for r in store.collect()}
        assert got == {1.0: (1, True, "Rua A", "SP"), 2.0: (run, False, None, None), 3.0: (1, True, None, None),
                       4.0: (run, False, None, None), 5.0: (run, False, None, None)}
    asked = [p.name.split("_")[0] for p in calls.iterdir()]
    assert {k: asked.count(k) for k in asked} == {"1.0": 1, "2.0": 3, "3.0": 1, "4.0": 3, "5.0": 3}


def test_coordinates_must_be_finite_numbers(spark):
    texts = ["-23.5", " -23.5 ", "999", "1e999", "-1e999", "-23.5\n", "NaN", "Infinity", "-23,5", "", None]
    df = st.coerce_coordinates(spark.createDataFrame([(str(i), t, t) for i, t in enumerate(texts)], "stop_id string, stop_lat string, stop_lon string"))
    assert [r.stop_lat for r in df.orderBy(df.stop_id.cast("int")).collect()] == [-23.5, -23.5, 999.0] + [None] * 8


def test_fields_of_the_wrong_type_are_null(spark):
    """Made-up payload: only vehicle ids and fix times may turn numbers into text."""
    payload = ('{"hr": 7, "l": [{"c": 12, "sl": 1, "lt0": true, "lt1": {"a": 1}, "vs": [{"p": 1, "ta": 5}, {"p": true, "ta": ["x"]}, {"p": "\\"c\\": 3"}]},'
               ' {"c": "A", "lt0": "say \\"c\\": 5", "lt1": null, "vs": [{"p": {"c": 1}}]}]}')
    files = spark.createDataFrame([("c0/dt=d/hh=07/a.json", payload)], "path string, payload string")
    got = {(r.hr, r.cod_linha, r.letreiro_origem, r.letreiro_destino, r.prefixo, r.ts_posicao) for r in snap.flatten_positions(files).collect()}
    assert got == {(None, None, None, None, "1", "5"), (None, None, None, None, None, None), (None, None, None, None, '"c": 3', None),
                   (None, "A", 'say "c": 5', None, None, None)}


def test_small_groups_are_counted_exactly(spark):
    rows = spark.range(3000).selectExpr("cast(id as string) as cod_linha", "explode(sequence(1, 5 + id % 95)) as n")
    found = fleet.distinct_vehicles_approx(rows.selectExpr("'d' as dt", "cod_linha", "concat(cod_linha, '-', n) as prefixo"))
    assert found.filter("veiculos_aprox != registros").count() == 0


def test_reports_read_a_lake_as_well_as_landed_files(spark, sf001, tmp_path):
    from buslake.plans import fleet as reports, tables
    from buslake.sources.snapshots import land_snapshots

    landed, lake = tables.snapshots(spark, sf001), str(tmp_path)
    land_snapshots(landed, telemetry.lake_paths(lake)["bronze"])
    telemetry.ingest_positions(spark, landed, telemetry.lake_paths(lake)["silver"])
    for report in (reports.accessible_fleet_share, reports.stale_positions, reports.vehicle_latest_state):
        assert sorted(map(str, report(spark, lake).collect())) == sorted(map(str, report(spark, sf001).collect()))
