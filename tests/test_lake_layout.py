"""Batch and incremental jobs share one lake; empty partition texts and odd records survive."""

import datetime as dt

from buslake.functions.address import address_fields
from buslake.functions.geo import cover_cells
from buslake.plans import telemetry as t


def snapshot(path, vehicles, hour="08:00"):
    """A made-up landed file with one line."""
    rows = ", ".join(f'{{"p": {p}, "a": true, "ta": "2026-03-04T11:00:00Z", "py": -23.5, "px": -46.6}}' for p in vehicles)
    return (path, dt.datetime(2026, 3, 4, 12, 0), dt.datetime(2026, 3, 4, 12, 0),
            f'{{"hr": "{hour}", "l": [{{"c": "1-10", "sl": 1, "lt0": "A", "lt1": "B", "vs": [{rows}]}}]}}')


def landed(spark, files):
    return spark.createDataFrame(files, "path string, collected_at timestamp_ntz, modified_at timestamp, payload string")


def test_merge_into_a_batch_built_lake_keeps_other_hours(spark, tmp_path):
    early = [snapshot(f"c00/dt=2026-03-04/hh={h}/posicao_20260304_{h}0000.json", [1, 2]) for h in ("07", "08", "09")]
    early.append(snapshot("c00/dt=/hh=02/posicao_20260304_020000.json", [5]))
    late = [snapshot("c00/dt=2026-03-04/hh=09/posicao_20260304_093000.json", [3]),
            snapshot("c00/dt=/hh=02/posicao_20260304_023000.json", [6])]
    for name in ("merged", "whole"):
        root = str(tmp_path / name)
        p = t.lake_paths(root)
        t.telemetry_refresh(spark, landed(spark, early if name == "merged" else early + late), root)
        if name == "merged":
            for _ in range(2):
                touched = t.merge_hours(spark, landed(spark, late), p["silver"], p["summary"])
                t.publish_gold_hours(spark, p["summary"], p["gold"], touched)
    a, b = (t.lake_paths(str(tmp_path / n)) for n in ("merged", "whole"))
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(t.read_summary(spark, a["summary"])) == rows(t.read_summary(spark, b["summary"]))
    assert rows(t.read_positions(spark, a["silver"])) == rows(t.read_positions(spark, b["silver"]))
    assert {(r.dt, r.hh) for r in t.read_positions(spark, a["silver"]).collect()} >= {("", "02")}
    for name in t.GOLD_TABLES:
        assert rows(t.read_gold(spark, a["gold"], name)) == rows(t.read_gold(spark, b["gold"], name))


def test_placeholder_latitude_covers_few_cells(spark):
    lat, lon = cover_cells("lat", "lon", 150.0, 0.005)
    got = spark.createDataFrame([(999.0, -46.0), (-23.5, -46.0)], "lat double, lon double").select(lat.alias("a"), lon.alias("b"))
    assert all(len(r.a) * len(r.b) <= 40 for r in got.collect())


def test_answer_followed_by_junk_has_no_address(spark):
    df = spark.createDataFrame([('{"address":{"road":"X"}} junk',), ('{"address":{"road":"X"}}',)], "r string")
    assert [r[0] for r in df.select(*address_fields("r")).collect()] == [None, "X"]


def test_batch_and_incremental_refresh_share_one_lake(spark, tmp_path):
    """All seven tables equal a fresh batch refresh, the latest snapshot included; repeating a step changes nothing."""
    path = lambda h, m: f"c00/dt=2026-03-04/hh={h}/posicao_20260304_{h}{m}00.json"
    early, late = [snapshot(path("08", "00"), [1, 2]), snapshot(path("09", "00"), [1])], [snapshot(path("09", "30"), [3])]

    def contents(name):
        p = t.lake_paths(str(tmp_path / name))
        stored = [t.read_positions(spark, p["silver"]), t.read_summary(spark, p["summary"]),
                  spark.read.parquet(f"{p['gold']}/{t.LATEST_FOLDER}"), *(t.read_gold(spark, p["gold"], g) for g in t.GOLD_TABLES)]
        return [sorted(map(str, df.collect())) for df in stored]

    t.telemetry_refresh(spark, landed(spark, early + late), str(tmp_path / "whole"))
    t.telemetry_refresh(spark, landed(spark, early), str(tmp_path / "shared"))
    for _ in range(2):
        t.refresh_landed(spark, landed(spark, late), str(tmp_path / "shared"))
        assert contents("shared") == contents("whole")
    t.telemetry_refresh(spark, landed(spark, early + late), str(tmp_path / "shared"))
    assert contents("shared") == contents("whole")
