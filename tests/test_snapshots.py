"""Snapshot validity, quarantine reasons, file scans, landing and partitioned writes."""

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from buslake.operators import snapshots as snap
from buslake.plans import telemetry as tp
from buslake.sources import snapshots as src

GOOD = json.dumps({"hr": "10:00", "l": [{"c": "L1", "sl": 2, "lt0": "A", "lt1": "B",
                                          "vs": [{"p": 7, "a": True, "ta": "2026-03-02T13:00:00Z",
                                                  "py": -23.5, "px": -46.6},
                                                 {"p": "7", "a": None, "ta": "2026-03-02T13:00:00.250Z",
                                                  "py": None, "px": 0.0}]}]})

# Payload texts below are made up for the test: each breaks the snapshot format in one way.
EDGE = {
    "empty": "", "blank": "   ", "null": "null", "NULL": "NULL", "trunc": GOOD[:40],
    "junk": GOOD + " trailing", "array": "[1]", "quotes": "{'hr': '10:00'}", "html": "<html></html>",
    "nol": '{"hr":"10:00"}', "lnull": '{"hr":"10:00","l":null}', "vsnull": '{"l":[{"c":"X","vs":null}]}',
    "vsempty": '{"l":[{"c":"X","vs":[]}]}', "closes": '{"l":[]}] junk [{}',
}


def _landed(spark):
    rows = [(f"c1/dt=2026-03-02/hh=10/{k}.json", v) for k, v in EDGE.items()]
    rows += [("c1/dt=2026-03-02/hh=10/good.json", GOOD), ("c1/dt=2026-03-02/hh=10/good.json", GOOD),
             ("c1/reprocess/good2.json", GOOD), ("c1/dt=2026-03-02/hh=10/good3.json.tmp", GOOD)]
    return spark.createDataFrame(rows, "path string, payload string")


def test_only_single_objects_are_valid(spark):
    valid = {r.path.split("/")[-1] for r in snap.valid_snapshots(_landed(spark)).collect()}
    assert valid == {"good.json", "good2.json", "nol.json", "lnull.json", "vsnull.json", "vsempty.json"}


def test_positions_skip_bad_files_and_keep_repeats(spark):
    pos = snap.positions(_landed(spark))
    rows = pos.collect()
    assert len(rows) == 2
    assert {r.prefixo for r in rows} == {"7"}
    assert {(r.dt, r.hh, r.sentido) for r in rows} == {("2026-03-02", "10", 2)}
    flat = snap.flatten_positions(_landed(spark))
    assert flat.filter(F.col("dt").isNull()).count() == 2


def test_quarantine_reasons(spark):
    got = {r.path.split("/")[-1]: r.motivo for r in snap.quarantine(_landed(spark)).collect()}
    assert got["empty.json"] == "empty" and got["blank.json"] == "empty"
    assert got["null.json"] == "null_literal" and got["NULL.json"] == "null_literal"
    for k in ("trunc", "junk", "quotes", "html", "closes"):
        assert got[f"{k}.json"] == "invalid_json", k
    assert got["array.json"] == "not_object"
    assert got["good2.json"] == "no_partition"
    assert got["good3.json.tmp"] == "not_json_file"
    for k in ("nol", "lnull", "vsnull", "vsempty"):
        assert got[f"{k}.json"] == "no_vehicles", k
    assert "good.json" not in got


def test_scan_real_files_round_trip(spark, tmp_path):
    root = tmp_path / "landing"
    files = {"c1/dt=2026-03-02/hh=10/posicao_a.json": GOOD, "c1/dt=2026-03-02/hh=11/posicao_b.json": "null",
             "c1/dt=2026-03-02/hh=11/posicao_c.json.tmp": GOOD, "c1/dt=2026-03-02/hh=12/posicao_d.json": ""}
    for rel, text in files.items():
        p = root / rel
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_text(text, encoding="utf-8")
    scanned = {r.path: r.payload for r in src.scan_snapshot_files(spark, str(root)).collect()}
    assert scanned == {"c1/dt=2026-03-02/hh=10/posicao_a.json": GOOD,
                       "c1/dt=2026-03-02/hh=11/posicao_b.json": "null"}


def test_landing_twice_adds_nothing(spark, tmp_path):
    landed = _landed(spark).withColumn("collected_at", F.lit("2026-03-02 10:00:05").cast("timestamp_ntz"))
    bronze = str(tmp_path / "bronze")
    first = src.land_snapshots(landed, bronze).count()
    second = src.land_snapshots(landed, bronze).count()
    assert first == second == landed.select("path").distinct().count()


def test_ingest_rerun_and_untouched_hours(spark, tmp_path):
    silver = str(tmp_path / "silver")
    landed = _landed(spark)
    first = Counter(map(tuple, tp.ingest_positions(spark, landed, silver).collect()))
    again = Counter(map(tuple, tp.ingest_positions(spark, landed, silver).collect()))
    assert first == again
    other = spark.createDataFrame([("c1/dt=2026-03-03/hh=05/x.json", GOOD)], "path string, payload string")
    tp.ingest_positions(spark, other, silver)
    stored = tp.read_positions(spark, silver)
    assert stored.filter("hh = '10'").count() == sum(first.values())
    assert stored.filter("dt = '2026-03-03' AND hh = '05'").count() == 2
    assert dict(stored.dtypes)["hh"] == "string"


def test_empty_summary_input_keeps_old_output(spark, tmp_path):
    silver, summary = str(tmp_path / "silver"), str(tmp_path / "summary")
    tp.ingest_positions(spark, _landed(spark), silver)
    before = tp.refresh_summary(spark, silver, summary).count()
    empty = str(tmp_path / "empty")
    spark.createDataFrame([], tp.POSITIONS).write.parquet(empty)
    assert tp.refresh_summary(spark, empty, summary).count() == before
    assert os.path.isdir(summary)


def test_missing_inputs_fail_clearly(spark, tmp_path):
    from buslake.plans import timetable
    from buslake.sources.storage import MissingInputError
    with pytest.raises(MissingInputError):
        src.scan_snapshot_files(spark, str(tmp_path / "nowhere"))
    with pytest.raises(MissingInputError):
        tp.refresh_summary(spark, str(tmp_path / "no_silver"), str(tmp_path / "summary"))
    with pytest.raises(MissingInputError):
        timetable.build_planned_service(spark, str(tmp_path / "no_feed"), None, str(tmp_path / "plan"))


def test_latest_snapshot_export_fails_without_candidates(spark, tmp_path):
    only_bad = spark.createDataFrame([("c1/reprocess/x.json", "{}")], "path string, payload string") \
        .withColumn("modified_at", F.current_timestamp())
    with pytest.raises(RuntimeError):
        tp.export_latest(spark, only_bad, str(tmp_path / "gold"))


def test_path_partition_key_rules(spark):
    # Made-up landing paths for the test.
    paths = {
        "c1/dt=2026-03-02/hh=07/posicao_1.json": ("2026-03-02", "07"),
        "c1/dt=2026-03-02/hh=7/posicao_2.json": ("2026-03-02", "7"),
        "dt=2026-03-03/hh=01/x.json": ("2026-03-03", "01"),
        "c1/dt=/hh=02/x.json": ("", "02"),
        "c1/dt=a/hh=1/dt=b/hh=2/x.json": ("b", "2"),
        "c1/reprocess/x.json": (None, None),
        "c1/dt=2026-03-02/x.json": ("2026-03-02", None),
        "c1/dt=2026-03-02/hh=05/x.json.tmp": ("2026-03-02", "05"),
    }
    from buslake.functions.documents import partition_value
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = {r.path: (r.dt, r.hh) for r in df.select("path", partition_value("path", "dt").alias("dt"),
                                                   partition_value("path", "hh").alias("hh")).collect()}
    assert got == paths
    catalog = {r.path: (r.collector, r.dt, r.hh)
               for r in src.catalog(df.withColumn("payload", F.lit("{}"))
                                    .withColumn("modified_at", F.current_timestamp())).collect()}
    assert catalog == {"c1/dt=2026-03-02/hh=07/posicao_1.json": ("c1", "2026-03-02", "07"),
                       "c1/dt=2026-03-02/hh=7/posicao_2.json": ("c1", "2026-03-02", "7")}


def test_landing_lag_boundaries(spark):
    import datetime as dt
    # Made-up landings: collected 10:00 local (13:00 UTC), modified 600 s, 601 s and 3 h later.
    utc = dt.timezone.utc
    rows = [("c1/dt=2026-03-02/hh=10/a.json", dt.datetime(2026, 3, 2, 10, 0, 0),
             dt.datetime(2026, 3, 2, 13, 10, 0, tzinfo=utc)),
            ("c1/dt=2026-03-02/hh=10/b.json", dt.datetime(2026, 3, 2, 10, 0, 0),
             dt.datetime(2026, 3, 2, 13, 10, 1, 500000, tzinfo=utc)),
            ("c1/dt=2026-03-02/hh=10/c.json", dt.datetime(2026, 3, 2, 10, 0, 0),
             dt.datetime(2026, 3, 2, 16, 0, 0, tzinfo=utc)),
            ("c1/dt=2026-03-02/hh=10/c.json", dt.datetime(2026, 3, 2, 10, 0, 0),
             dt.datetime(2026, 3, 2, 16, 0, 0, tzinfo=utc))]
    df = spark.createDataFrame(rows, "path string, collected_at timestamp_ntz, modified_at timestamp")
    r = snap.landing_lag(df).collect()
    assert [(x.collector, x.dt, x.arquivos, x.atrasados, x.atraso_max_s) for x in r] == \
        [("c1", "2026-03-02", 3, 2, 10800)]


def test_odd_elements_cost_no_other_vehicle(spark):
    """Made-up documents with elements of the wrong type inside ``l`` and ``vs``."""
    texts = {"vs": '{"hr":"1","l":[{"c":"A","vs":[{"p":1,"py":-23.5},"x",{"p":"2"}]},{"c":"B","vs":[{"p":3}]}]}',
             "l": '{"hr":"1","l":[7,{"c":"A","sl":2,"vs":[{"p":1}]},null]}',
             "none": '{"hr":"1","l":[{"c":"A","vs":null},{"c":"B","vs":[{"p":4}]}]}',
             "junk": '{"hr":"1","l":[7,{"c":"A","vs":[{"p":1}]}]} junk'}
    files = spark.createDataFrame([(f"c/dt=d/hh=1/{k}.json", t) for k, t in texts.items()], "path string, payload string")
    got = sorted((r.path.split("/")[-1], r.cod_linha, r.prefixo or "", r.lat) for r in snap.flatten_positions(files).collect())
    assert got == [("l.json", "A", "1", None), ("none.json", "B", "4", None), ("vs.json", "A", "", None),
                   ("vs.json", "A", "1", -23.5), ("vs.json", "A", "2", None), ("vs.json", "B", "3", None)]


def test_only_repeated_files_are_compared(spark):
    rows = [("a", "1"), ("a", "1"), ("b", "2"), (None, "3"), (None, "3"), ("c", None)]
    files = spark.createDataFrame(rows, "path string, payload string")
    assert sorted(map(str, (tuple(r) for r in src.distinct_files(files).collect()))) == sorted(map(str, set(rows)))


def test_paths_are_searched_once_for_a_file(spark):
    flat = snap.snapshot_positions(_landed(spark))
    plan = flat._jdf.queryExecution().optimizedPlan().toString()
    per_vehicle = plan.split("Generate explode")[0]
    assert "Generate explode" in plan and "dt=" not in per_vehicle and "hh=" not in per_vehicle
    assert {(r.dt, r.hh) for r in flat.collect()} == {("2026-03-02", "10")}
