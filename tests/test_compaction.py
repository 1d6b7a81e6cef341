"""Compacting landed snapshots: few files, and every snapshot readable once wherever a run breaks off."""

import datetime as dt
import shutil

import pytest

from buslake.sources import snapshots as src


def polls(spark, hours=(7, 8), minutes=range(0, 60, 2)):
    """Made-up landed files, one per poll; some payloads are blank or broken."""
    rows = [(f"c00/dt=2026-03-04/hh={h:02}/posicao_{h:02}{m:02}.json", dt.datetime(2026, 3, 4, h, m),
             dt.datetime(2026, 3, 4, h, m), ["{}", " ", "", "{broken"][m % 4]) for h in hours for m in minutes]
    return spark.createDataFrame(rows, "path string, collected_at timestamp_ntz, modified_at timestamp, payload string")


def rows(df):
    return sorted(map(str, df.select("dt", "hh", "path", "collected_at", "payload").collect()))


@pytest.fixture
def landed(spark, tmp_path):
    bronze = str(tmp_path / "bronze")
    src.land_snapshots(polls(spark), bronze, polls_per_file=1)
    return bronze, rows(src.read_bronze(spark, bronze))


def counts(report):
    return {r.hh: (r.snapshots, r.arquivos_antes, r.arquivos_depois) for r in report.collect()}


def test_each_hour_ends_in_few_files_and_stays_there(spark, landed, tmp_path):
    bronze, before = landed
    assert counts(src.compact_snapshots(spark, bronze)) == {"07": (30, 30, 1), "08": (30, 30, 1)}
    assert rows(src.read_bronze(spark, bronze)) == before
    files = sorted((tmp_path / "bronze").rglob("*.parquet"))
    assert counts(src.compact_snapshots(spark, bronze)) == {"07": (30, 1, 1), "08": (30, 1, 1)}
    assert sorted((tmp_path / "bronze").rglob("*.parquet")) == files


def test_busy_hours_keep_several_files(spark, landed):
    bronze, before = landed
    after = counts(src.compact_snapshots(spark, bronze, polls_per_file=10))
    assert all(1 <= depois <= 3 for _, _, depois in after.values())
    assert rows(src.read_bronze(spark, bronze)) == before


@pytest.mark.parametrize("lost", [[], ["07"], ["07", "08"]])
@pytest.mark.parametrize("copied", [1.0, 0.5])
def test_a_broken_off_run_loses_nothing(spark, landed, tmp_path, lost, copied):
    """The state after a stop while copying (half a copy) or while replacing hours (some of them gone)."""
    bronze, before = landed
    if copied < 1 and lost:
        pytest.skip("hours are replaced only after the copy is whole")
    stored = spark.read.schema(src.BRONZE).parquet(bronze)
    (stored if copied == 1 else stored.filter("hh = '07'")).write.parquet(bronze + "-compaction")
    for hh in lost:
        shutil.rmtree(tmp_path / "bronze" / "dt=2026-03-04" / f"hh={hh}")
    assert rows(src.read_bronze(spark, bronze)) == before
    # A late file lands before the next run.
    src.land_snapshots(polls(spark, hours=[7], minutes=[59]), bronze)
    late = rows(src.read_bronze(spark, bronze))
    assert len(late) == len(before) + 1
    src.compact_snapshots(spark, bronze)
    assert rows(src.read_bronze(spark, bronze)) == late
    assert rows(spark.read.schema(src.BRONZE).parquet(bronze)) == late
    assert {r.arquivos for r in src.files_per_hour(spark, bronze).collect()} == {1}
