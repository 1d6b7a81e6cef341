"""Reports without a fixed definition: held-out accuracy, brute force and batch equivalence."""

import math
import os

import pytest
from pyspark.sql import functions as F

from buslake.operators import snapshots as snap, telemetry as tel
from buslake.operators.service import fleet_forecast, observed_headways
from buslake.operators.stops import load_stops
from buslake.plans import tables
from buslake.sources.snapshots import land_snapshots


@pytest.fixture(scope="module")
def sf01(data_dir):
    return os.path.join(data_dir, "sf0.1")


def test_forecast_on_held_out_days(spark, sf01):
    """Back-test: the credibility forecast never does worse than the raw hourly mean, and stays
    within 5% of the line mean when the hours carry little signal of their own."""
    fleet_kpi = tel.kpi_active_fleet(tel.summary_from_positions(snap.positions(tables.snapshots(spark, sf01))))
    hourly = (fleet_kpi.filter(F.col("tipo_dia") != "Desconhecido")
              .groupBy("dt", "cod_linha", "sentido", "tipo_dia", F.col("hh").cast("int").alias("hh"))
              .agg(F.sum("frota_ativa").alias("frota"))).cache()
    keys = ["cod_linha", "sentido", "tipo_dia", "hh"]
    for held_out in ("2026-03-04", "2026-03-05", "2026-03-06"):
        train = hourly.filter(F.col("dt") < held_out)
        model = fleet_forecast(fleet_kpi, before_date=held_out)
        line_mean = train.groupBy("cod_linha", "sentido").agg(F.avg("frota").alias("media"))
        hour_mean = train.groupBy(*keys).agg(F.avg("frota").alias("hora"))
        scored = (hourly.filter(F.col("dt") == held_out).join(model, keys).join(hour_mean, keys)
                  .join(line_mean, ["cod_linha", "sentido"]).collect())
        assert len(scored) > 100

        def mae(col):
            return sum(abs(r.frota - r[col]) for r in scored) / len(scored)
        assert mae("frota_prevista") <= mae("hora")
        assert mae("frota_prevista") <= 1.05 * mae("media")
