"""Invariants of the summary and the stop tables, and text parsers against Python models."""

import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from buslake.functions.clock import clock_seconds, departure_hour
from buslake.functions.geo import coerce_coordinate
from buslake.operators import snapshots as snap, stops as stop_ops, telemetry as tel
from buslake.plans import tables


def test_summary_and_stop_invariants(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    positions = snap.positions(tables.snapshots(spark, sf)).cache()
    summary = tel.summary_from_positions(positions)
    totals = summary.agg(F.sum("qtd_registros").alias("r"),
                         F.count_if(F.col("qtd_veiculos_distintos") > F.col("qtd_registros")).alias("bad")).first()
    assert totals["r"] == positions.count()
    assert totals["bad"] == 0
    loaded = stop_ops.load_stops(tables.gtfs(spark, sf, "stops"))
    answers = tables.geocoder_answers(spark, sf)
    resolved = stop_ops.resolve_with_answers(stop_ops.distinct_coordinates(loaded), answers)
    assert stop_ops.attach_addresses(loaded, resolved).count() == loaded.count()


def departure_hour_model(text):
    if text is None or ":" not in text:
        return None
    head = text.split(":", 1)[0].strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", head) or len(head.lstrip("+-")) > 18:
        return None
    return int(head) % 24


def clock_seconds_model(text):
    m = re.fullmatch(r"([0-9]{1,2}):([0-9]{2}):([0-9]{2})", text or "")
    return None if m is None else int(m[1]) * 3600 + int(m[2]) * 60 + int(m[3])


def coordinate_model(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    return float(t)


# Timetable-like texts (ASCII digits, as GTFS writes them), including junk such as
# signs, blanks, letters and missing parts.
clock_texts = st.one_of(
    st.from_regex(r"\A[ +\-]?[0-9]{1,3}:[0-9]{1,2}(:[0-9]{1,2})?\Z"),
    st.from_regex(r"\A[0-9:h+\- ]{0,8}\Z"),
    st.text(alphabet="0123456789:-+ ab", max_size=9),
)
coordinate_texts = st.one_of(
    st.from_regex(r"\A[+\-]?[0-9]{1,3}\.[0-9]{0,7}\Z"),
    st.from_regex(r"\A[+\-]?[0-9]{1,3},[0-9]{1,6}\Z"),
    st.sampled_from(["NaN", "nan", "Infinity", "-inf", "999", "n/d", "", " -23.5 ", "1e3", ".5", "5.", "1.5d"]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(clock_texts, min_size=1, max_size=300))
def test_clock_parsers_match_models(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", departure_hour("t").alias("h"), clock_seconds("t").alias("s")).collect()
    for r in got:
        assert r.h == departure_hour_model(r.t), r.t
        assert r.s == clock_seconds_model(r.t), r.t


@settings(max_examples=5, deadline=None)
@given(st.lists(coordinate_texts, min_size=1, max_size=200))
def test_coordinate_parser_matches_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", coerce_coordinate("t").alias("v")).collect():
        assert r.v == coordinate_model(r.t), r.t
