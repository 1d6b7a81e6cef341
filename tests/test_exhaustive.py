"""Exhaustive and generated checks of the calendar classifier and the JSON validity test."""

import itertools
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from buslake.functions import documents as D
from buslake.functions.calendar import DAY_COLUMNS, calendar_day_type, day_flags


def day_type_model(flags):
    if None in flags:
        return "Outro"
    pattern = tuple(int(f) for f in flags)
    return {(1, 1, 1, 1, 1, 0, 0): "Dia útil", (0, 0, 0, 0, 0, 1, 0): "Sábado",
            (0, 0, 0, 0, 0, 0, 1): "Domingo"}.get(pattern, "Outro")


def test_every_calendar_flag_combination(spark):
    combos = list(itertools.product(["0", "1", None], repeat=7))
    rows = [(f"s{i}", *c) for i, c in enumerate(combos)]
    cal = spark.createDataFrame(rows, "service_id string, " + ", ".join(f"{d} string" for d in DAY_COLUMNS))
    got = dict(cal.select("service_id", calendar_day_type(day_flags(cal))).collect())
    assert len(got) == 3 ** 7
    for (sid, *flags) in rows:
        assert got[sid] == day_type_model(flags), flags


def strict_single_object(text):
    """Python's reading: one standard JSON object, surrounding blanks allowed."""
    def no_constants(name):
        raise ValueError(name)
    try:
        value = json.loads(text, parse_constant=no_constants)
    except (ValueError, RecursionError):
        return False
    return isinstance(value, dict)


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-10**6, 10**6) | st.text(max_size=5),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=3), inner, max_size=3),
    max_leaves=8)


def mutations(doc):
    text = json.dumps(doc)
    # Made-up damaged documents for the test: truncation, trailing text, quotes, doubling.
    return [text, " " + text + " \n", text[:-1], text + " x", text + "}", text + "] [",
            text.replace('"', "'"), text + text, "[" + text + "]", "null", "", "  "]


@settings(max_examples=6, deadline=None)
@given(st.lists(json_values, min_size=1, max_size=25))
def test_json_object_check_matches_python(spark, docs):
    texts = [m for d in docs for m in mutations(d)]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    ok = D.single_value("p") & D.has_object_root("p")
    for r in df.select("p", F.coalesce(ok, F.lit(False)).alias("ok")).collect():
        assert r.ok == strict_single_object(r.p), repr(r.p)
