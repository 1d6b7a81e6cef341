"""Multiset comparison of Spark results with DuckDB reference results."""

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["position_snapshots", "gtfs_routes", "gtfs_stops", "gtfs_trips", "gtfs_stop_times",
          "gtfs_calendar", "geocoder_responses", "vehicle_fixes"]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_rows(got_rows, want_rows, rel: float = 1e-9, abs_tol: float = 1e-6) -> tuple[bool, str]:
    """Multiset equality where floats may differ in their last bits.

    Rows are grouped by their non-float values; inside a group the float
    parts are sorted and compared pairwise within the tolerance.
    """
    got, want = as_multiset(got_rows), as_multiset(want_rows)
    if got == want:
        return True, ""

    def split(rows):
        groups = {}
        for r in rows:
            n = tuple(_norm(v) for v in r)
            key = tuple(None if isinstance(v, float) else v for v in n)
            groups.setdefault(key, []).append(tuple(v for v in n if isinstance(v, float)))
        return groups

    g, w = split(got_rows), split(want_rows)
    if g.keys() != w.keys():
        return False, f"keys differ: {list(set(g) - set(w))[:2]} / {list(set(w) - set(g))[:2]}"
    for k in g:
        a, b = sorted(g[k]), sorted(w[k])
        if len(a) != len(b):
            return False, f"counts differ for {k}"
        for x, y in zip(a, b):
            if not all(math.isclose(p, q, rel_tol=rel, abs_tol=abs_tol) for p, q in zip(x, y)):
                return False, f"values differ for {k}: {x} / {y}"
    return True, ""
