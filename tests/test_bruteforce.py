"""Queries without reference SQL, checked against plain-Python brute force on real tables."""

import math
import os
from collections import Counter, defaultdict

import pytest

from buslake.operators import fleet, network, snapshots as snap
from buslake.operators.stops import load_stops
from buslake.plans import tables

R = 6_371_000.0


def hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * R * math.asin(min(1.0, math.sqrt(a)))


@pytest.fixture(scope="module")
def sf01(data_dir):
    return os.path.join(data_dir, "sf0.1")


@pytest.fixture(scope="module")
def fixes(spark, sf01):
    return fleet.fixes(snap.snapshot_positions(tables.snapshots(spark, sf01), keep=["path"])).cache()


def _graph_python(rows):
    by_trip = defaultdict(list)
    nodes = set()
    for trip, stop, seq in rows:
        nodes.add(stop)
        try:
            q = int(seq.strip()) if seq is not None else None
        except ValueError:
            q = None
        if q is not None:
            by_trip[trip].append((q, stop))
    adj = defaultdict(set)
    for lst in by_trip.values():
        lst.sort()
        for (_, a), (_, b) in zip(lst, lst[1:]):
            if a != b:
                adj[a].add(b)
                adj[b].add(a)
    return nodes, adj


def test_components_and_hops_match_brute_force(spark, data_dir):
    st = tables.gtfs(spark, os.path.join(data_dir, "sf0.01"), "stop_times")
    nodes, adj = _graph_python([(r.trip_id, r.stop_id, r.stop_sequence) for r in st.collect()])
    comp = {}
    for n in sorted(nodes):
        if n in comp:
            continue
        seen, todo = {n}, [n]
        while todo:
            for m in adj[todo.pop()]:
                if m not in seen:
                    seen.add(m)
                    todo.append(m)
        for m in seen:
            comp[m] = min(seen)
    g_nodes, g_edges = network.stop_graph(st)
    got = {r.node: r.component for r in network.connected_components(g_nodes, g_edges).collect()}
    assert got == comp
    hops, frontier, d = {"1000": 0}, ["1000"], 0
    while frontier:
        d += 1
        nxt = {m for n in frontier for m in adj[n] if m not in hops}
        hops.update({m: d for m in nxt})
        frontier = list(nxt)
    got_hops = {r.node: r.hops for r in network.hop_distances(g_nodes, g_edges, "1000").collect()}
    assert got_hops == hops


def test_components_on_a_long_chain(spark):
    # A 300-stop path needs many rounds of plain label propagation; star contraction needs few.
    edges = spark.createDataFrame([(f"s{i:04d}", f"s{i + 1:04d}") for i in range(299)], "src string, dst string")
    nodes = spark.createDataFrame([(f"s{i:04d}",) for i in range(300)] + [("lone",)], "node string")
    got = {r.node: r.component for r in network.connected_components(nodes, edges).collect()}
    assert set(got.values()) == {"s0000", "lone"} and len(got) == 301


def test_speed_segments_and_runs_match_brute_force(fixes):
    per = defaultdict(dict)
    for r in fixes.collect():
        cur = per[r.prefixo].get(r.ts_utc)
        if cur is None or (r.lat, r.lon) < cur:
            per[r.prefixo][r.ts_utc] = (r.lat, r.lon)
    want = {}
    for p, pts in per.items():
        ts = sorted(pts)
        for a, b in zip(ts, ts[1:]):
            d = hav(*pts[a], *pts[b])
            want[(p, a)] = (b, d, d / (b - a).total_seconds() * 3.6)
    got = {(r.prefixo, r.de_ts): (r.ate_ts, r.distancia_m, r.velocidade_kmh)
           for r in fleet.speed_segments(fixes).collect()}
    assert got.keys() == want.keys()
    for k, (end, d, v) in want.items():
        assert got[k][0] == end and abs(got[k][1] - d) < 1e-6 and abs(got[k][2] - v) < 1e-6

    triples = defaultdict(set)
    for r in fixes.collect():
        triples[r.prefixo].add((r.ts_utc, r.cod_linha, r.sentido))
    runs = Counter()
    for p, ts in triples.items():
        ordered = sorted(ts, key=lambda t: (t[0], t[1] is not None, t[1] or "", t[2] is not None, t[2] or 0))
        prev, start, n = None, None, 0
        for t in ordered:
            new = prev is None or (t[0] - prev[0]).total_seconds() > 600 or t[1:] != prev[1:]
            if new:
                if prev is not None:
                    runs[(p, start[0], prev[0], start[1], start[2], n)] += 1
                start, n = t, 0
            n += 1
            prev = t
        runs[(p, start[0], prev[0], start[1], start[2], n)] += 1
    got_runs = Counter((r.prefixo, r.inicio, r.fim, r.cod_linha, r.sentido, r.n_fixes)
                       for r in fleet.service_runs(fixes).collect())
    assert got_runs == runs


def test_latest_state_matches_brute_force(spark, sf01):
    pos = snap.snapshot_positions(tables.snapshots(spark, sf01), keep=["path"])
    got = {r.prefixo: tuple(r) for r in fleet.latest_state(pos).collect()}
    best = {}
    with_ts = pos.withColumn("ts_utc", fleet.T.position_time_utc("ts_posicao"))
    for r in with_ts.collect():
        if r.prefixo is None or r.ts_utc is None:
            continue

        def key(x):
            return (x.ts_utc, x.path, (x.lat is not None, x.lat or 0.0), (x.lon is not None, x.lon or 0.0),
                    (x.cod_linha is not None, x.cod_linha or ""), (x.sentido is not None, x.sentido or 0))
        if r.prefixo not in best or key(r) > key(best[r.prefixo]):
            best[r.prefixo] = r
    want = {p: (p, r.ts_utc, r.cod_linha, r.sentido, r.lat, r.lon, r.path) for p, r in best.items()}
    assert got == want


def test_approximate_reports_within_bounds(spark, sf01):
    pos = snap.snapshot_positions(tables.snapshots(spark, sf01), keep=["collected_at"]).cache()
    exact = Counter()
    vehicles = defaultdict(set)
    for r in pos.collect():
        if r.prefixo is not None:
            vehicles[(r.dt, r.cod_linha)].add(r.prefixo)
            exact[(r.dt, r.cod_linha)] += 1
    for r in fleet.distinct_vehicles_approx(pos).collect():
        k = (r.dt, r.cod_linha)
        assert r.registros == exact[k]
        assert abs(r.veiculos_aprox - len(vehicles[k])) <= 0.05 * len(vehicles[k])
    delays = defaultdict(list)
    for r in fleet.delay_percentiles(pos).select("dt").collect():
        delays[r.dt] = []
    local = pos.select("dt", "collected_at", "ts_posicao").collect()
    import datetime as dt
    for r in local:
        try:
            t = dt.datetime.fromisoformat(r.ts_posicao.replace("Z", "")) - dt.timedelta(hours=3)
        except (AttributeError, ValueError):
            continue
        delays[r.dt].append((r.collected_at - t).total_seconds())
    for r in fleet.delay_percentiles(pos).collect():
        vals = sorted(delays[r.dt])
        n = len(vals)
        assert r.n == n

        def exact_q(q):
            return vals[max(0, math.ceil(q * n) - 1)]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert exact_q(max(q - 0.01, 0)) - 1e-6 <= v <= exact_q(min(q + 0.01, 1)) + 1e-6
