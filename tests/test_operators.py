"""Operators checked against brute-force versions on small rows built here."""

import datetime as dt
import itertools
import math
import random
from collections import Counter

import numpy as np

from tidepool.operators.graph import pagerank
from tidepool.operators.merge import upsert
from tidepool.operators.ordered import previous_value
from tidepool.operators.sessions import sessionize
from tidepool.operators.spatial import CROWD, cell_width, haversine_km, kmeans_fixed_point, nearest_neighbors


def test_sessions_match_sorted_scan(spark):
    rnd = random.Random(3)
    base = dt.datetime(2026, 7, 1)
    events = []
    for host in ["hot", "a", "b"]:
        n = 400 if host == "hot" else 30
        for _ in range(n):
            events.append((host, base + dt.timedelta(minutes=rnd.randint(0, 3000))))
    events.append(("a", base + dt.timedelta(minutes=90)))
    events.append(("a", base + dt.timedelta(minutes=120)))  # exactly 30 minutes: same visit
    df = spark.createDataFrame(events, "host string, t timestamp")
    got = {(r.host, r.session_start): (r.session_end, r.hits) for r in
           sessionize(df, "host", "t", 1800, bucket="1 hour").collect()}
    want = {}
    for host, grp in itertools.groupby(sorted(events), key=lambda e: e[0]):
        times = [t for _, t in grp]
        start = prev = times[0]
        hits = 0
        for t in times:
            if t - prev > dt.timedelta(minutes=30):
                want[(host, start)] = (prev, hits)
                start, hits = t, 0
            hits += 1
            prev = t
        want[(host, start)] = (prev, hits)
    assert got == want


def test_upsert_matches_row_by_row(spark):
    rnd = random.Random(5)
    target = [(f"k{i}", "m", rnd.choice(["a", None]), float(i)) for i in range(6)]
    batch = []
    for uid in range(40):
        key = rnd.choice(["k0", "k1", "k7", "k8", None])
        batch.append((uid, key, "m", rnd.choice(["x", "y", None]), rnd.choice([None, float(uid)])))
    rows = {(k, m): [kind, price] for k, m, kind, price in target}
    inserted_loose = []
    for uid, k, m, kind, price in sorted(batch):
        if k is None:
            inserted_loose.append((k, m, kind, price))
        elif (k, m) in rows:
            rows[(k, m)][1] = price
        else:
            rows[(k, m)] = [kind, price]
    want = sorted([(k, m, v[0], v[1]) for (k, m), v in rows.items()] + inserted_loose, key=repr)
    t = spark.createDataFrame(target, "make string, model string, kind string, price double")
    b = spark.createDataFrame(batch, "update_id long, make string, model string, kind string, price double")
    got = upsert(t, b, ["make", "model"], ["price"], "update_id", ["make", "model", "kind", "price"])
    assert sorted((tuple(r) for r in got.collect()), key=repr) == want


def test_previous_value_matches_lag(spark):
    rnd = random.Random(9)
    data = [(i, rnd.choice(["hot", "hot", "hot", "c"]), float(i)) for i in range(300)]
    df = spark.createDataFrame(data, "o long, k string, v double")
    got = {r.o: (r["__has_prev"], r["__prev"]) for r in previous_value(df, ["k"], "o", "v", 16).collect()}
    last = {}
    for o, k, v in data:
        assert got[o] == ((k in last), last.get(k))
        last[k] = v


def test_pagerank_matches_dense_solve(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("d", "a"), ("c", "e"), ("a", "b"), ("e", "e")]
    got = {r.node: r.rank for r in pagerank(spark.createDataFrame(edges, "src string, dst string")).collect()}
    e = {(u, v) for u, v in edges if u != v}
    nodes = sorted({x for p in e for x in p})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = {u: sum(1 for a, _ in e if a == u) for u in nodes}
    for u, v in e:
        m[idx[v], idx[u]] = 1.0 / out[u]
    for u in nodes:
        if out[u] == 0:
            m[:, idx[u]] = 1.0 / n
    r = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    for node in nodes:
        assert math.isclose(got[node], r[idx[node]], rel_tol=1e-9)


def test_nearest_neighbors_brute_force(spark):
    rnd = random.Random(11)
    pts = [(f"p{i:03d}", rnd.uniform(-60, 60), rnd.uniform(-180, 180)) for i in range(120)]
    pts += [("q1", 10.0, 10.0), ("q2", 10.0, 10.0), ("q0", 10.0, 10.0)]  # exact ties at one spot
    df = spark.createDataFrame(pts, "id string, lat double, lon double")
    got = {r.id: (r.neighbor, r.distance_km) for r in nearest_neighbors(df, "id", "lat", "lon").collect()}

    def hav(a, b):
        la1, lo1, la2, lo2 = map(math.radians, (a[1], a[2], b[1], b[2]))
        h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
        return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))
    for p in pts:
        best = min((hav(p, q), q[0]) for q in pts if q[0] != p[0])
        assert got[p[0]][0] == best[1]
        assert math.isclose(got[p[0]][1], best[0], abs_tol=1e-6)


def test_nearest_neighbors_with_a_crowded_place_a_dense_town_and_a_point_without_id(spark):
    rnd = random.Random(5)
    pts = [(f"c{i:05d}", 40.0, -90.0) for i in range(3000)]
    pts += [(f"t{i:03d}", 41 + rnd.random() / 1000, -80 + rnd.random() / 1000) for i in range(300)]
    pts += [(f"w{i:02d}", rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for i in range(40)]
    pts += [("e1", 0.0, 180.0), ("e2", 0.1, -180.0), ("n1", 90.0, 5.0), ("n2", 89.9, -170.0)]
    df = spark.createDataFrame([*pts, (None, 40.0, -90.0)], "id string, lat double, lon double")
    got = {r.id: r.neighbor for r in nearest_neighbors(df).collect()}

    ids, lat, lon = (np.array(x) for x in zip(*sorted(pts)))
    la, lo = np.radians(lat), np.radians(lon)
    xyz = np.stack([np.cos(la) * np.cos(lo), np.cos(la) * np.sin(lo), np.sin(la)], axis=1)
    want = {}
    for i, point in enumerate(xyz):
        apart = ((xyz - point) ** 2).sum(axis=1)
        apart[i] = np.inf
        want[str(ids[i])] = str(ids[apart.argmin()])
    assert got == want


def test_grid_cells_get_narrower_where_points_are_dense(spark):
    rnd = random.Random(6)
    for spread in (1.0, 1e-3):
        pts = [tuple(rnd.uniform(0, spread) for _ in "xyz") for _ in range(2000)]
        width = cell_width(spark.createDataFrame(pts, "x double, y double, z double"), ["x", "y", "z"])
        cells = Counter(tuple(int((c + 1) // width) for c in p) for p in pts)
        assert 1 < sum(n * n for n in cells.values()) / len(pts) <= CROWD


def test_kmeans_is_a_fixed_point(spark):
    rnd = random.Random(2)
    pts = [(i, rnd.gauss(c[0], 0.3), rnd.gauss(c[1], 0.3)) for i, c in
           enumerate([(0, 0), (5, 5), (0, 5), (5, 0)] * 50)]
    out = kmeans_fixed_point(spark.createDataFrame(pts, "id long, x double, y double"), "id", 8).collect()
    centers = {r.cluster: (r.cx, r.cy) for r in out}
    assert len(centers) == 8
    xy = {i: (x, y) for i, x, y in pts}
    for c, (cx, cy) in centers.items():
        members = [xy[r.id] for r in out if r.cluster == c]
        assert math.isclose(cx, sum(p[0] for p in members) / len(members), abs_tol=1e-9)
        assert math.isclose(cy, sum(p[1] for p in members) / len(members), abs_tol=1e-9)
    for r in out:
        own = (xy[r.id][0] - r.cx) ** 2 + (xy[r.id][1] - r.cy) ** 2
        assert all(own <= (xy[r.id][0] - a) ** 2 + (xy[r.id][1] - b) ** 2 + 1e-12 for a, b in centers.values())
