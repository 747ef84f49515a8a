"""Near pairs, kerb components and geometric medians against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from kerbside.operators import kerbs
from kerbside.plans.warehouse import materialize

R = 6_371_000.0


def _dist(a, b):
    lat1, lat2 = math.radians(a[1]), math.radians(b[1])
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin(math.radians(b[0] - a[0]) / 2) ** 2
    return 2 * R * math.asin(min(1.0, math.sqrt(h)))


def _made_up_stops(seed=5, n=300):
    # Made-up stop locations in clusters, including pairs across the antimeridian.
    rnd = random.Random(seed)
    pts = []
    for i in range(n):
        cx, cy = rnd.choice([(-73.95, 40.7), (179.99995, 10.0), (-179.99995, 10.0), (12.5, 55.0)])
        pts.append((f"S{i:04d}", f"L{i % 3}", cx + rnd.uniform(-4e-4, 4e-4), cy + rnd.uniform(-3e-4, 3e-4)))
    return pts


def _stops_df(spark, pts):
    df = spark.createDataFrame(pts, "BusStopId string, BusLineId string, lon double, lat double")
    return df.select("BusStopId", "BusLineId", F.lit("n").alias("BusStopName"),
                     F.struct("lon", "lat").alias("BusStopLocation"))


def test_near_pairs_match_brute_force(spark):
    pts = _made_up_stops()
    got = {(r["StopA"], r["StopB"]) for r in kerbs.shared_kerb_stops(_stops_df(spark, pts), 30.0).collect()}
    expected = {
        (a[0], b[0]) for a in pts for b in pts
        if a[0] < b[0] and a[1] != b[1] and _dist(a[2:], b[2:]) <= 30.0
    }
    assert got == expected and expected


def test_components_match_union_find(spark):
    pts = _made_up_stops(n=120)
    parent = {p[0]: p[0] for p in pts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a in pts:
        for b in pts:
            if a[0] < b[0] and _dist(a[2:], b[2:]) <= 25.0:
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for p in pts:
        members.setdefault(find(p[0]), []).append(p[0])
    expected = {s: (min(m), len(m)) for m in members.values() for s in m}
    got = {r["BusStopId"]: (r["ComponentId"], r["ComponentSize"])
           for r in kerbs.kerb_components(_stops_df(spark, pts), materialize, 25.0).collect()}
    assert got == expected


def test_geometric_median_both_paths(spark):
    rnd = random.Random(9)
    # Made-up GPS points around two stops, with one far-off bad reading each.
    rows = [("A", -73.95 + rnd.gauss(0, 1e-4), 40.7 + rnd.gauss(0, 1e-4)) for _ in range(60)] + [("A", 0.0, 0.0)]
    rows += [("B", 12.5 + rnd.gauss(0, 1e-4), 55.0 + rnd.gauss(0, 1e-4)) for _ in range(40)] + [("B", 13.5, 55.0)]
    pts = spark.createDataFrame(rows, "k string, lon double, lat double").select(
        "k", F.struct("lon", "lat").alias("VehicleLocation"))
    start = pts.groupBy("k").agg(F.count(F.lit(1)).alias("Points"), F.first("VehicleLocation").alias("Location"))
    local = {r["k"]: r["Location"] for r in kerbs.geometric_median_split(pts, ["k"], start, materialize).collect()}
    spread = {r["k"]: r["Location"] for r in kerbs.geometric_median_split(
        pts, ["k"], start, materialize, local_max_points=0).collect()}
    for k in ("A", "B"):
        group = [(lon, lat) for kk, lon, lat in rows if kk == k]

        def cost(p):
            return sum(_dist(p, q) for q in group)

        best = min(cost((lon, lat)) for lon, lat in group)
        for found in (local[k], spread[k]):
            assert cost((found["lon"], found["lat"])) <= best * (1 + 1e-4)
        assert _dist((local[k]["lon"], local[k]["lat"]), (spread[k]["lon"], spread[k]["lat"])) < 0.5
    assert np.isfinite(local["A"]["lon"])


def test_median_of_few_points_settles():
    # Made-up positions almost on one line, where Weiszfeld's steps alone need over 100,000 rounds.
    lon, lat = np.radians([(0.0, 0.0), (0.1, 0.001), (0.3, 0.0), (0.02, 0.0001)]).T
    points = np.c_[np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    found = kerbs._local_median(points, points.sum(axis=0), tolerance_m=0.01, max_rounds=100)
    distances = [sum(np.linalg.norm(p - q) for q in points) for p in (found, *points)]
    assert distances[0] <= min(distances[1:]) * (1 + 1e-5)
