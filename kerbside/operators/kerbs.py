"""Stops that share a physical kerb, and robust stop locations.

Near pairs are found with a 3-D grid on the sphere instead of comparing
every stop with every other: each point is placed in a cube of side
``radius`` in Earth-centred coordinates (metres). Points within
``radius`` along the surface are within ``radius`` as a chord, so they lie
in the same or a neighbouring cube; one side is expanded to its 27
neighbouring cubes and equi-joined on the cube. This works at the poles
and across the antimeridian alike.
"""

from __future__ import annotations

import itertools
import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside._shipping import ship_by_value
from kerbside.functions import geo
from kerbside.operators.joins import broadcast_if_small, join_null_safe

ship_by_value(__name__)

log = logging.getLogger("kerbside")

NEIGHBOUR_OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))


def _with_cell(df: DataFrame, point: str, radius_m: float, prefix: str) -> DataFrame:
    x, y, z = geo.unit_vector(point)
    scale = geo.EARTH_RADIUS_M / radius_m
    return df.withColumns(
        {
            f"{prefix}cx": F.floor(x * scale),
            f"{prefix}cy": F.floor(y * scale),
            f"{prefix}cz": F.floor(z * scale),
        }
    )


def near_pairs(points: DataFrame, radius_m: float, id_col: str = "BusStopId", point: str = "BusStopLocation") -> DataFrame:
    """Pairs (a, b) with a < b by ``id_col`` whose points are at most ``radius_m`` apart.

    ``points`` has one row per id with a non-NULL point; other columns are
    carried with suffixes ``_a`` and ``_b``.
    """
    cols = points.columns
    a = _with_cell(points.select(*[F.col(c).alias(f"{c}_a") for c in cols]), f"{point}_a", radius_m, "a")
    b = _with_cell(points.select(*[F.col(c).alias(f"{c}_b") for c in cols]), f"{point}_b", radius_m, "b")
    offsets = F.array(*[F.array(F.lit(i), F.lit(j), F.lit(k)) for i, j, k in NEIGHBOUR_OFFSETS])
    a = a.withColumn("_off", F.explode(offsets)).select(
        "*",
        (F.col("acx") + F.col("_off")[0]).alias("_cx"),
        (F.col("acy") + F.col("_off")[1]).alias("_cy"),
        (F.col("acz") + F.col("_off")[2]).alias("_cz"),
    )
    joined = a.join(
        b,
        (F.col("_cx") == F.col("bcx")) & (F.col("_cy") == F.col("bcy")) & (F.col("_cz") == F.col("bcz"))
        & (F.col(f"{id_col}_a") < F.col(f"{id_col}_b")),
    )
    joined = joined.withColumn("DistanceM", geo.distance_m(f"{point}_a", f"{point}_b"))
    keep = [f"{c}_a" for c in cols] + [f"{c}_b" for c in cols] + ["DistanceM"]
    return joined.where(F.col("DistanceM") <= radius_m).select(*keep)


def located_stops(stops: DataFrame) -> DataFrame:
    return stops.where(F.col("BusStopLocation").isNotNull()).select(
        "BusStopId", "BusLineId", "BusStopName", "BusStopLocation"
    )


def shared_kerb_stops(stops: DataFrame, radius_m: float = 30.0) -> DataFrame:
    """Pairs of stops of different lines within ``radius_m`` of each other."""
    pairs = near_pairs(located_stops(stops), radius_m)
    pairs = pairs.where(F.col("BusLineId_a") != F.col("BusLineId_b"))
    return pairs.select(
        F.col("BusStopId_a").alias("StopA"),
        F.col("BusStopId_b").alias("StopB"),
        F.col("BusLineId_a").alias("LineA"),
        F.col("BusLineId_b").alias("LineB"),
        F.col("BusStopName_a").alias("NameA"),
        F.col("BusStopName_b").alias("NameB"),
        "DistanceM",
    )


def connected_components(nodes: DataFrame, edges: DataFrame, materialize) -> DataFrame:
    """Label each node with the smallest node id of its connected component.

    ``nodes`` has ``id``; ``edges`` has ``src``, ``dst`` (either direction).
    Each round every node takes the smallest label among itself and its
    neighbours (one join and one aggregation), and then the label of its
    label (pointer jumping), which shortens long chains. Rounds stop when
    no label changes; each round's labels are materialised to cut lineage.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = materialize(both.distinct())
    labels = materialize(nodes.select("id", F.col("id").alias("label")))
    while True:
        from_neighbours = both.join(labels.withColumnRenamed("id", "src"), "src").groupBy("dst").agg(
            F.min("label").alias("_nl")
        )
        stepped = labels.join(from_neighbours.withColumnRenamed("dst", "id"), "id", "left").select(
            "id", F.least("label", F.coalesce("_nl", "label")).alias("label")
        )
        jumped = stepped.join(
            stepped.select(F.col("id").alias("label"), F.col("label").alias("_ll")), "label", "left"
        ).select("id", F.least("label", F.coalesce("_ll", "label")).alias("label"))
        jumped = materialize(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "id").where(
            F.col("label") != F.col("_old")
        ).limit(1).count()
        labels = jumped
        if not changed:
            return labels


def kerb_components(stops: DataFrame, materialize, radius_m: float = 25.0) -> DataFrame:
    """Group located stops into kerbs: linked within ``radius_m``, transitively."""
    nodes = located_stops(stops).groupBy("BusStopId").agg(F.min("BusStopLocation").alias("BusStopLocation"))
    nodes = materialize(nodes)
    pairs = near_pairs(nodes, radius_m).select(F.col("BusStopId_a").alias("src"), F.col("BusStopId_b").alias("dst"))
    labels = connected_components(nodes.select(F.col("BusStopId").alias("id")), pairs, materialize)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("ComponentSize"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("BusStopId"), F.col("label").alias("ComponentId"), "ComponentSize"
    )


# ---------------------------------------------------------------- geometric median

MIN_WEIGHT_DISTANCE_M = 1e-3

# Points pull an estimate with force 1 each. Where what is left of it is at most this
# part of their number, the summed distance is within 0.001% of the smallest.
SETTLED_PULL = 5e-6

# Groups with at most this many points are solved inside one task.
LOCAL_MAX_POINTS = 200_000

# Executor-side code uses plain constants, not the package's modules.
_EARTH_RADIUS_M = float(geo.EARTH_RADIUS_M)


def _distances(vectors: np.ndarray, at: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Summed distance of the points from ``at``, and where to look for a smaller one, best guess first.

    There is nowhere to look where the pull of the points shows that the sum is smallest.
    """
    along = vectors @ at
    flat = vectors - along[:, None] * at
    sine = np.sqrt((flat * flat).sum(axis=1))
    dist = np.arctan2(sine, along) * _EARTH_RADIUS_M
    away = dist > MIN_WEIGHT_DISTANCE_M
    weight, towards = 1.0 / dist[away], flat[away] / sine[away, None]
    pull = towards.sum(axis=0)
    force, held = np.linalg.norm(pull), len(vectors) - len(weight)
    if force <= held + SETTLED_PULL * len(vectors):
        return dist.sum(), []
    pull *= 1 - held / force
    total = weight.sum()
    bend = total * (np.eye(3) + np.outer(at, at)) - (towards * weight[:, None]).T @ towards
    newton = np.linalg.lstsq(bend, pull, rcond=1e-9)[0]
    steps = [at + step / _EARTH_RADIUS_M for step in (newton, newton / 8, pull / total)]
    return dist.sum(), [vectors[dist.argmin()], *[x / np.linalg.norm(x) for x in steps]]


def _local_median(vectors: np.ndarray, start: np.ndarray, tolerance_m: float, max_rounds: int) -> np.ndarray:
    """The median of one group: the nearest point, Newton's step or Weiszfeld's, whichever first lowers the sum.

    Weiszfeld's steps alone take very many rounds where the median is one of a few points.
    """
    est = start / np.linalg.norm(start)
    total, ahead = _distances(vectors, est)
    tried = set()
    for _ in range(max_rounds):
        for i, nxt in enumerate(ahead):
            if i == 0:
                if nxt.tobytes() in tried:
                    continue
                tried.add(nxt.tobytes())
            smaller, beyond = _distances(vectors, nxt)
            if smaller < total:
                break
        else:
            return est
        moved = np.linalg.norm(nxt - est) * _EARTH_RADIUS_M
        est, total, ahead = nxt, smaller, beyond
        if i and moved < tolerance_m:
            return est
    raise RuntimeError(f"a median still moves after {max_rounds} rounds")


def _local_median_fn(keys: list[str], tolerance_m: float, max_rounds: int):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        vectors = pdf[["px", "py", "pz"]].to_numpy(dtype=float)
        start = pdf[["ex", "ey", "ez"]].iloc[0].to_numpy(dtype=float)
        est = _local_median(vectors, start, tolerance_m, max_rounds)
        row = {k: [pdf[k].iloc[0]] for k in keys}
        row.update({"ex": [est[0]], "ey": [est[1]], "ez": [est[2]]})
        return pd.DataFrame(row)

    return solve


def geometric_median_split(
    points: DataFrame, keys: list[str], start: DataFrame, materialize,
    tolerance_m: float = 0.01, max_rounds: int = 100_000, local_max_points: int = LOCAL_MAX_POINTS,
) -> DataFrame:
    """Geometric median per group, split by group size.

    ``start`` has ``keys``, ``Location`` and ``Points`` (the group's point
    count). Groups of at most ``local_max_points`` points are solved in one
    ``applyInPandas`` pass, one group per call, since their size is known
    to fit a task. Larger groups are solved by the distributed rounds of
    :func:`geometric_median`, which never gathers a group in one place.
    """
    small_keys = start.where(F.col("Points") <= local_max_points).select(*keys)
    large = start.where(F.col("Points") > local_max_points)
    x, y, z = geo.unit_vector("VehicleLocation")
    ex, ey, ez = geo.unit_vector("Location")
    small_pts = join_null_safe(points, small_keys, keys, "left_semi")
    small_pts = small_pts.select(*keys, x.alias("px"), y.alias("py"), z.alias("pz"))
    small_pts = join_null_safe(small_pts, start.select(*keys, ex.alias("ex"), ey.alias("ey"), ez.alias("ez")), keys)
    schema = ", ".join(f"`{k}` {t}" for k, t in start.select(*keys).dtypes) + ", ex double, ey double, ez double"
    # The solve is CPU-bound Python: fix the task count so adaptive
    # execution does not fold the (small) input into a few tasks.
    spark = points.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    small_pts = small_pts.repartition(tasks, *keys)
    solved = small_pts.groupBy(*keys).applyInPandas(_local_median_fn(keys, tolerance_m, max_rounds), schema)
    solved = solved.select(*keys, geo.point_from_vector("ex", "ey", "ez").alias("Location"))
    if large.limit(1).count() == 0:
        return solved
    large_pts = join_null_safe(points, large.select(*keys), keys, "left_semi")
    big = geometric_median(large_pts, keys, large.select(*keys, "Location"), materialize, tolerance_m)
    return solved.unionByName(big)


def geometric_median(
    points: DataFrame, keys: list[str], start: DataFrame, materialize,
    tolerance_m: float = 0.01, max_rounds: int = 100_000,
) -> DataFrame:
    """Per group, the point minimising the summed great-circle distance to its points.

    Weiszfeld's iteration on the unit sphere: the next estimate is the
    direction of the points' unit vectors weighted by 1 / distance to the
    current estimate. ``points`` has ``keys`` and ``VehicleLocation``
    (repeats count); ``start`` has ``keys`` and a starting ``Location``.
    Each round is one broadcast join of the per-group estimates (size
    checked) and one partial aggregation, so a group with very many
    points is summed in every task before the shuffle. Rounds stop when
    no estimate moves more than ``tolerance_m``.
    """
    x, y, z = geo.unit_vector("VehicleLocation")
    pts = materialize(points.select(*keys, x.alias("px"), y.alias("py"), z.alias("pz")))
    ex, ey, ez = geo.unit_vector("Location")
    est = materialize(start.select(*keys, ex.alias("ex"), ey.alias("ey"), ez.alias("ez")))
    small_enough = broadcast_if_small(est) is not est  # the group count never changes
    for i in range(max_rounds):
        joined = join_null_safe(pts, F.broadcast(est) if small_enough else est, keys)
        dot = F.col("px") * F.col("ex") + F.col("py") * F.col("ey") + F.col("pz") * F.col("ez")
        cx = F.col("py") * F.col("ez") - F.col("pz") * F.col("ey")
        cy = F.col("pz") * F.col("ex") - F.col("px") * F.col("ez")
        cz = F.col("px") * F.col("ey") - F.col("py") * F.col("ex")
        dist = F.atan2(F.sqrt(cx * cx + cy * cy + cz * cz), dot) * geo.EARTH_RADIUS_M
        w = 1.0 / F.greatest(dist, F.lit(MIN_WEIGHT_DISTANCE_M))
        sums = joined.groupBy(*keys).agg(
            F.sum(w * F.col("px")).alias("sx"), F.sum(w * F.col("py")).alias("sy"), F.sum(w * F.col("pz")).alias("sz")
        )
        norm = F.sqrt(F.col("sx") ** 2 + F.col("sy") ** 2 + F.col("sz") ** 2)
        nxt = sums.select(*keys, (F.col("sx") / norm).alias("ex"), (F.col("sy") / norm).alias("ey"), (F.col("sz") / norm).alias("ez"))
        nxt = materialize(nxt)
        moved = join_null_safe(nxt, est.select(*keys, *[F.col(c).alias(f"_o{c}") for c in ("ex", "ey", "ez")]), keys)
        chord = F.sqrt(
            (F.col("ex") - F.col("_oex")) ** 2 + (F.col("ey") - F.col("_oey")) ** 2 + (F.col("ez") - F.col("_oez")) ** 2
        ) * geo.EARTH_RADIUS_M
        worst = moved.agg(F.max(chord)).first()[0]
        est = nxt
        if worst is None or worst < tolerance_m:
            log.info("geometric median converged after %d rounds", i + 1)
            return est.select(*keys, geo.point_from_vector("ex", "ey", "ez").alias("Location"))
    raise RuntimeError(f"a median still moves after {max_rounds} rounds")
