"""Jobs over stop locations: shared kerbs, kerb components, robust locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions import geo
from kerbside.operators import kerbs, stops
from kerbside.operators.joins import join_null_safe
from kerbside.plans import model
from kerbside.plans.warehouse import materialize


def shared_kerb_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of stops of different lines within 30 m: likely one physical kerb."""
    return kerbs.shared_kerb_stops(materialize(model.stop_rows(spark, data_dir)), 30.0)


def kerb_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops grouped into kerbs linked within 25 m, transitively."""
    return kerbs.kerb_components(materialize(model.stop_rows(spark, data_dir)), materialize, 25.0)


def robust_stop_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stop's geometric median of at-stop vehicle positions, with its point count."""
    stg = model.staged_reports(spark, data_dir)
    keys = stops.STOP_KEY
    pts = materialize(stops.at_stop_points(stg).select(*keys, "VehicleLocation"))
    # The centroid of the same points (the stop table's location) is the start.
    start = pts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("Points"),
        F.min("VehicleLocation").alias("_any"),
        *geo.centroid_sums("VehicleLocation"),
    ).select(
        *keys,
        F.coalesce(geo.point_from_vector("_cx", "_cy", "_cz"), F.col("_any")).alias("Location"),
        "Points",
    )
    start = materialize(start)
    median = kerbs.geometric_median_split(pts, keys, start.select(*keys, "Location", "Points"), materialize)
    out = join_null_safe(median, start.select(*keys, "Points"), keys)
    return out.select(
        "BusStopId", "BusLineId", "Points",
        F.col("Location.lon").alias("MedianLon"), F.col("Location.lat").alias("MedianLat"),
    )
