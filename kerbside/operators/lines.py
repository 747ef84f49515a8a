"""Line structure from vehicle movements: stop order and delay propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions import times
from kerbside.operators.sequences import with_previous

TRIP_GAP_S = 1800


def stop_order_along_line(trip_rows: DataFrame, delays: DataFrame) -> DataFrame:
    """Order of stops along each line, from where they fall within vehicle trips.

    ``trip_rows`` are staged at-stop reports numbered into trips
    (``vehicle_ref``, ``_session``). Within a trip each stop's position is
    the rank of its first report, scaled to [0, 1]; a line's stops are
    ordered by their mean position over trips. Each stop also gets its
    mean delay, for plotting delay along the line. Trips are grouped per
    (vehicle, trip), so no group spans more than one trip.
    """
    at_stop = trip_rows.where(F.col("BusStatus") == "at stop")
    firsts = at_stop.groupBy("vehicle_ref", "_session", "BusLineId", "BusStopId", "BusStopName").agg(
        F.min("RecordDateTime").alias("_first")
    )
    w = Window.partitionBy("vehicle_ref", "_session").orderBy("_first", "BusStopId")
    ranked = firsts.withColumn("_rank", F.row_number().over(w)).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("vehicle_ref", "_session"))
    )
    ranked = ranked.where(F.col("_n") > 1).withColumn(
        "_pos", (F.col("_rank") - 1) / (F.col("_n") - 1)
    )
    per_stop = ranked.groupBy("BusLineId", "BusStopId", "BusStopName").agg(
        F.avg("_pos").alias("MeanPosition"),
        F.count(F.lit(1)).alias("Trips"),
    )
    delay = delays.groupBy("BusStopId").agg(F.avg("DelaySeconds").alias("AverageDelay"))
    out = per_stop.join(delay, "BusStopId", "left")
    wl = Window.partitionBy("BusLineId").orderBy("MeanPosition", "BusStopId")
    out = out.withColumn("StopOrder", F.row_number().over(wl).cast("bigint"))
    return out.select(
        "BusLineId", "StopOrder", "BusStopId", "BusStopName", "MeanPosition", "Trips", "AverageDelay"
    )


def delay_propagation(visit_rows: DataFrame, gap_s: int = TRIP_GAP_S) -> DataFrame:
    """How a delay at one stop carries to the next stop of the same trip, per line.

    Consecutive visits of a vehicle on the same line, at different stops
    and at most ``gap_s`` apart, form (earlier delay, later delay) pairs.
    Per line: the number of pairs, the least-squares slope of the later
    delay on the earlier one (1 means delays carry over in full), their
    correlation (NULL where either delay never changes) and the mean change
    in delay from one stop to the next. All are aggregates of sums, computed in one pass.
    """
    v = visit_rows.withColumn("_day", F.to_date("ArrivalDateTime"))
    carry = ["ArrivalDateTime", "BusLineId", "BusStopId", "DelaySeconds"]
    v = with_previous(v, ["vehicle_ref"], ["ArrivalDateTime", "BusStopId"], carry, "_day")
    gap = times.seconds_between("_prev_ArrivalDateTime", "ArrivalDateTime")
    pairs = v.where(
        F.col("_prev_ArrivalDateTime").isNotNull()
        & (F.col("_prev_BusLineId") == F.col("BusLineId"))
        & (F.col("_prev_BusStopId") != F.col("BusStopId"))
        & (gap <= gap_s)
    ).select(
        "BusLineId",
        F.col("_prev_DelaySeconds").cast("double").alias("x"),
        F.col("DelaySeconds").cast("double").alias("y"),
    )
    out = pairs.groupBy("BusLineId").agg(
        F.count(F.lit(1)).alias("Pairs"),
        F.covar_pop("x", "y").alias("_cov"),
        F.var_pop("x").alias("_varx"),
        F.var_pop("y").alias("_vary"),
        F.avg(F.col("y") - F.col("x")).alias("MeanDelayChange"),
    )
    spread = F.sqrt("_varx") * F.sqrt("_vary")
    return out.select(
        "BusLineId",
        "Pairs",
        F.when(F.col("_varx") > 0, F.col("_cov") / F.col("_varx")).alias("CarryOver"),
        F.when(spread > 0, F.col("_cov") / spread).alias("Correlation"),
        "MeanDelayChange",
    )


def segment_running_times(trip_visits: DataFrame) -> DataFrame:
    """Time between successive stops of a trip and where buses lose time, per line, stop pair and hour.

    ``trip_visits`` are visits with the number of their trip (``_trip``). A run
    leads from a visit to the next one of the same trip, if that is at
    another stop. Windows hold one trip of one vehicle.
    """
    trip = Window.partitionBy("vehicle_ref", "_trip").orderBy("ArrivalDateTime", "BusStopId")
    following = {c: F.lead(c).over(trip) for c in ("BusStopId", "ArrivalDateTime", "DelaySeconds")}
    runs = trip_visits.withColumns({f"_next_{c}": value for c, value in following.items()}).where("_next_BusStopId <> BusStopId")
    seconds = times.seconds_between("ArrivalDateTime", "_next_ArrivalDateTime")
    return runs.groupBy(
        "BusLineId", F.col("BusStopId").alias("FromStopId"), F.col("_next_BusStopId").alias("ToStopId"),
        F.hour("ArrivalDateTime").cast("bigint").alias("HourOfDay"),
    ).agg(
        F.count(F.lit(1)).alias("Runs"),
        F.percentile(seconds, 0.5).alias("MedianSeconds"),
        F.percentile(seconds, 0.9).alias("P90Seconds"),
        F.avg(F.col("_next_DelaySeconds") - F.col("DelaySeconds")).alias("MeanDelayChange"),
    )


def stop_delay_profile(order: DataFrame, delays: DataFrame) -> DataFrame:
    """Mean delay per month at each stop of a line, in the stop's order along the line.

    ``order`` is the output of :func:`stop_order_along_line` (one row per
    line and stop); the monthly per-stop aggregates are joined to it, both
    sides being one row per stop (and month), so no report row is shuffled
    more than once.
    """
    monthly = delays.groupBy(
        "BusLineId", "BusStopId", F.trunc(F.to_date("RecordDateTime"), "month").alias("DateMonth")
    ).agg(F.avg("DelaySeconds").alias("AverageDelay"), F.count(F.lit(1)).alias("Reports"))
    out = monthly.join(order.select("BusLineId", "BusStopId", "StopOrder", "BusStopName"), ["BusLineId", "BusStopId"])
    return out.select("BusLineId", "DateMonth", "StopOrder", "BusStopId", "BusStopName", "AverageDelay", "Reports")
