"""Vehicle visits at stops, headways, bunching and trips.

A visit is a run of at-stop reports of one vehicle at one stop whose
successive report times are at most ``gap`` apart; a waiting bus reports
several times in one visit. Reports are dealt out by vehicle once, with only
the columns that are needed; visits and trips follow without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import times
from kerbside.functions.keys import row_hash
from kerbside.operators.sequences import number_sessions, with_previous

VISIT_GAP_S = 600
TRIP_GAP_S = 1800


def _gap_s(prev: str, cur: str):
    return times.seconds_between(prev, cur)


def _by_vehicle(reports: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Reports with a vehicle and a time, exact repeats once, dealt out by vehicle.

    With ``columns``, only these are kept. The others still tell repeats from
    different reports, as one number (``_others``).
    """
    rows = reports.where(F.col("vehicle_ref").isNotNull() & F.col("RecordDateTime").isNotNull())
    if columns is not None:
        others = [c for c in reports.columns if c not in columns]
        rows = rows.select(*columns, row_hash(*others).alias("_others"))
    return rows.repartition("vehicle_ref").distinct()


def visit_reports(
    delays_with_vehicle: DataFrame, gap_s: int = VISIT_GAP_S, columns: list[str] | None = None
) -> DataFrame:
    """Delay rows with a vehicle, exact repeats once, numbered into visits (``_session``).

    ``columns``: those to keep (default: all).
    """
    rows = _by_vehicle(delays_with_vehicle, columns)
    rows = rows.withColumn("_day", F.to_date("RecordDateTime"))
    keys, order = ["vehicle_ref", "BusStopId"], ["RecordDateTime"]
    rows = with_previous(rows, keys, order, ["RecordDateTime"], "_day")
    new = F.col("_prev_RecordDateTime").isNull() | (_gap_s("_prev_RecordDateTime", "RecordDateTime") > gap_s)
    return number_sessions(rows, keys, order, "_day", new)


def visits(delays_with_vehicle: DataFrame, gap_s: int = VISIT_GAP_S, first_values: tuple[str, ...] = ()) -> DataFrame:
    """One row per visit: arrival (first report), its delay, last report time, report count.

    ``first_values`` are columns whose value at the first report is kept.
    """
    columns = ["vehicle_ref", "BusStopId", "BusLineId", "RecordDateTime", "DelaySeconds", *first_values]
    rows = visit_reports(delays_with_vehicle, gap_s, columns)
    first = F.struct(F.col("RecordDateTime"), F.col("DelaySeconds"))
    return rows.groupBy("vehicle_ref", "BusStopId", "BusLineId", "_session").agg(
        F.min("RecordDateTime").alias("ArrivalDateTime"),
        F.max("RecordDateTime").alias("LastDateTime"),
        F.min_by("DelaySeconds", first).alias("DelaySeconds"),
        F.count(F.lit(1)).alias("Reports"),
        *[F.min_by(c, first).alias(c) for c in first_values],
    ).drop("_session")


def first_arrival_delays(delays_with_vehicle: DataFrame, gap_s: int = VISIT_GAP_S) -> DataFrame:
    """One delay per visit, from its first at-stop report (ties: the smaller delay)."""
    return visits(delays_with_vehicle, gap_s).select(
        "vehicle_ref", "BusStopId", "BusLineId", "ArrivalDateTime", "DelaySeconds", "Reports"
    )


def stop_dwell_times(delays_with_vehicle: DataFrame, gap_s: int = VISIT_GAP_S) -> DataFrame:
    """Per stop: visits, mean and maximum dwell (last minus first report of a visit)."""
    v = visits(delays_with_vehicle, gap_s).withColumn(
        "_dwell", times.seconds_between("ArrivalDateTime", "LastDateTime")
    )
    return v.groupBy("BusStopId", "BusLineId").agg(
        F.count(F.lit(1)).alias("Visits"),
        F.avg("_dwell").alias("MeanDwellSeconds"),
        F.max("_dwell").cast("bigint").alias("MaxDwellSeconds"),
    )


def stop_headways(visit_rows: DataFrame) -> DataFrame:
    """Time between successive visits at each stop, with the previous vehicle."""
    v = visit_rows.withColumn("_day", F.to_date("ArrivalDateTime"))
    order = ["ArrivalDateTime", "vehicle_ref"]
    v = with_previous(v, ["BusStopId"], order, ["ArrivalDateTime", "vehicle_ref"], "_day")
    v = v.where(F.col("_prev_ArrivalDateTime").isNotNull())
    return v.select(
        "BusStopId",
        "ArrivalDateTime",
        "vehicle_ref",
        F.col("_prev_vehicle_ref").alias("PrevVehicleRef"),
        _gap_s("_prev_ArrivalDateTime", "ArrivalDateTime").alias("HeadwaySeconds"),
        "BusLineId",
    )


def bunching_events(headways: DataFrame, threshold_s: int = 60) -> DataFrame:
    """Per line and month: a different bus arriving at a stop within ``threshold_s``."""
    events = headways.where(
        (F.col("PrevVehicleRef") != F.col("vehicle_ref")) & (F.col("HeadwaySeconds") < threshold_s)
    )
    return events.groupBy("BusLineId", times.month_start("ArrivalDateTime").alias("DateMonth")).agg(
        F.count(F.lit(1)).alias("Events")
    )


def trip_reports(
    stg_with_vehicle: DataFrame, gap_s: int = TRIP_GAP_S, columns: list[str] | None = None
) -> DataFrame:
    """Staged reports with a vehicle, exact repeats once, numbered into trips (``_session``).

    A trip starts at a vehicle's first report, after a gap over ``gap_s``,
    or when the line changes. ``columns`` are those to keep besides vehicle,
    time and line (default: all).
    """
    if columns is not None:
        columns = ["vehicle_ref", "RecordDateTime", "BusLineId", *columns]
    rows = _by_vehicle(stg_with_vehicle, columns)
    rows = rows.withColumn("_day", F.to_date("RecordDateTime"))
    keys, order = ["vehicle_ref"], ["RecordDateTime", "BusLineId"]
    rows = with_previous(rows, keys, order, ["RecordDateTime", "BusLineId"], "_day")
    new = (
        F.col("_prev_RecordDateTime").isNull()
        | (_gap_s("_prev_RecordDateTime", "RecordDateTime") > gap_s)
        | ~F.col("_prev_BusLineId").eqNullSafe(F.col("BusLineId"))
    )
    return number_sessions(rows, keys, order, "_day", new)


def vehicle_trips(stg_with_vehicle: DataFrame, gap_s: int = TRIP_GAP_S) -> DataFrame:
    """One row per trip: first and last report time, line, reports and distinct stops."""
    rows = trip_reports(stg_with_vehicle, gap_s, ["BusStopId"])
    # A trip never changes line, so the line is part of the trip's key.
    return rows.groupBy("vehicle_ref", "_session", "BusLineId").agg(
        F.min("RecordDateTime").alias("TripStart"),
        F.max("RecordDateTime").alias("TripEnd"),
        F.count(F.lit(1)).alias("Reports"),
        F.count_distinct("BusStopId").alias("Stops"),
    ).select("vehicle_ref", "TripStart", "TripEnd", "BusLineId", "Reports", "Stops")
