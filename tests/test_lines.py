"""Stop order along a line, delay by stop along a line, delay propagation, on built trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kerbside.operators import lines, visits


def _trip_rows(spark):
    # Made-up trips: two vehicles run S1 -> S2 -> S3 on line L, a minute apart per stop.
    rows = []
    for day in (1, 2):
        for v, offset in (("V1", 0), ("V2", 30)):
            start = dt.datetime(2028, 1, day, 8, offset, 0)
            for i, stop in enumerate(["S1", "S2", "S3"]):
                rows.append((v, "L", stop, f"name {stop}", "at stop", start + dt.timedelta(minutes=i), 60 * i + day))
    df = spark.createDataFrame(
        [(v, line, s, n, st, t.isoformat(sep=" "), d) for v, line, s, n, st, t, d in rows],
        "vehicle_ref string, BusLineId string, BusStopId string, BusStopName string, BusStatus string, t string, "
        "DelaySeconds bigint",
    )
    return df.withColumn("RecordDateTime", F.col("t").cast("timestamp_ntz")).drop("t")


def test_stop_order_and_profile(spark):
    rows = _trip_rows(spark)
    trips = visits.trip_reports(rows)
    order = lines.stop_order_along_line(trips, rows)
    got = [(r["StopOrder"], r["BusStopId"], r["Trips"]) for r in order.orderBy("StopOrder").collect()]
    assert got == [(1, "S1", 4), (2, "S2", 4), (3, "S3", 4)]
    profile = lines.stop_delay_profile(order, rows)
    by_stop = {r["BusStopId"]: (r["StopOrder"], r["AverageDelay"], r["Reports"]) for r in profile.collect()}
    assert by_stop == {"S1": (1, 1.5, 4), "S2": (2, 61.5, 4), "S3": (3, 121.5, 4)}


def test_delay_propagation_slope(spark):
    rows = _trip_rows(spark)
    v = visits.visits(rows)
    out = lines.delay_propagation(v).first()
    # Each next stop adds exactly 60 s to the previous stop's delay.
    assert out["Pairs"] == 8 and abs(out["CarryOver"] - 1.0) < 1e-9 and abs(out["MeanDelayChange"] - 60.0) < 1e-9


def test_propagation_of_delays_that_never_change(spark):
    rows = [("V", f"2028-01-01 08:0{i}:00", "L", f"S{i}", 60) for i in range(4)]
    visits = spark.createDataFrame(rows, "vehicle_ref string, t string, BusLineId string, BusStopId string, DelaySeconds long")
    visits = visits.selectExpr("*", "cast(t as timestamp_ntz) ArrivalDateTime")
    (row,) = lines.delay_propagation(visits).collect()
    assert (row.Pairs, row.CarryOver, row.Correlation, row.MeanDelayChange) == (3, None, None, 0.0)
