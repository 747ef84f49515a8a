"""Column expressions: schedule repair, time parsing, keys, names, centroids."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kerbside.functions import geo, times
from kerbside.functions.keys import surrogate_key
from kerbside.operators import cleaning

# Made-up recorded times, timetable clocks and the full times they stand for.
REPAIR_CASES = [
    ("2028-02-28 09:15:00", "09:12:30", "2028-02-28 09:12:30"),
    ("2028-02-28 23:58:10", "00:04:00", "2028-02-29 00:04:00"),
    ("2028-02-29 23:41:00", "24:10:00", "2028-03-01 00:10:00"),
    ("2028-03-01 00:07:45", "23:55:00", "2028-02-29 23:55:00"),
    ("2028-03-01 01:30:00", "25:20:00", "2028-03-01 01:20:00"),
    ("2028-12-31 22:00:00", "26:45:00", "2029-01-01 02:45:00"),
]

EXTRA_CASES_12 = [
    ("2023-04-11 20:00:00", "08:00:00", "2023-04-11 08:00:00"),
    ("2023-04-11 20:00:00", "07:59:59", "2023-04-12 07:59:59"),
    ("2023-04-11 20:00:00", "32:00:00", "2023-04-12 08:00:00"),
    ("2023-04-11 20:00:00", "32:00:01", "2023-04-11 08:00:01"),
    ("2023-04-11 20:00:00", "72:00:00", "2023-04-13 00:00:00"),
    ("junk", "01:00:00", None),
    ("2023-04-11T20:00:00", "18:00:00", "2023-04-11 18:00:00"),
    ("2023-04-11 20:00:00", "--:--:--", None),
    ("2023-04-11 20:00:00", "9999999999:00:00", None),
    ("2023-04-11 20:00:00", "9000000000000000:00:00", None),
    ("2023-04-11 20:00:00", "9" * 40 + ":00:00", None),
    ("2023-04-11 20:00:00", "69922535:59:59", "9999-12-30 23:59:59"),
    ("2023-04-11 20:00:00", "80000000:00:00", None),
    ("2023-04-11 20:00:00", "18:00:00\n", None),
    ("2023-04-11 20:00:00\n", "18:00:00", None),
]


def _repair(spark, rows, tolerance):
    df = spark.createDataFrame(
        [(r, s) for r, s, _ in rows], "recorded_at_time string, scheduled_arrival_time string"
    )
    out = cleaning.clean_bus_records(df, tolerance).collect()
    return [r["scheduled_arrival_time"] for r in out]


@pytest.mark.parametrize("tolerance", [12, 7])
def test_reference_schedule_cases(spark, tolerance):
    assert _repair(spark, REPAIR_CASES, tolerance) == [e for _, _, e in REPAIR_CASES]


def test_extra_schedule_cases(spark):
    assert _repair(spark, EXTRA_CASES_12, 12) == [e for _, _, e in EXTRA_CASES_12]


def test_shift_names(spark):
    df = spark.createDataFrame(
        [("2023-04-11 20:00:00", "03:00:00"), ("2023-04-12 02:00:00", "23:00:00"),
         ("2023-04-12 02:00:00", "01:00:00"), ("bad", "01:00:00")],
        "recorded_at_time string, scheduled_arrival_time string",
    )
    shifts = [r["Shift"] for r in cleaning.repair_scheduled_time(df).collect()]
    assert shifts == ["forward", "back", "none", None]


def test_parse_report_time_and_clock(spark):
    df = spark.createDataFrame(
        [("2028-01-01 08:15:29", "27:15:00"), ("2028-01-01T08:15:29", "5:00:00"),
         ("0000-00-00 00:00:00", "10:61:00"), ("2028-02-30 01:00:00", "--:--:--"),
         ("2028-01-01", "1:2:3"), (None, None)],
        "t string, c string",
    )
    out = df.select(times.parse_report_time("t").cast("string").alias("t"), times.clock_seconds("c").alias("c")).collect()
    assert [r["t"] for r in out] == ["2028-01-01 08:15:29", "2028-01-01 08:15:29", None, None, None, None]
    assert [r["c"] for r in out] == [98100, 18000, None, None, None, None]


def test_surrogate_key(spark):
    df = spark.createDataFrame(
        [("B8", 0, "95 ST", "BROWNSVILLE"), ("a", None, "b", None), ("a", None, None, "b")],
        "n string, d bigint, o string, t string",
    )
    keys = [r[0] for r in df.select(surrogate_key("n", "d", "o", "t")).collect()]
    assert keys[0] == "5277ae8ebee1dacc3bbc4bdf273c02cf"
    assert keys[1] != keys[2]


def test_weekday_and_month_names(spark):
    df = spark.createDataFrame([(0,), (8,), (-1,), (None,), (1,), (7,)], "n int")
    assert [r[0] for r in df.select(times.weekday_name("n")).collect()] == [None, None, None, None, "Sun", "Sat"]
    d = spark.createDataFrame([("2028-03-01",)], "d string").select(F.col("d").cast("date").alias("d"))
    assert d.select(times.month_name("d")).first()[0] == "Mar"


def test_hour_and_period_start_are_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2028-03-12 02:30:00",)], "t string").select(
            times.parse_report_time("t").alias("t")
        )
        row = df.select(
            times.hour_start("t").cast("string").alias("h"),
            times.period_start("t", "week").alias("w"),
            times.seconds_between(F.col("t"), F.col("t") + F.expr("INTERVAL 1 HOUR")).alias("s"),
        ).first()
        assert row["h"] == "2028-03-12 02:00:00"
        assert str(row["w"]) == "2028-03-12"
        assert row["s"] == 3600
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def _centroid(spark, points):
    df = spark.createDataFrame(points, "lon double, lat double").select(geo.point("lon", "lat").alias("p"))
    sums = df.agg(*geo.centroid_sums("p"))
    return sums.select(geo.point_from_vector("_cx", "_cy", "_cz").alias("c")).first()["c"]


def test_centroid_across_antimeridian(spark):
    c = _centroid(spark, [(179.0, 0.0), (-179.0, 0.0)])
    assert abs(abs(c["lon"]) - 180.0) < 1e-9 and abs(c["lat"]) < 1e-9


def test_centroid_on_sphere(spark):
    c = _centroid(spark, [(0.0, 60.0), (90.0, 60.0)])
    assert round(c["lon"], 6) == 45.0 and round(c["lat"], 6) == 67.792346


def test_point_validity(spark):
    df = spark.createDataFrame([(1.0, 95.0), (0.0, 0.0), (None, 1.0)], "lon double, lat double")
    out = [r[0] for r in df.select(geo.point("lon", "lat")).collect()]
    assert out[0] is None and out[1] is not None and out[2] is None
