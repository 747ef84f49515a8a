"""Day-bucketed sequence windows against a plain sort in pandas."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from kerbside.functions import times
from kerbside.operators import visits
from kerbside.operators.sequences import number_sessions, with_previous


def _made_up_reports(n=400, seed=3):
    # Made-up at-stop delay rows for a few vehicles and stops, crossing midnight.
    rnd = random.Random(seed)
    start = dt.datetime(2028, 1, 1, 22, 0, 0)
    rows = []
    for i in range(n):
        veh = f"V{rnd.randint(1, 3)}"
        stop = f"S{rnd.randint(1, 4)}"
        ts = start + dt.timedelta(seconds=rnd.randint(0, 6 * 3600))
        rows.append((f"R{i}", ts, veh, stop, "L1", rnd.randint(-100, 600)))
    rows.append(rows[0])  # an exact repeat
    return rows


def _frame(spark, rows):
    df = spark.createDataFrame(
        [(r, t.isoformat(sep=" "), v, s, line, d) for r, t, v, s, line, d in rows],
        "RecordId string, t string, vehicle_ref string, BusStopId string, BusLineId string, DelaySeconds bigint",
    )
    return df.select(
        "RecordId", F.col("t").cast("timestamp_ntz").alias("RecordDateTime"), "vehicle_ref", "BusStopId",
        "BusLineId", "DelaySeconds",
    )


def test_with_previous_matches_sorted_lag(spark):
    rows = sorted(set(_made_up_reports()))
    df = _frame(spark, rows).withColumn("_day", F.to_date("RecordDateTime"))
    out = with_previous(df, ["vehicle_ref"], ["RecordDateTime", "RecordId"], ["RecordId"], "_day")
    got = {r["RecordId"]: r["_prev_RecordId"] for r in out.collect()}
    expected = {}
    for veh in {r[2] for r in rows}:
        seq = sorted((r for r in rows if r[2] == veh), key=lambda r: (r[1], r[0]))
        prev = None
        for r in seq:
            expected[r[0]] = prev
            prev = r[0]
    assert got == expected


def test_sessions_match_brute_force(spark):
    rows = sorted(set(_made_up_reports()))
    df = _frame(spark, rows).withColumn("_day", F.to_date("RecordDateTime"))
    keys, order = ["vehicle_ref", "BusStopId"], ["RecordDateTime", "RecordId"]
    df = with_previous(df, keys, order, ["RecordDateTime"], "_day")
    gap = times.seconds_between("_prev_RecordDateTime", "RecordDateTime")
    new = F.col("_prev_RecordDateTime").isNull() | (gap > 600)
    got = {r["RecordId"]: r["_session"] for r in number_sessions(df, keys, order, "_day", new).collect()}
    expected = {}
    for key in {(r[2], r[3]) for r in rows}:
        seq = sorted((r for r in rows if (r[2], r[3]) == key), key=lambda r: (r[1], r[0]))
        session, prev = 0, None
        for r in seq:
            if prev is None or (r[1] - prev).total_seconds() > 600:
                session += 1
            expected[r[0]] = session
            prev = r[1]
    assert got == expected


def test_visits_count_waiting_bus_once(spark):
    rows = _made_up_reports()
    v = visits.visits(_frame(spark, rows))
    distinct = sorted(set(rows))
    total_reports = v.agg(F.sum("Reports")).first()[0]
    assert total_reports == len(distinct)
    # Each visit starts at a report whose predecessor at that stop is over 10 minutes earlier.
    starts = set()
    for key in {(r[2], r[3]) for r in distinct}:
        seq = sorted(r[1] for r in distinct if (r[2], r[3]) == key)
        starts |= {(key[0], key[1], t) for i, t in enumerate(seq) if i == 0 or (t - seq[i - 1]).total_seconds() > 600}
    assert {(r["vehicle_ref"], r["BusStopId"], r["ArrivalDateTime"]) for r in v.collect()} == starts


def test_headways_and_bunching(spark):
    base = dt.datetime(2028, 1, 1, 23, 59, 0)
    # Made-up visits: two buses 30 s apart across midnight, then one 20 minutes later.
    vrows = [("V1", "S1", "L1", base), ("V2", "S1", "L1", base + dt.timedelta(seconds=90)),
             ("V3", "S1", "L1", base + dt.timedelta(seconds=1290))]
    vdf = spark.createDataFrame(
        [(a, b, c, t.isoformat(sep=" ")) for a, b, c, t in vrows],
        "vehicle_ref string, BusStopId string, BusLineId string, t string",
    ).select("vehicle_ref", "BusStopId", "BusLineId", F.col("t").cast("timestamp_ntz").alias("ArrivalDateTime"))
    h = sorted((r["vehicle_ref"], r["PrevVehicleRef"], r["HeadwaySeconds"]) for r in visits.stop_headways(vdf).collect())
    assert h == [("V2", "V1", 90), ("V3", "V2", 1200)]
    assert visits.bunching_events(visits.stop_headways(vdf), 100).first()["Events"] == 1
