"""Predictions, running times, the dashboard page and the fact check, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from kerbside.operators import lines, predictions, reports
from kerbside.plans import model, trips

START = dt.datetime(2028, 1, 1, 23, 0)


def mean(values):
    return sum(values) / len(values) if values else None


def test_prediction_accuracy_equals_brute_force(spark):
    # Made-up reports of three vehicles around midnight.
    rng = random.Random(4)
    rows = []
    for _ in range(600):
        at = START + dt.timedelta(seconds=rng.randrange(0, 9000, 30))
        status = rng.choice(["at stop", "approaching", "At Stop", None])
        expected = rng.choice([None, at + dt.timedelta(seconds=rng.randrange(0, 900))])
        rows.append((rng.choice(["v1", "v2", "v3", None]), rng.choice("ST"), rng.choice("LM"), status, rng.choice([at, at, at, None]), expected))
    rows += rows[:50]
    rows += [("v9", "S", "L", "approaching", START, START), ("v9", "S", "L", "at stop", START + dt.timedelta(minutes=30), None)]
    rows += [("v8", "S", "L", "approaching", START, START), ("v8", "S", "L", "at stop", START + dt.timedelta(seconds=1801), None)]
    found = predictions.prediction_accuracy(spark.createDataFrame(rows, (
        "vehicle_ref string, BusStopId string, BusLineId string, BusStatus string, RecordDateTime timestamp_ntz, ExpectedArrivalDateTime timestamp_ntz"
    )))
    groups = defaultdict(list)
    for vehicle, stop, line, status, at, expected in set(rows):
        if None in (vehicle, status, at, expected) or status == "at stop":
            continue
        seen = [r[4] for r in rows if r[:2] == (vehicle, stop) and r[3] == "at stop" and r[4] and 0 <= (r[4] - at).total_seconds() <= 1800]
        groups[line, status].append((expected - min(seen)).total_seconds() if seen else None)
    expected = {}
    for key, errors in groups.items():
        arrived = [e for e in errors if e is not None]
        expected[key] = (len(errors), len(arrived), mean(arrived), mean([abs(e) for e in arrived]))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()} == expected


def test_segment_running_times(spark):
    at = lambda minute: START + dt.timedelta(minutes=minute)
    # Made-up visits: (vehicle, trip, stop, arrival, delay).
    rows = [("v", 1, "A", at(0), 0), ("v", 1, "B", at(4), 30), ("v", 1, "B", at(20), 40), ("v", 1, "C", at(25), 10), ("v", 2, "D", at(30), 0),
            ("w", 1, "A", at(1), 0), ("w", 1, "B", at(7), 60), ("w", 1, "C", at(62), 0)]
    table = spark.createDataFrame([(*r, "L") for r in rows], "vehicle_ref string, _trip long, BusStopId string, ArrivalDateTime timestamp_ntz, DelaySeconds long, BusLineId string")
    found = sorted(tuple(r)[1:] for r in lines.segment_running_times(table).collect())
    assert found == [("A", "B", 23, 2, 300.0, 348.0, 45.0), ("B", "C", 23, 2, 1800.0, 3000.0, -45.0)]


def test_a_dashboard_selection_reads_only_its_month(spark, sf0001, capsys):
    folder = tempfile.mkdtemp(prefix="kerbside-wh-")
    page = model.dashboard_page(spark, sf0001, folder)
    page.explain("formatted")
    assert "PartitionFilters: [isnotnull(DateMonth" in capsys.readouterr().out
    fact = model.fact_rows(spark, sf0001)
    chosen = fact.where("RecordDateTime >= '2028-03-01' and RecordDateTime < '2028-04-01' and BusLineDirection in (0, 1) and DayOfWeek between 2 and 6")
    rows = [r for r in chosen.collect()]
    panels = defaultdict(list)
    for r in page.orderBy("Panel", "Position").collect():
        panels[r.Panel].append(r)
    assert {name: sum(r.Reports for r in items) for name, items in panels.items()} == dict.fromkeys(["line", "weekday", "stop"], len(rows))
    assert [r.Label for r in panels["weekday"]] == [n for i, n in enumerate(["Mon", "Tue", "Wed", "Thu", "Fri"], 2) if any(r.DayOfWeek == i for r in rows)]
    for name, column in (("line", "BusLineId"), ("stop", "BusStopId")):
        delays = defaultdict(list)
        for r in rows:
            delays[r[column]].append(r.DelaySeconds)
        assert [r.ItemId for r in panels[name]] == sorted(delays, key=lambda k: (-mean(delays[k]), k))
        assert [r.Position for r in panels[name]] == list(range(1, len(delays) + 1))
    # Another selection is answered from the stored fact: no raw tables are needed.
    other = model.dashboard_page(spark, "/missing", folder, month="2028-02-01", lines=["TX1"], directions=(0,), weekdays=(1, 7))
    assert {r.Label for r in other.where("Panel = 'line'").collect()} <= {"TX1"}


def test_fact_reconciliation(spark, sf0001):
    rows = model.fact_reconciliation(spark, sf0001).collect()
    fact = {r[0]: (r[1], r[2]) for r in model.fact_rows(spark, sf0001).groupBy(F.trunc("RecordDateTime", "month")).agg(F.count("*"), F.avg("DelaySeconds")).collect()}
    assert sum(r.WithoutWeather for r in rows) > 0
    for r in rows:
        assert r.FactRows == r.Delays - r.WithoutWeather + r.ExtraCopies == fact[r.DateMonth][0]
        assert abs(r.FactMean - fact[r.DateMonth][1]) < 1e-9


def test_repeated_and_missing_weather_hours_are_told_apart(spark):
    schema = "RecordDateTime timestamp_ntz, DelaySeconds long"
    day = dt.datetime(2028, 1, 5)
    delays = [(day, 10), (day, 20), (day.replace(hour=1), 60), (day.replace(month=2), 5)]
    fact = [*delays[:2], *delays[:2]]
    found = sorted(map(tuple, reports.reconcile_fact(spark.createDataFrame(delays, schema), spark.createDataFrame(fact, schema)).collect()))
    assert found == [(dt.date(2028, 1, 1), 3, 1, 2, 4, 30.0, 15.0), (dt.date(2028, 2, 1), 1, 1, 0, 0, 5.0, None)]


def test_running_times_job(spark, sf0001):
    found = trips.segment_running_times(spark, sf0001)
    assert found.where("Runs < 1 or MedianSeconds < 0 or FromStopId = ToStopId").isEmpty() and not found.isEmpty()
