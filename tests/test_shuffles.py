"""How often reports are shuffled: what a job moves must not be a multiple of its input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kerbside.operators import cleaning, learning
from kerbside.plans import analytics, trips


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("job", [
    trips.segment_running_times,
    trips.stop_delay_profile,
    trips.stop_order_along_line,
    trips.vehicle_trips,
    trips.bunching_events,
    trips.stop_headways,
    trips.delay_propagation,
])
def test_reports_are_dealt_out_by_vehicle_once(spark, sf0001, capsys, job):
    assert _plan(job(spark, sf0001), capsys).count("Exchange hashpartitioning(vehicle_ref") == 1


def test_duplicate_audit_shuffles_ids_once(spark, sf0001, capsys):
    assert _plan(analytics.duplicate_record_audit(spark, sf0001), capsys).count("Exchange") == 1


def test_dedupe_deals_more_input_out_to_more_parts(spark):
    rows = spark.createDataFrame([("a", None), ("a", None), (None, "a"), ("b", "a")], "x string, y string")
    assert sorted(map(str, cleaning.dedupe_reports(rows).collect())) == sorted(map(str, rows.distinct().collect()))
    few, many = (cleaning.dedupe_reports(rows.repartition(n)).rdd.getNumPartitions() for n in (2, 20))
    assert many == 10 * few


def test_quality_report_shuffles_no_texts(spark, sf0001, capsys):
    raw = spark.read.parquet(os.path.join(sf0001, "bus_positions.parquet"))
    exchanges = [line for line in _plan(cleaning.quality_report(raw), capsys).splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 1 and "recorded_at_time" not in exchanges[0]


def test_rates_are_joined_without_a_shuffle_of_reports(spark, capsys):
    fact = spark.range(40).select(
        (F.col("id") % 3).cast("string").alias("BusLineId"), (F.col("id") % 7).cast("string").alias("BusStopId"),
        F.lit("2028-01-01 08:00:00").cast("timestamp_ntz").alias("RecordDateTime"), F.col("id").alias("DelaySeconds"),
    )
    rates = {k: v.localCheckpoint() for k, v in learning.target_rates(fact, F.col("DelaySeconds")).items()}
    assert "SortMergeJoin" not in _plan(learning.with_rates(fact, rates), capsys)
