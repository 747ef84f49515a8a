"""Streaming jobs equal their batch counterparts and resume from checkpoints."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from kerbside.plans import model
from kerbside.streaming import reports as rs


def test_stream_equals_batch_and_restart_adds_nothing(spark, sf0001):
    src = tempfile.mkdtemp(prefix="kerbside-stream-src-")
    raw = spark.read.parquet(os.path.join(sf0001, "bus_positions.parquet"))
    # Deliver the reports as files in one folder: two batches now, one later.
    a, b, c = raw.randomSplit([0.4, 0.4, 0.2], seed=1)

    def deliver(df, tag):
        staging_dir = tempfile.mkdtemp(prefix="kerbside-stage-")
        df.repartition(2).write.mode("overwrite").parquet(os.path.join(staging_dir, "p"))
        for name in os.listdir(os.path.join(staging_dir, "p")):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(staging_dir, "p", name), os.path.join(src, f"{tag}-{name}"))

    deliver(a.union(b), "first")
    out, ckpt = tempfile.mkdtemp(prefix="kerbside-out-"), tempfile.mkdtemp(prefix="kerbside-ckpt-")
    out_dir, ckpt_dir = os.path.join(out, "t"), os.path.join(ckpt, "c")
    schema = raw.schema

    def run():
        stream = rs.report_stream(spark, src, "*.parquet", schema=schema)
        rs.run_to_files(rs.with_month(rs.delay_stream(stream)), out_dir, ckpt_dir, "DateMonth")
        return spark.read.parquet(out_dir).drop("DateMonth")

    run()
    deliver(c, "second")
    first = run()
    again = run()
    batch = model.delay_rows(spark, sf0001)
    key = lambda df: sorted(tuple(r) for r in df.select(*batch.columns).collect())
    assert key(first) == key(batch) == key(again)


def test_line_windows_equal_batch_and_resume_without_counting_twice(spark, sf0001):
    from kerbside.streaming import jobs

    folder = tempfile.mkdtemp(prefix="kerbside-wh-")
    got = jobs.streaming_line_delay_windows(spark, sf0001, folder)
    delays = model.delay_rows(spark, sf0001).where(F.col("RecordDateTime").isNotNull())
    w = F.window("RecordDateTime", "15 minutes")
    expected = delays.groupBy("BusLineId", w.start.alias("WindowStart")).agg(
        F.count(F.lit(1)).alias("Reports"), F.avg("DelaySeconds").alias("AverageDelay"))
    key = lambda df: sorted((r["BusLineId"], r["WindowStart"], r["Reports"], round(r["AverageDelay"], 9))
                            for r in df.collect())
    assert key(got) == key(expected)
    assert key(jobs.streaming_line_delay_windows(spark, sf0001, folder)) == key(expected)


def test_vehicle_state_equals_latest_report(spark, sf0001):
    from kerbside.streaming import jobs

    got = {r["vehicle_ref"]: r for r in jobs.latest_vehicle_state(spark, sf0001).collect()}
    clean = model.clean_reports(spark, sf0001).where(
        F.col("vehicle_ref").isNotNull() & F.col("recorded_at_time").isNotNull()
    ).toPandas()
    expected = {}
    for row in clean.itertuples(index=False):
        rank = (row.recorded_at_time, row.next_stop_point_name is not None, row.next_stop_point_name or "",
                row.arrival_proximity_text is not None, row.arrival_proximity_text or "")
        if row.vehicle_ref not in expected or rank > expected[row.vehicle_ref][0]:
            expected[row.vehicle_ref] = (rank, row)
    assert got.keys() == expected.keys()
    for vehicle, (_, row) in expected.items():
        g = got[vehicle]
        assert str(g["LastSeen"]) == row.recorded_at_time
        assert g["next_stop_point_name"] == row.next_stop_point_name
        assert g["arrival_proximity_text"] == row.arrival_proximity_text


def test_stream_reads_a_file_and_a_folder_alike(spark, sf0001):
    from kerbside.streaming import jobs

    raw = spark.read.parquet(os.path.join(sf0001, "bus_positions.parquet"))
    folder = tempfile.mkdtemp(prefix="kerbside-parts-")
    raw.repartition(3).write.parquet(os.path.join(folder, "bus_positions.parquet"))
    one = jobs.streaming_report_dedup(spark, sf0001)
    parts = jobs.streaming_report_dedup(spark, folder)
    assert one.count() == parts.count() > 0
    assert one.select("RecordId").exceptAll(parts.select("RecordId")).isEmpty()


def test_backlog_of_files_is_one_batch(spark, sf0001):
    from kerbside.streaming import jobs

    raw = spark.read.parquet(os.path.join(sf0001, "bus_positions.parquet"))
    folder, warehouse = tempfile.mkdtemp(prefix="kerbside-parts-"), tempfile.mkdtemp(prefix="kerbside-wh-")
    raw.repartition(4).write.parquet(os.path.join(folder, "bus_positions.parquet"))
    jobs.streaming_delay_load(spark, folder, warehouse)
    offsets = os.path.join(warehouse, "_checkpoints", "int_bus_delays", "offsets")
    assert [name for name in os.listdir(offsets) if name.isdigit()] == ["0"]


def _batches_of_backlog(spark, data_dir, job, table):
    raw = spark.read.parquet(os.path.join(data_dir, "bus_positions.parquet"))
    folder, warehouse = tempfile.mkdtemp(prefix="kerbside-parts-"), tempfile.mkdtemp(prefix="kerbside-wh-")
    raw.repartition(4).write.parquet(os.path.join(folder, "bus_positions.parquet"))
    for name in ("temperature", "humidity", "weather_description"):
        os.symlink(os.path.join(data_dir, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    job(spark, folder, warehouse)
    offsets = os.path.join(warehouse, "_checkpoints", table, "offsets")
    return {name: open(os.path.join(offsets, name)).read() for name in os.listdir(offsets) if name.isdigit()}


def test_vehicle_state_is_updated_once_per_backlog(spark, sf0001):
    from kerbside.streaming import jobs

    assert len(_batches_of_backlog(spark, sf0001, jobs.latest_vehicle_state, "vehicle_state")) == 1


def test_seen_record_ids_are_kept_outside_the_heap(spark, sf0001):
    from kerbside.streaming import jobs

    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    batches = _batches_of_backlog(spark, sf0001, jobs.streaming_report_dedup, "report_ids")
    assert len(batches) == 1 and "RocksDBStateStoreProvider" in batches["0"]
    assert spark.conf.get(key, None) == before


def test_enrichment_broadcasts_its_tables_once_per_backlog(spark, sf0001):
    from kerbside.streaming import jobs

    assert len(_batches_of_backlog(spark, sf0001, jobs.streaming_delay_enrichment, "bus_delays")) == 1
