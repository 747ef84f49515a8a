"""Streaming jobs over the report table, each callable as ``job(spark, data_dir)``.

The report table is read as a stream in large micro-batches, run to the
end of the available input, and the written table is returned. Given the
folder of an existing warehouse, a job resumes from its checkpoint there:
only files that came in since are read. Without one it starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans import model
from kerbside.plans.warehouse import Warehouse, materialize
from kerbside.sources.tables import BUS_POSITIONS
from kerbside.streaming import reports as rs

REPORT_GLOB = f"{BUS_POSITIONS}.parquet"


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report table as a stream, whether it is one file or a folder of part files."""
    table = f"{data_dir.rstrip('/')}/{REPORT_GLOB}"
    reports = spark.read.parquet(table)
    first = reports.select("_metadata.file_path").first()
    if first is None or first[0].endswith(f"/{REPORT_GLOB}"):
        return rs.report_stream(spark, data_dir, REPORT_GLOB, schema=reports.schema)
    return rs.report_stream(spark, table, schema=reports.schema)


def _run(wh: Warehouse, df: DataFrame, table: str, partition_by: str | None = None) -> DataFrame:
    rs.run_to_files(df, wh.path(table), wh.path(f"_checkpoints/{table}"), partition_by)
    return wh.spark.read.parquet(wh.path(table))


def streaming_delay_load(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Delay facts from the report stream, appended to a month-partitioned table."""
    wh = Warehouse.for_session(spark, warehouse)
    out = _run(wh, rs.with_month(rs.delay_stream(_stream(spark, data_dir))), "int_bus_delays", "DateMonth")
    return out.drop("DateMonth")


def streaming_line_delay_windows(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """15-minute tumbling windows of delay per line; late reports always count."""
    wh = Warehouse.for_session(spark, warehouse)
    rows = _run(wh, rs.line_window_rows(rs.delay_stream(_stream(spark, data_dir))), "line_window_rows")
    return rs.line_windows(rows)


def streaming_report_dedup(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Each RecordId once, from the report stream."""
    wh = Warehouse.for_session(spark, warehouse)
    return _run(wh, rs.record_stream_dedup(_stream(spark, data_dir)), "report_ids")


def latest_vehicle_state(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Each vehicle's most recent report, kept current from the report stream."""
    wh = Warehouse.for_session(spark, warehouse)
    versions = _run(wh, rs.vehicle_state_stream(_stream(spark, data_dir)), "vehicle_state")
    return rs.current_vehicle_state(versions)


def streaming_delay_enrichment(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Production fact from the report stream, weather and the stop table (static)."""
    wh = Warehouse.for_session(spark, warehouse)
    weather = materialize(model.city_weather_rows(spark, data_dir))
    stops = materialize(model.stop_rows(spark, data_dir))
    fact = rs.with_month(rs.enriched_stream(_stream(spark, data_dir), weather, stops))
    return _run(wh, fact, "bus_delays", "DateMonth").drop("DateMonth")
