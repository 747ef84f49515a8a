"""Monitoring and analysis jobs over reports, delays, stops and weather.

Each function takes ``(spark, data_dir)`` and returns a DataFrame built on
the model layers in :mod:`kerbside.plans.model`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.keys import row_hash
from kerbside.operators import cleaning, reports, stops, weather
from kerbside.plans import model
from kerbside.plans.warehouse import materialize
from kerbside.sources import tables

log = logging.getLogger("kerbside")


# ---------------------------------------------------------------- feed quality

def bus_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw report rows failing each data-quality check; counts are logged."""
    out = cleaning.quality_report(tables.bus_positions(spark, data_dir))
    out = materialize(out)
    for row in out.collect():
        log.info("quality check %s: %d rows", row["check"], row["rows"])
    return out


def duplicate_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids held by more than one staged row, with copies and distinct rows.

    Rows are dealt out by record id once, each as its id and one number that
    tells different rows of an id apart.
    """
    stg = model.staged_reports(spark, data_dir)
    # Line and stop ids follow from the other columns.
    others = [c for c in stg.columns if c not in ("RecordId", "BusLineId", "BusStopId")]
    rows = stg.select("RecordId", row_hash(*others).alias("_row")).repartition("RecordId")
    per_row = rows.groupBy("RecordId", "_row").agg(F.count(F.lit(1)).alias("_n"))
    out = per_row.groupBy("RecordId").agg(
        F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return out.where(F.col("copies") > 1)


def late_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file: readable reports, reports recorded in an earlier month, oldest time."""
    return reports.late_delivery_report(tables.bus_positions(spark, data_dir))


def fleet_activity_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles, lines and reports per calendar day."""
    return reports.fleet_activity_by_day(model.clean_reports(spark, data_dir))


def vehicle_line_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes each vehicle served on each day."""
    return reports.vehicle_line_assignments(model.clean_reports(spark, data_dir))


# ---------------------------------------------------------------- weather

def weather_all_cities_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather of every city, the three series joined on city and hour."""
    w = model.weather_tables(spark, data_dir)
    return weather.weather_all_cities(w["temperature"], w["humidity"], w["weather_description"])


def daily_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and day: temperature range and mean, mean humidity, usual description."""
    w = model.weather_tables(spark, data_dir)
    return weather.daily_weather_summary(w["temperature"], w["humidity"], w["weather_description"])


def weather_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours missing from each weather table within its span."""
    return weather.weather_gap_report(model.weather_tables(spark, data_dir))


def weather_duplicate_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours present more than once in a weather table."""
    return weather.weather_duplicate_hours(model.weather_tables(spark, data_dir))


# ---------------------------------------------------------------- stop geometry

def _stg_and_stops(spark, data_dir):
    stg = model.staged_reports(spark, data_dir)
    return stg, materialize(stops.int_bus_stops(stg))


def stop_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and maximum distance of each stop's vehicle positions from its location."""
    stg, stop_dim = _stg_and_stops(spark, data_dir)
    return stops.stop_spread(stg, stop_dim)


def outlier_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """At-stop reports more than 200 m from their stop's estimated location."""
    stg, stop_dim = _stg_and_stops(spark, data_dir)
    return stops.outlier_positions(stg, stop_dim, 200.0)


def line_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box of each line's at-stop vehicle positions."""
    return stops.line_extent(model.staged_reports(spark, data_dir))


# ---------------------------------------------------------------- delay reports

def line_on_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early, on-time and late shares per line and month."""
    return reports.line_on_time_performance(model.delay_rows(spark, data_dir))


def stop_delay_rank_within_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five stops with the highest mean delay on each line."""
    return reports.stop_delay_rank_within_line(model.delay_rows(spark, data_dir), 5)


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delay per line, weekday and hour of day."""
    return reports.weekday_hour_heatmap(model.delay_rows(spark, data_dir))


def month_over_month_line_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean delay per line beside the previous month's."""
    return reports.month_over_month_line_delay(model.delay_rows(spark, data_dir))


def delay_percentiles_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile of delay per line and month."""
    return reports.exact_percentiles(model.delay_rows(spark, data_dir))


def line_direction_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean delay per route name in both directions."""
    return reports.line_direction_comparison(model.delay_rows(spark, data_dir))


def rolling_line_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line and hour, mean delay over the three hours ending at that hour."""
    return reports.rolling_line_delay(model.delay_rows(spark, data_dir), 3)


def delay_by_weather_all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delay per month and weather description."""
    return reports.delay_by_weather(model.fact_rows(spark, data_dir))


def delay_by_temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delay per 5-degree Celsius band."""
    return reports.delay_by_band(model.fact_rows(spark, data_dir), "Temperature", 5.0)


def delay_by_humidity_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delay per 10-percent humidity band."""
    return reports.delay_by_band(model.fact_rows(spark, data_dir), "Humidity", 10.0)


# ---------------------------------------------------------------- approximate and sampled

def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of delay per line."""
    return reports.approx_quantiles(model.delay_rows(spark, data_dir))


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct vehicles per line and month."""
    return reports.approx_distinct_vehicles(model.staged_reports(spark, data_dir, extra=["vehicle_ref"]))


def sampled_line_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's mean delay estimated from a seeded 1% sample of delay facts."""
    return reports.sampled_line_delay(model.delay_rows(spark, data_dir), 0.01)


def heavy_hitter_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops holding more than 0.5% of at-stop delay reports."""
    return reports.heavy_hitter_stops(model.delay_rows(spark, data_dir), 0.005)

