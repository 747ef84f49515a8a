"""Staging: typed, keyed reports and long weather series.

Staging is a view layer: these functions only add columns and reshape,
with no shuffle, so they stay inside one whole-stage-codegen span with
the scan that feeds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import geo, times
from kerbside.functions.keys import surrogate_key

LINE_KEY_COLUMNS = ["published_line_name", "direction_ref", "origin_name", "destination_name"]

STG_BUS_COLUMNS = [
    "RecordId",
    "RecordDateTime",
    "ExpectedArrivalDateTime",
    "ScheduledArrivalDateTime",
    "BusLineId",
    "BusLineName",
    "BusLineDirection",
    "BusLineOrigin",
    "BusLineDestination",
    "VehicleLocation",
    "BusStopId",
    "BusStopName",
    "BusStatus",
]


def stg_bus_columns(extra: list[str] | None = None, typed: bool = False) -> list:
    """The staged report columns, optionally followed by raw columns to carry along.

    ``typed``: the cleaned rows carry their times as timestamps too (see
    ``clean_bus_records(keep_typed=True)``), which are used directly.
    """
    if typed:
        recorded, scheduled = F.col("_recorded_ts"), F.col("_fixed_ts")
    else:
        recorded = times.parse_report_time("recorded_at_time")
        scheduled = times.parse_report_time("scheduled_arrival_time")
    cols = [
        surrogate_key("recorded_at_time", *LINE_KEY_COLUMNS, "vehicle_ref").alias("RecordId"),
        recorded.alias("RecordDateTime"),
        times.parse_report_time("expected_arrival_time").alias("ExpectedArrivalDateTime"),
        scheduled.alias("ScheduledArrivalDateTime"),
        surrogate_key(*LINE_KEY_COLUMNS).alias("BusLineId"),
        F.col("published_line_name").alias("BusLineName"),
        F.col("direction_ref").cast("bigint").alias("BusLineDirection"),
        F.col("origin_name").alias("BusLineOrigin"),
        F.col("destination_name").alias("BusLineDestination"),
        geo.point("vehicle_location_longitude", "vehicle_location_latitude").alias("VehicleLocation"),
        surrogate_key(*LINE_KEY_COLUMNS, "next_stop_point_name").alias("BusStopId"),
        F.col("next_stop_point_name").alias("BusStopName"),
        F.col("arrival_proximity_text").alias("BusStatus"),
    ]
    return cols + [F.col(c) for c in (extra or [])]


def stg_bus_records(clean: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Typed, keyed reports over cleaned reports; one row per input row.

    Keys hash the raw texts: ``RecordId`` (recorded time, line columns,
    vehicle), ``BusLineId`` (name, direction, origin, destination) and
    ``BusStopId`` (line columns and stop name). ``extra`` raw columns (for
    example ``vehicle_ref``) are kept after the staged ones.
    """
    typed = "_recorded_ts" in clean.columns and "_fixed_ts" in clean.columns
    return clean.select(*stg_bus_columns(extra, typed))


def test_run(stg: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` staged rows with the smallest RecordId: a repeatable small sample.

    Spark plans this as a top-k (``TakeOrderedAndProject``): each task keeps
    its own best ``n`` rows, so only ``n`` rows per task reach the final sort.
    """
    return stg.orderBy("RecordId", *[c for c in STG_BUS_COLUMNS if c not in ("RecordId", "VehicleLocation")]).limit(n)


# ---------------------------------------------------------------- weather

WEATHER_VALUE = {"temperature": "Temperature", "humidity": "Humidity", "weather_description": "Weather"}
KELVIN_OFFSET = 273.15


def city_columns(wide: DataFrame) -> list[str]:
    """Every column of a wide weather table except ``datetime`` is a city."""
    return [c for c in wide.columns if c != "datetime"]


def stg_weather(wide: DataFrame, variable: str, cities: list[str] | None = None) -> DataFrame:
    """Long hourly series of one weather variable: one row per hour and city.

    NULL readings stay as rows. Temperature is converted from Kelvin to
    Celsius. Passing ``cities`` narrows the unpivot (and therefore the
    Parquet scan) to those columns; Catalyst cannot push a City filter
    through the unpivot by itself.
    """
    value_name = WEATHER_VALUE[variable]
    cols = city_columns(wide) if cities is None else [c for c in cities if c in wide.columns]
    value_type = "string" if variable == "weather_description" else "double"
    if not cols:
        empty = wide.select("datetime").where(F.lit(False))
        long = empty.select("datetime", F.lit(None).cast("string").alias("City"),
                            F.lit(None).cast(value_type).alias(value_name))
    else:
        typed = wide.select("datetime", *[F.col(f"`{c}`").cast(value_type).alias(c) for c in cols])
        long = typed.unpivot("datetime", cols, "City", value_name)
    value = F.col(value_name)
    if variable == "temperature":
        value = value - F.lit(KELVIN_OFFSET)
    return long.select(
        surrogate_key("datetime", "City").alias("RecordId"),
        times.parse_report_time("datetime").alias("RecordDateTime"),
        F.col("City"),
        value.alias(value_name),
    )
