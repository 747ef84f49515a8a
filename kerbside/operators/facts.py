"""The production fact: each delay with its stop and the weather of its hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import times
from kerbside.operators.joins import broadcast_if_small

FACT_COLUMNS = [
    "RecordId",
    "RecordDateTime",
    "DayOfWeek",
    "BusLineId",
    "BusLineName",
    "BusLineDirection",
    "BusLineOrigin",
    "BusLineDestination",
    "BusStopId",
    "BusStopName",
    "BusStopLocation",
    "DelaySeconds",
    "Weather",
    "Humidity",
    "Temperature",
]


def with_weather(
    delays: DataFrame, weather: DataFrame, how: str = "inner", max_broadcast_rows: int = 5_000_000
) -> DataFrame:
    """Delays with the weather of their report hour.

    Weather rows match on the report time rounded down to the hour, with no
    time-zone conversion; a delay in an hour with ``k`` weather rows appears
    ``k`` times. With ``how="inner"`` delays in hours without weather are
    dropped; ``how="left"`` keeps them once with NULL weather.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    hourly = weather.select(
        F.col("RecordDateTime").alias("_hour"), "Weather", "Humidity", "Temperature"
    )
    d = delays.withColumn("_hour", times.hour_start("RecordDateTime"))
    return d.join(broadcast_if_small(hourly, max_broadcast_rows), "_hour", how).drop("_hour")


def with_stops(rows: DataFrame, stops: DataFrame, max_broadcast_rows: int = 5_000_000) -> DataFrame:
    """The production fact: delays with weather, and the name and location of their stop."""
    stop_dim = stops.select("BusStopId", "BusStopName", "BusStopLocation")
    return rows.join(broadcast_if_small(stop_dim, max_broadcast_rows), "BusStopId").select(*FACT_COLUMNS)


def bus_delays(
    delays: DataFrame,
    weather: DataFrame,
    stops: DataFrame,
    how: str = "inner",
    max_broadcast_rows: int = 5_000_000,
) -> DataFrame:
    """Join delays to the weather of their report hour (see :func:`with_weather`) and to their stop.

    Both dimension sides are small (one row per hour, one per stop) and are
    broadcast after a row-count check, so the delay rows are never
    shuffled; a dimension above the bound falls back to a shuffle join.
    """
    return with_stops(with_weather(delays, weather, how, max_broadcast_rows), stops, max_broadcast_rows)
