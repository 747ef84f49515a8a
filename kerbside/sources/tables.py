"""Reading the raw tables the jobs start from.

Each raw table is one Parquet dataset ``<data_dir>/<name>.parquet``. The
reader never selects columns itself: Catalyst prunes the scan to the
columns a job uses and pushes its filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BUS_POSITIONS = "bus_positions"
BUS_FEED_LINES = "bus_feed_lines"
WEATHER_VARIABLES = ("temperature", "humidity", "weather_description")

# The 17 feed columns, in the feed's own spelling, in the order the feed
# normally writes them.
FEED_HEADER = [
    "RecordedAtTime",
    "DirectionRef",
    "PublishedLineName",
    "OriginName",
    "OriginLat",
    "OriginLong",
    "DestinationName",
    "DestinationLat",
    "DestinationLong",
    "VehicleRef",
    "VehicleLocation.Latitude",
    "VehicleLocation.Longitude",
    "NextStopPointName",
    "ArrivalProximityText",
    "DistanceFromStop",
    "ExpectedArrivalTime",
    "ScheduledArrivalTime",
]

# Column types of the report table; every other column is text.
REPORT_BIGINT_COLUMNS = ("direction_ref",)
REPORT_DOUBLE_COLUMNS = (
    "origin_lat",
    "origin_long",
    "destination_lat",
    "destination_long",
    "vehicle_location_latitude",
    "vehicle_location_longitude",
    "distance_from_stop",
)


def snake_case(feed_name: str) -> str:
    """Feed header name to report column: 'VehicleLocation.Latitude' -> 'vehicle_location_latitude'."""
    out = []
    for part in feed_name.split("."):
        word = ""
        for ch in part:
            if ch.isupper() and word:
                out.append(word)
                word = ""
            word += ch.lower()
        out.append(word)
    return "_".join(out)


REPORT_COLUMNS = [snake_case(n) for n in FEED_HEADER]


def report_type(column: str) -> str:
    if column in REPORT_BIGINT_COLUMNS:
        return "bigint"
    if column in REPORT_DOUBLE_COLUMNS:
        return "double"
    return "string"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table. The session's split size decides how many tasks scan it."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def bus_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BUS_POSITIONS)


def bus_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BUS_FEED_LINES)


def weather_table(spark: SparkSession, data_dir: str, variable: str) -> DataFrame:
    if variable not in WEATHER_VARIABLES:
        raise ValueError(f"unknown weather variable {variable!r}")
    return read_table(spark, data_dir, variable)
