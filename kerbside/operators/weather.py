"""Hourly weather: joining the three series, daily summaries, gaps and repeats.

Weather tables hold one row per hour, so their size is fixed by the span of
time covered, not by the bus data; their joins never touch the report table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import times
from kerbside.operators.staging import stg_weather


def int_weather_city(
    temperature: DataFrame, humidity: DataFrame, description: DataFrame, city: str = "new_york"
) -> DataFrame:
    """One city's hourly weather: Celsius temperature, humidity and description.

    The three series are inner-joined on the exact hour: an hour missing
    from any series is lost, NULL readings stay, and an hour repeated in a
    series multiplies. Only the city's column is read from each wide table.
    """
    t = stg_weather(temperature, "temperature", [city]).select("RecordDateTime", "Temperature")
    h = stg_weather(humidity, "humidity", [city]).select("RecordDateTime", "Humidity")
    d = stg_weather(description, "weather_description", [city]).select("RecordDateTime", "Weather")
    joined = t.join(h, "RecordDateTime").join(d, "RecordDateTime")
    return joined.select("RecordDateTime", "Humidity", "Temperature", "Weather")


def city_readings(tables: dict[str, DataFrame]) -> DataFrame:
    """Wide tables in one long form: a row per variable, row and city, with its number or its text."""
    parts = []
    for variable, wide in tables.items():
        hour, *cities = wide.columns
        value, other = ("Text", "Number") if variable == "weather_description" else ("Number", "Text")
        long = wide.unpivot(hour, cities, "City", value)
        none = F.lit(None).cast("double" if other == "Number" else "string").alias(other)
        parts.append(long.select(F.lit(variable).alias("variable"), F.col(hour).alias("datetime"), "City", value, none))
    return reduce(DataFrame.unionByName, parts).select("variable", "datetime", "City", "Number", "Text")


def weather_all_cities(temperature: DataFrame, humidity: DataFrame, description: DataFrame) -> DataFrame:
    """Every city's hourly weather, joined on city and exact hour."""
    t = stg_weather(temperature, "temperature").select("City", "RecordDateTime", "Temperature")
    h = stg_weather(humidity, "humidity").select("City", "RecordDateTime", "Humidity")
    d = stg_weather(description, "weather_description").select("City", "RecordDateTime", "Weather")
    joined = t.join(h, ["City", "RecordDateTime"]).join(d, ["City", "RecordDateTime"])
    return joined.select("City", "RecordDateTime", "Temperature", "Humidity", "Weather")


def daily_weather_summary(temperature: DataFrame, humidity: DataFrame, description: DataFrame) -> DataFrame:
    """Per city and day: temperature range and mean, mean humidity, most frequent description.

    A repeated hour counts once. ``Hours`` counts hours present in any series.
    """
    def hourly(df, variable):
        long = stg_weather(df, variable).where(F.col("RecordDateTime").isNotNull())
        return long.select("City", "RecordDateTime", long.columns[-1]).distinct()

    t = hourly(temperature, "temperature")
    h = hourly(humidity, "humidity")
    d = hourly(description, "weather_description")
    day = F.to_date("RecordDateTime").alias("Day")

    temp = t.groupBy("City", day).agg(
        F.min("Temperature").alias("TempMin"),
        F.max("Temperature").alias("TempMax"),
        F.avg("Temperature").alias("TempMean"),
    )
    hum = h.groupBy("City", day).agg(F.avg("Humidity").alias("HumidityMean"))
    counts = d.where(F.col("Weather").isNotNull()).groupBy("City", day, "Weather").agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy("City", "Day").agg(
        F.min_by("Weather", F.struct(-F.col("_n"), F.col("Weather"))).alias("Weather")
    )
    hours = (
        t.select("City", "RecordDateTime")
        .unionByName(h.select("City", "RecordDateTime"))
        .unionByName(d.select("City", "RecordDateTime"))
        .distinct()
        .groupBy("City", day)
        .agg(F.count(F.lit(1)).alias("Hours"))
    )
    out = hours.join(temp, ["City", "Day"], "left").join(hum, ["City", "Day"], "left").join(best, ["City", "Day"], "left")
    return out.select("City", "Day", "TempMin", "TempMax", "TempMean", "HumidityMean", "Weather", "Hours")


def weather_gap_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Hours missing from each weather table within its own first-to-last span."""
    parts = []
    for variable, wide in tables.items():
        hours = wide.select(times.parse_report_time("datetime").alias("h")).where(F.col("h").isNotNull())
        hours = hours.select(times.hour_start("h").alias("h")).distinct()
        span = hours.agg(F.min("h").alias("lo"), F.max("h").alias("hi"))
        spine = span.select(
            F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("MissingHour")
        )
        missing = spine.join(hours, spine["MissingHour"] == hours["h"], "left_anti")
        parts.append(missing.select(F.lit(variable).alias("variable"), "MissingHour"))
    return reduce(DataFrame.unionByName, parts)


def weather_duplicate_hours(tables: dict[str, DataFrame]) -> DataFrame:
    """Datetime texts that occur in more than one row of a weather table."""
    parts = [
        wide.groupBy("datetime").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
        .select(F.lit(variable).alias("variable"), "datetime", "copies")
        for variable, wide in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def to_local_hours(weather: DataFrame, zone: str = "America/New_York") -> DataFrame:
    """Weather hours read as UTC and converted to wall-clock time in ``zone``.

    Where two UTC hours map to one local hour (autumn change) the earlier UTC
    hour is kept; a local hour that does not exist (spring change) gets none.
    """
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), F.col("RecordDateTime"))
    w = weather.withColumns({"_utc": F.col("RecordDateTime"), "RecordDateTime": local})
    first = w.groupBy("RecordDateTime").agg(F.min("_utc").alias("_first"))
    kept = w.join(first, (w["RecordDateTime"] == first["RecordDateTime"]) & (w["_utc"] == first["_first"]), "left_semi")
    return kept.drop("_utc")

