"""Eight hand-checked reports through every model layer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kerbside.operators import cleaning, delays, facts, marts, reports, staging, stops, weather
from kerbside.sources.tables import REPORT_COLUMNS

# Made-up reports: line B8, direction 0, origin A, destination Z.
REPORTS = [
    ("2017-06-04 08:10:00", "V1", "S1", 40.700, -74.000, "at stop", "2017-06-04 08:10:20", "08:08:00"),
    ("2017-06-04 08:40:00", "V2", "S1", 40.702, -73.998, "at stop", "2017-06-04 08:40:00", "08:41:00"),
    ("2017-06-05 00:05:00", "V1", "S2", 40.710, -73.990, "at stop", "2017-06-05 00:05:00", "24:02:00"),
    ("2017-06-04 08:20:00", "V1", "S2", 40.705, -73.995, "approaching", "2017-06-04 08:22:00", "08:24:00"),
    ("2017-06-04 08:25:00", "V1", "S2", 40.712, -73.990, "at stop", None, "08:24:00"),
    ("2017-06-04 08:30:00", "V3", "S2", 41.000, -73.000, "at stop", "2017-06-04 08:30:00", None),
    ("2017-06-04 09:15:00", "V2", "S1", 40.701, -73.999, "at stop", "2017-06-04 09:15:00", "09:10:00"),
    ("2017-07-01 23:58:00", "V1", "S1", 40.701, -73.999, "at stop", "2017-07-01 23:58:00", "00:03:00"),
]

# Made-up hourly weather; the 09:00 humidity row is absent on purpose.
TEMPERATURE = [
    ("2017-06-04 08:00:00", 293.15, 280.0),
    ("2017-06-04 09:00:00", 294.15, 281.0),
    ("2017-06-05 00:00:00", 288.15, 282.0),
    ("2017-07-01 23:00:00", 298.15, 283.0),
]
HUMIDITY = [
    ("2017-06-04 08:00:00", 60.0, 50.0),
    ("2017-06-05 00:00:00", None, 51.0),
    ("2017-07-01 23:00:00", 70.0, 52.0),
]
DESCRIPTION = [
    ("2017-06-04 08:00:00", "mist", "snow"),
    ("2017-06-04 09:00:00", "mist", "snow"),
    ("2017-06-05 00:00:00", "sky is clear", "snow"),
    ("2017-07-01 23:00:00", "few clouds", "snow"),
]


@pytest.fixture(scope="module")
def layers(spark):
    schema = ", ".join(
        f"{c} {'bigint' if c == 'direction_ref' else 'double' if c.endswith(('_lat', '_long', 'latitude', 'longitude')) or c == 'distance_from_stop' else 'string'}"
        for c in REPORT_COLUMNS
    ) + ", feed_file string"
    rows = []
    for rec, veh, stop, lat, lon, status, exp, sched in REPORTS:
        values = dict.fromkeys(REPORT_COLUMNS)
        values.update(
            recorded_at_time=rec, direction_ref=0, published_line_name="B8", origin_name="A",
            destination_name="Z", vehicle_ref=veh, vehicle_location_latitude=lat,
            vehicle_location_longitude=lon, next_stop_point_name=stop, arrival_proximity_text=status,
            expected_arrival_time=exp, scheduled_arrival_time=sched,
        )
        rows.append(tuple(values[c] for c in REPORT_COLUMNS) + ("bus_2017_06_000.csv",))
    raw = spark.createDataFrame(rows, schema)
    t = spark.createDataFrame(TEMPERATURE, "datetime string, new_york double, boston double")
    h = spark.createDataFrame(HUMIDITY, "datetime string, new_york double, boston double")
    d = spark.createDataFrame(DESCRIPTION, "datetime string, new_york string, boston string")

    clean = cleaning.clean_bus_records(raw, keep_typed=True)
    stg = staging.stg_bus_records(clean)
    delay = delays.int_bus_delays(stg)
    stop = stops.int_bus_stops(stg)
    wx = weather.int_weather_city(t, h, d, "new_york")
    fact = facts.bus_delays(delay, wx, stop)
    return {
        "clean": clean, "delays": delay, "stops": stop, "weather": wx, "fact": fact,
        "m10": marts.delay_per_line_stop_weekday(fact, stop), "m11": marts.delay_per_line_weather(fact),
    }


def test_row_counts(layers):
    counts = {k: layers[k].count() for k in ("clean", "delays", "stops", "weather", "fact")}
    assert counts == {"clean": 7, "delays": 5, "stops": 2, "weather": 3, "fact": 4}


def test_delays(layers):
    got = sorted(r["DelaySeconds"] for r in layers["delays"].collect())
    assert got == [-300, -60, 140, 180, 300]


def test_stop_centroids(layers):
    got = {r["BusStopName"]: (round(r["BusStopLocation"]["lon"], 6), round(r["BusStopLocation"]["lat"], 6))
           for r in layers["stops"].collect()}
    assert got == {"S1": (-73.999, 40.701), "S2": (-73.99, 40.711)}


def test_marts(layers):
    m10 = sorted((r["MonthName"], r["DayOfWeekName"], r["AverageDelay"]) for r in layers["m10"].collect())
    assert m10 == [("Jul", "Sat", -300.0), ("Jun", "Mon", 180.0), ("Jun", "Sun", 40.0)]
    m11 = sorted((r["MonthName"], r["Weather"], r["AverageDelay"]) for r in layers["m11"].collect())
    assert m11 == [("Jul", "few clouds", -300.0), ("Jun", "mist", 40.0), ("Jun", "sky is clear", 180.0)]


def test_line_average_is_from_fact_rows(layers):
    june = layers["fact"].where(F.col("RecordDateTime") < F.lit("2017-07-01").cast("timestamp_ntz"))
    ranked = reports.rank_lines(june).first()
    assert ranked["Rank"] == 1 and ranked["Reports"] == 3
    assert abs(ranked["AverageDelay"] - 260 / 3) < 1e-9


def test_keep_unmatched_keeps_the_hour_without_weather(layers):
    kept = facts.bus_delays(layers["delays"], layers["weather"], layers["stops"], how="left")
    assert kept.count() == 5
    assert kept.where(F.col("Weather").isNull()).first()["DelaySeconds"] == 300
