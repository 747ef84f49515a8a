"""The delay model: staging, intermediate tables, production fact and marts.

Each public function here takes ``(spark, data_dir)``, reads the raw tables
from ``data_dir`` and returns a DataFrame; functions whose tables have a
storage layout write them to a :class:`~kerbside.plans.warehouse.Warehouse`
and return the table read back.

Dimension tables (stops, one city's weather hours) are materialised once
into the shared checkpoint folder before they are joined, so their row
count can be checked cheaply before broadcasting and the report scan that
builds them is not repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import cleaning, delays, facts, marts, reports, staging, stops, weather
from kerbside.plans.warehouse import Warehouse, day_of, materialize, month_of
from kerbside.sources import tables

DEFAULT_CITY = "new_york"
DELAY_ORDER = ["BusLineId", "BusStopId", "DayOfWeek"]


# ---------------------------------------------------------------- builders

def clean_reports(spark: SparkSession, data_dir: str, tolerance: float = 12.0) -> DataFrame:
    return cleaning.clean_bus_records(tables.bus_positions(spark, data_dir), tolerance)


def staged_reports(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    clean = cleaning.clean_bus_records(tables.bus_positions(spark, data_dir), keep_typed=True)
    return staging.stg_bus_records(clean, extra)


def delay_rows(spark: SparkSession, data_dir: str, basis: str = "expected") -> DataFrame:
    return delays.int_bus_delays(staged_reports(spark, data_dir), basis=basis)


def stop_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return stops.int_bus_stops(staged_reports(spark, data_dir))


def weather_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {v: tables.weather_table(spark, data_dir, v) for v in tables.WEATHER_VARIABLES}


def city_weather_rows(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    w = weather_tables(spark, data_dir)
    return weather.int_weather_city(w["temperature"], w["humidity"], w["weather_description"], city)


def fact_and_stops(
    spark: SparkSession, data_dir: str, how: str = "inner", city: str = DEFAULT_CITY, weather_rows=None
) -> tuple[DataFrame, DataFrame]:
    """The production fact, built lazily over materialised dimensions, and the stop table."""
    hourly = materialize(weather_rows if weather_rows is not None else city_weather_rows(spark, data_dir, city))
    stop_dim = materialize(stop_rows(spark, data_dir))
    return facts.bus_delays(delay_rows(spark, data_dir), hourly, stop_dim, how=how), stop_dim


def fact_rows(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return fact_and_stops(spark, data_dir, **kw)[0]


# ---------------------------------------------------------------- staging

def clean_bus_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest cleaning of raw reports (drop rows missing times, date clocks, normalise text)."""
    return clean_reports(spark, data_dir)


def repair_scheduled_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each timetable clock with its calendar date and day shift, tolerance 12 hours."""
    return cleaning.repair_scheduled_time(tables.bus_positions(spark, data_dir), 12.0)


def stg_bus_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, keyed reports."""
    return staged_reports(spark, data_dir)


def _stg_weather(spark, data_dir, variable):
    return staging.stg_weather(tables.weather_table(spark, data_dir, variable), variable)


def stg_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long hourly temperature in Celsius, one row per hour and city."""
    return _stg_weather(spark, data_dir, "temperature")


def stg_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long hourly humidity, one row per hour and city."""
    return _stg_weather(spark, data_dir, "humidity")


def stg_weather_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long hourly weather description, one row per hour and city."""
    return _stg_weather(spark, data_dir, "weather_description")


def staging_test_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 staged reports with the smallest record id."""
    return staging.test_run(staged_reports(spark, data_dir), 100)


# ---------------------------------------------------------------- intermediate

def write_delays(wh: Warehouse, rows: DataFrame, table: str = "int_bus_delays", **kw) -> DataFrame:
    """Write delay facts partitioned by month and ordered by line, stop, weekday."""
    return wh.write(
        rows, table, partition_by="DateMonth", partition_expr=month_of("RecordDateTime"),
        order_by=DELAY_ORDER, **kw,
    )


def int_bus_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay facts (full build), written month-partitioned and ordered."""
    wh = Warehouse.for_session(spark)
    return write_delays(wh, delay_rows(spark, data_dir)).drop("DateMonth")


def int_bus_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop dimension with spherical-centroid locations, rebuilt in full as a table."""
    wh = Warehouse.for_session(spark)
    return wh.write(stop_rows(spark, data_dir), "int_bus_stops")


def int_weather_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """New York's hourly weather, written partitioned by day."""
    wh = Warehouse.for_session(spark)
    out = wh.write(
        city_weather_rows(spark, data_dir), "int_weather_city",
        partition_by="Day", partition_expr=day_of("RecordDateTime"),
    )
    return out.drop("Day")


def recorded_basis_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay facts measured from the recorded report time."""
    return delay_rows(spark, data_dir, basis="recorded")


def delay_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest RecordDateTime and row count of the delay facts."""
    return delays.high_water_mark(delay_rows(spark, data_dir))


# ---------------------------------------------------------------- production fact and marts

def write_fact(wh: Warehouse, rows: DataFrame, table: str = "bus_delays") -> DataFrame:
    return wh.write(
        rows, table, partition_by="DateMonth", partition_expr=month_of("RecordDateTime"),
        order_by=DELAY_ORDER,
    )


def bus_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production fact with stop and New York weather, written month-partitioned."""
    wh = Warehouse.for_session(spark)
    return write_fact(wh, fact_rows(spark, data_dir)).drop("DateMonth")


def bus_delays_keep_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production fact that keeps delays whose hour has no weather."""
    return fact_rows(spark, data_dir, how="left")


def weather_zone_aligned_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production fact with UTC weather hours moved to New York wall-clock time."""
    local = weather.to_local_hours(city_weather_rows(spark, data_dir), "America/New_York")
    return fact_rows(spark, data_dir, weather_rows=local)


def write_mart(wh: Warehouse, rows: DataFrame, table: str, order_by: list[str]) -> DataFrame:
    return wh.write(rows, table, partition_by="DateMonth", order_by=order_by)


def delay_per_line_stop_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mart of mean delay per line, stop and weekday, written by month."""
    wh = Warehouse.for_session(spark)
    fact, stop_dim = fact_and_stops(spark, data_dir)
    rows = marts.delay_per_line_stop_weekday(fact, stop_dim)
    out = write_mart(wh, rows, "delay_per_line_stop_weekday", DELAY_ORDER)
    return out.select(*rows.columns)


def delay_per_line_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mart of mean delay per line and weather, written by month."""
    wh = Warehouse.for_session(spark)
    rows = marts.delay_per_line_weather(fact_rows(spark, data_dir))
    out = write_mart(wh, rows, "delay_per_line_weather", ["BusLineId"])
    return out.select(*rows.columns)


def delay_model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full model build from raw reports and weather; returns the production fact.

    Staging is exposed as temporary views; the delay, stop and weather
    tables, the fact and both marts are written to a fresh warehouse. Each
    layer is read back from its table, so later layers do not recompute
    earlier ones and a rerun overwrites every table with the same rows.
    """
    wh = Warehouse.for_session(spark)
    clean = cleaning.clean_bus_records(tables.bus_positions(spark, data_dir), keep_typed=True)
    built = build_model(spark, wh, clean, weather_tables(spark, data_dir))
    return built["bus_delays"]


def build_model(
    spark: SparkSession, wh: Warehouse, clean_reports_df: DataFrame, wide_weather: dict[str, DataFrame],
    city: str = DEFAULT_CITY,
) -> dict[str, DataFrame]:
    """Build every model layer from cleaned report rows and wide weather tables.

    ``clean_reports_df`` holds reports as the ingest cleaning leaves them
    (the ``bus_records`` table). Returns the written tables by name, each
    read back from storage.
    """
    stg = staging.stg_bus_records(clean_reports_df)
    stg.createOrReplaceTempView("stg_bus_records")
    for variable, wide in wide_weather.items():
        staging.stg_weather(wide, variable).createOrReplaceTempView(f"stg_{variable}")

    out = {}
    out["int_bus_delays"] = write_delays(wh, delays.int_bus_delays(stg)).drop("DateMonth")
    out["int_bus_stops"] = wh.write(stops.int_bus_stops(stg), "int_bus_stops")
    out["int_weather_city"] = wh.write(
        weather.int_weather_city(
            wide_weather["temperature"], wide_weather["humidity"], wide_weather["weather_description"], city
        ),
        "int_weather_city", partition_by="Day", partition_expr=day_of("RecordDateTime"),
    ).drop("Day")
    fact = facts.bus_delays(out["int_bus_delays"], out["int_weather_city"], out["int_bus_stops"])
    out["bus_delays"] = write_fact(wh, fact).drop("DateMonth")
    stop_weekday = marts.delay_per_line_stop_weekday(out["bus_delays"], out["int_bus_stops"])
    out["delay_per_line_stop_weekday"] = write_mart(
        wh, stop_weekday, "delay_per_line_stop_weekday", DELAY_ORDER
    ).select(*stop_weekday.columns)
    line_weather = marts.delay_per_line_weather(out["bus_delays"])
    out["delay_per_line_weather"] = write_mart(
        wh, line_weather, "delay_per_line_weather", ["BusLineId"]
    ).select(*line_weather.columns)
    return out


# ---------------------------------------------------------------- dashboard queries

def slice_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of March 2028 for route TX1, both directions, Monday to Friday."""
    return reports.slice_delays(fact_rows(spark, data_dir), "2028-03-01", ["TX1"], [0, 1], [2, 3, 4, 5, 6])


def stored_fact(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The month-partitioned fact of a warehouse, built only if it has none yet."""
    wh = Warehouse.for_session(spark, warehouse)
    return wh.read("bus_delays") if wh.exists("bus_delays") else write_fact(wh, fact_rows(spark, data_dir))


def dashboard_page(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, month: str = "2028-03-01", lines: list[str] | None = None,
    directions: tuple[int, ...] = (0, 1), weekdays: tuple[int, ...] = (2, 3, 4, 5, 6),
) -> DataFrame:
    """Line ranking, weekday chart and stop map of one selection of the stored fact."""
    fact = stored_fact(spark, data_dir, warehouse)
    return reports.dashboard_page(reports.slice_delays(fact, month, lines, list(directions), list(weekdays)))


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly check of the fact against its delays: rows lost to missing weather or multiplied by repeated hours."""
    delay_table = materialize(delay_rows(spark, data_dir))
    hourly, stop_dim = materialize(city_weather_rows(spark, data_dir)), materialize(stop_rows(spark, data_dir))
    return reports.reconcile_fact(delay_table, facts.bus_delays(delay_table, hourly, stop_dim))


def rank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines ranked by mean delay, worst first."""
    return reports.rank_lines(fact_rows(spark, data_dir))


def delay_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delay per month and weekday over all lines."""
    return reports.delay_by_weekday(fact_rows(spark, data_dir))


def delay_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delay per stop with its location."""
    return reports.delay_hotspots(fact_rows(spark, data_dir))


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line catalogue seen in the production fact."""
    return marts.distinct_lines(fact_rows(spark, data_dir))


def dense_monthly_line_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean delay per line with every calendar month present."""
    return marts.dense_monthly_line_delay(fact_rows(spark, data_dir))


def delay_metric_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean delay per line."""
    return marts.metric_by_grain(fact_rows(spark, data_dir), "week", ["BusLineId"])
