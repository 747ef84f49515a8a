"""One warehouse kept current: every delivery updates the delay tables, the fact and both marts.

A delivery brings new reports, most of them of its own month and some of
earlier ones. It changes other rows too: new positions move a stop, which
every fact and mart row of that stop shows, whatever its month. So stop
locations are stored once, as sums that new positions are added to, and are
joined when the fact or the mart is read. What is left depends on one
month only: a delivery rewrites the months it has reports of, and those whose
weather was corrected, and no others.

All tables belong to one version (see :mod:`kerbside.plans.versions`), together with
the list of finished deliveries. A delivery that is repeated changes nothing,
and one that stopped midway is as if it had never begun.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions import times
from kerbside.operators import cleaning, delays, facts, incremental, marts, staging, weather
from kerbside.plans.loads import delivery_batches
from kerbside.plans.model import DEFAULT_CITY, DELAY_ORDER, weather_tables
from kerbside.plans.versions import VersionedTables
from kerbside.plans.warehouse import materialize
from kerbside.sources import tables as raw_tables

log = logging.getLogger("kerbside")

MONTH = "DateMonth"
DELIVERIES = "DeliveryMonth date, DateMonth date, Reports bigint, NewReports bigint, AverageDelay double"


def staged_delivery(raw: DataFrame) -> DataFrame:
    """At-stop reports of a delivery, staged and saved: all that the tables below are made of."""
    stg = staging.stg_bus_records(cleaning.clean_bus_records(raw, keep_typed=True))
    return materialize(delays.at_stop(stg))


def by_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn(MONTH, times.month_start("RecordDateTime"))


def apply_delivery(
    tables: VersionedTables, delivery: str, raw: DataFrame, wide_weather: dict[str, DataFrame], city: str = DEFAULT_CITY
) -> bool:
    """Bring every table up to date with the reports of one delivery; False if that was done before.

    ``wide_weather`` holds the whole weather tables, as they are now.
    """
    if delivery in tables.marks:
        log.info("delivery %s is already loaded", delivery)
        return False
    stg = staged_delivery(raw)
    hourly = materialize(weather.int_weather_city(
        wide_weather["temperature"], wide_weather["humidity"], wide_weather["weather_description"], city
    ))
    touched = set(tables.add("int_bus_delays", by_month(delays.int_bus_delays(stg)), by=MONTH, order_by=DELAY_ORDER))
    touched |= _months_with_new_weather(tables, hourly) & set(tables.parts("int_bus_delays"))
    months = sorted(touched)
    state = incremental.merge_stop_state(tables.read("stop_state"), incremental.stop_state(stg))
    tables.put("stop_state", state)
    tables.put("int_weather_city", hourly)

    fact = facts.with_weather(tables.read("int_bus_delays", months), hourly)
    tables.put("fact_without_stops", by_month(fact), by=MONTH, parts=months, order_by=DELAY_ORDER)
    fact = tables.read("fact_without_stops", months)
    for name, rows in {
        "stop_weekday_averages": marts.stop_weekday_averages(fact), "delay_per_line_weather": marts.delay_per_line_weather(fact)
    }.items():
        # The month is both a column of the mart and what its parts are named after.
        tables.put(name, rows.withColumn("_part", F.col(MONTH)), by="_part", parts=months)
    tables.add("deliveries", _reports_by_month(tables, delivery, fact, months))
    tables.publish(delivery)
    log.info("delivery %s: rewrote %d of %d months", delivery, len(months), len(tables.parts("int_bus_delays")))
    return True


def _months_with_new_weather(tables: VersionedTables, hourly: DataFrame) -> set[str]:
    """Months in which the stored hours differ from ``hourly``; one short text for each reaches the driver."""
    stored = tables.read("int_weather_city")
    if stored is None:
        return set()
    changed = stored.exceptAll(hourly).unionByName(hourly.exceptAll(stored))
    return {str(row[0]) for row in changed.select(times.month_start("RecordDateTime")).distinct().collect()}


def _reports_by_month(tables: VersionedTables, delivery: str, fact: DataFrame, months: list[str]) -> DataFrame:
    """Size and mean delay of every month of the fact after this delivery, and what it added."""
    now = by_month(fact).groupBy(MONTH).agg(F.count("*").alias("Reports"), F.avg("DelaySeconds").alias("AverageDelay"))
    day = F.lit(delivery).cast("date").alias("DeliveryMonth")
    earlier = tables.read("deliveries")
    if earlier is None:
        return now.select(day, MONTH, "Reports", F.col("Reports").alias("NewReports"), "AverageDelay")
    last = earlier.where(F.col("DeliveryMonth") == F.lit(tables.marks[-1]).cast("date")).drop("DeliveryMonth", "NewReports")
    before = last.select(MONTH, F.col("Reports").alias("_before"))
    updated = now.join(before, MONTH, "left").select(
        day, MONTH, "Reports", (F.col("Reports") - F.coalesce("_before", F.lit(0))).alias("NewReports"), "AverageDelay"
    )
    same = last.where(~F.col(MONTH).cast("string").isin(months))
    return updated.unionByName(same.select(day, MONTH, "Reports", F.lit(0).cast("bigint").alias("NewReports"), "AverageDelay"))


def warehouse_tables(tables: VersionedTables) -> dict[str, DataFrame]:
    """The delay, stop and fact tables and both marts, as the last delivery left them."""
    stop_dim = incremental.stops_from_state(tables.read("stop_state")).drop("Points", "FirstSeen", "LastSeen")
    return {
        "int_bus_delays": tables.read("int_bus_delays"),
        "int_bus_stops": stop_dim,
        "bus_delays": facts.with_stops(tables.read("fact_without_stops"), stop_dim),
        "delay_per_line_stop_weekday": marts.with_stop_locations(tables.read("stop_weekday_averages"), stop_dim),
        "delay_per_line_weather": tables.read("delay_per_line_weather"),
    }


def warehouse_refresh(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Apply each delivery month not applied yet, in order; returns the fact's months after every delivery."""
    tables = VersionedTables.for_session(spark, warehouse)
    wide = weather_tables(spark, data_dir)
    for month, batch in delivery_batches(raw_tables.bus_positions(spark, data_dir)):
        apply_delivery(tables, str(month), batch, wide)
    report = tables.read("deliveries")
    return spark.createDataFrame([], DELIVERIES) if report is None else report


# ---------------------------------------------------------------- delay totals

def add_to_totals(
    tables: VersionedTables, delivery: str, raw: DataFrame, wide_weather: dict[str, DataFrame], city: str = DEFAULT_CITY
) -> bool:
    """Add the fact rows of one delivery to the stored totals; False if that was done before.

    Sums and counts add up where averages do not, so deliveries may come in
    any order and nothing that was loaded before is read.
    """
    if delivery in tables.marks:
        log.info("delivery %s is already counted", delivery)
        return False
    stg = staged_delivery(raw)
    hourly = weather.int_weather_city(
        wide_weather["temperature"], wide_weather["humidity"], wide_weather["weather_description"], city
    )
    tables.add("delay_totals", marts.delay_totals(facts.with_weather(delays.int_bus_delays(stg), materialize(hourly))))
    tables.add("stop_state", incremental.stop_state(stg))
    tables.publish(delivery)
    return True


def marts_from_totals(tables: VersionedTables) -> dict[str, DataFrame]:
    """Both monthly marts, from the stored totals alone."""
    totals = tables.read("delay_totals").withColumn(MONTH, F.trunc("Date", "month"))
    stop_dim = incremental.stops_from_state(incremental.merged_stop_states(tables.read("stop_state")))
    by_stop = marts.mean_of_totals(totals, [MONTH, *marts.LINE_COLUMNS, "BusStopId", "DayOfWeek"])
    by_weather = marts.mean_of_totals(totals, [MONTH, *marts.LINE_COLUMNS, "Weather"])
    return {
        "delay_per_line_stop_weekday": marts.with_stop_locations(by_stop, stop_dim),
        "delay_per_line_weather": marts.with_month_name(by_weather),
    }


def delay_metric_store(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Count each delivery month, latest first, and answer mean delays per line at every time grain from the totals."""
    tables = VersionedTables.for_session(spark, warehouse)
    wide = weather_tables(spark, data_dir)
    for month, batch in reversed(delivery_batches(raw_tables.bus_positions(spark, data_dir))):
        add_to_totals(tables, str(month), batch, wide)
    totals = tables.read("delay_totals")
    if totals is None:
        return spark.createDataFrame([], "Grain string, PeriodStart date, BusLineId string, Reports bigint, AverageDelay double")
    return marts.dense_metric(totals, list(times.GRAIN_STEPS))
