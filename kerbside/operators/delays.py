"""Delay facts: one row per at-stop report with expected and scheduled arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import times

AT_STOP = "at stop"

DELAY_COLUMNS = [
    "RecordId",
    "RecordDateTime",
    "DayOfWeek",
    "BusLineId",
    "BusLineName",
    "BusLineDirection",
    "BusLineOrigin",
    "BusLineDestination",
    "BusStopId",
    "DelaySeconds",
]


def at_stop(stg: DataFrame, status: str = AT_STOP) -> DataFrame:
    """Reports whose status is exactly ``status`` (case and blanks matter)."""
    return stg.where(F.col("BusStatus") == status)


def int_bus_delays(
    stg: DataFrame, basis: str = "expected", status: str = AT_STOP, extra: list[str] | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Delay facts over staged reports.

    Keeps at-stop reports with both expected and scheduled arrival times.
    ``DelaySeconds`` is expected minus scheduled arrival in whole seconds
    (negative is early); with ``basis="recorded"`` it is measured from the
    recorded report time instead. ``DayOfWeek`` follows the recorded date,
    Sunday 1 to Saturday 7. Every report counts, repeats included.
    ``columns`` are the delay columns to return (default: all); the staged
    reports need only hold what these are made of.
    """
    if basis == "expected":
        start = F.col("ExpectedArrivalDateTime")
    elif basis == "recorded":
        start = F.col("RecordDateTime")
    else:
        raise ValueError(f"unknown delay basis {basis!r}")
    rows = at_stop(stg, status).where(
        F.col("ExpectedArrivalDateTime").isNotNull() & F.col("ScheduledArrivalDateTime").isNotNull()
    )
    made = {
        "DayOfWeek": times.day_of_week("RecordDateTime").alias("DayOfWeek"),
        "DelaySeconds": times.seconds_between("ScheduledArrivalDateTime", start).alias("DelaySeconds"),
    }
    return rows.select(*[made.get(c, c) for c in columns or DELAY_COLUMNS], *(extra or []))


def high_water_mark(delays: DataFrame) -> DataFrame:
    """One row: the latest RecordDateTime (NULL when empty) and the row count."""
    return delays.agg(
        F.max("RecordDateTime").alias("HighWaterMark"), F.count(F.lit(1)).alias("Rows")
    )
