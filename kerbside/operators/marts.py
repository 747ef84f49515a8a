"""Monthly marts and metrics over the production fact.

Averages are always computed from fact rows, in one pass; stop locations
are joined after aggregating, when only one row per group is left. Both
sides of that join are aggregates, so no hint is given: adaptive execution
sees their real sizes and broadcasts the smaller one.
Each aggregation is partial map-side, so a hot line (one route holding a
large share of all reports) is reduced inside every task before its rows
meet in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import times

LINE_COLUMNS = ["BusLineId", "BusLineName", "BusLineDirection"]


def distinct_lines(fact: DataFrame) -> DataFrame:
    """Each (BusLineId, BusLineName, BusLineDirection) seen in the facts, NULLs equal."""
    return fact.select(*LINE_COLUMNS).distinct()


def _month(fact: DataFrame) -> DataFrame:
    return fact.withColumn("DateMonth", times.month_start("RecordDateTime"))


def stop_weekday_averages(fact: DataFrame) -> DataFrame:
    """Mean delay per month, line, stop and weekday, with the attributes that belong to the line."""
    # The line id is made from name and direction, so these do not split its groups.
    keys = ["DateMonth", *LINE_COLUMNS, "BusStopId", "DayOfWeek"]
    return _month(fact.where("BusLineId is not null")).groupBy(*keys).agg(F.avg("DelaySeconds").alias("AverageDelay"))


def with_stop_locations(averages: DataFrame, stops: DataFrame) -> DataFrame:
    """The line-stop-weekday mart from its averages and the stop table."""
    out = averages.join(stops.select("BusStopId", "BusStopLocation"), "BusStopId")
    return out.select(
        "DateMonth",
        times.month_name("DateMonth").alias("MonthName"),
        "DayOfWeek",
        times.weekday_name("DayOfWeek").alias("DayOfWeekName"),
        "BusLineId",
        "BusLineName",
        "BusLineDirection",
        "BusStopId",
        "BusStopLocation",
        "AverageDelay",
    )


def delay_per_line_stop_weekday(fact: DataFrame, stops: DataFrame) -> DataFrame:
    """Mean delay per month, line, stop and weekday, with line attributes and stop location."""
    return with_stop_locations(stop_weekday_averages(fact), stops)


def delay_per_line_weather(fact: DataFrame) -> DataFrame:
    """Mean delay per month, line and weather description (NULL weather is its own group)."""
    keys = ["DateMonth", *LINE_COLUMNS, "Weather"]
    return with_month_name(
        _month(fact.where("BusLineId is not null")).groupBy(*keys).agg(F.avg("DelaySeconds").alias("AverageDelay"))
    )


def with_month_name(averages: DataFrame) -> DataFrame:
    """The line-weather mart from its averages."""
    return averages.select(
        "DateMonth", times.month_name("DateMonth").alias("MonthName"), "BusLineId", "BusLineName", "Weather", "AverageDelay"
    )


def metric_by_grain(
    fact: DataFrame, grain: str = "week", dimensions: list[str] | None = None,
    value: str = "DelaySeconds", name: str = "AverageDelay",
) -> DataFrame:
    """Mean of ``value`` per period of ``grain`` and the given dimensions, observed groups only."""
    dims = ["BusLineId"] if dimensions is None else list(dimensions)
    period = times.period_start("RecordDateTime", grain).alias("PeriodStart")
    return fact.groupBy(period, *dims).agg(F.avg(value).alias(name))


def dense_monthly_line_delay(fact: DataFrame) -> DataFrame:
    """Monthly mean delay per line with every calendar month present.

    Months run from the earliest to the latest month of the facts; a month
    without rows for a line shows a NULL average and 0 reports. The month
    span is two scalars, read once; each line then generates its months
    locally and is left-joined to its observed monthly aggregates.
    """
    monthly = _month(fact).groupBy("BusLineId", "DateMonth").agg(
        F.avg("DelaySeconds").alias("AverageDelay"), F.count(F.lit(1)).alias("Reports")
    )
    span = monthly.agg(F.min("DateMonth").alias("lo"), F.max("DateMonth").alias("hi")).first()
    if span is None or span["lo"] is None:
        return monthly.select("DateMonth", "BusLineId", "AverageDelay", "Reports")
    months = F.sequence(F.lit(span["lo"]), F.lit(span["hi"]), F.expr("INTERVAL 1 MONTH"))
    spine = monthly.select("BusLineId").distinct().select(
        "BusLineId", F.explode(months).alias("DateMonth")
    )
    out = spine.join(monthly, ["BusLineId", "DateMonth"], "left")
    return out.select(
        "DateMonth", "BusLineId", "AverageDelay", F.coalesce("Reports", F.lit(0)).cast("bigint").alias("Reports")
    )


# ---------------------------------------------------------------- totals that add up

TOTAL_KEYS = ["Date", *LINE_COLUMNS, "BusStopId", "DayOfWeek", "Weather"]


def delay_totals(fact: DataFrame) -> DataFrame:
    """Number and summed delay of fact rows per day, line, stop and weather.

    Totals of separate reports add up to those of all of them, which holds
    for no average; every mean below is a sum of delays over a sum of counts.
    """
    return fact.withColumn("Date", F.to_date("RecordDateTime")).groupBy(*TOTAL_KEYS).agg(
        F.count(F.lit(1)).alias("Reports"), F.sum("DelaySeconds").alias("DelaySeconds")
    )


def mean_of_totals(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Mean delay per ``keys``, from totals of any number of deliveries."""
    return totals.groupBy(*keys).agg((F.sum("DelaySeconds") / F.sum("Reports")).alias("AverageDelay"))


def dense_metric(totals: DataFrame, grains: list[str]) -> DataFrame:
    """Reports and mean delay per line and period of every grain, periods without reports included.

    All lines have all periods from the earliest to the latest that holds a
    report of any line; an empty one has 0 reports and a NULL mean. Days are
    summed once and then counted for every grain.
    """
    daily = totals.groupBy("BusLineId", "Date").agg(F.sum("Reports").alias("n"), F.sum("DelaySeconds").alias("delay"))
    span = daily.agg(F.min("Date").alias("lo"), F.max("Date").alias("hi"))
    starts = F.array(*[
        F.struct(F.lit(g).alias("Grain"), times.period_start("Date", g).alias("PeriodStart")) for g in grains
    ])
    observed = daily.select("BusLineId", "n", "delay", F.inline(starts))
    periods = F.array(*[
        F.struct(F.lit(g).alias("Grain"), F.sequence(
            times.period_start("lo", g), times.period_start("hi", g), F.expr(times.GRAIN_STEPS[g])
        ).alias("starts")) for g in grains
    ])
    # One row of dates, read once; each line then makes its own periods.
    first = span.first()
    lines = daily.select("BusLineId").distinct().withColumns({c: F.lit(first[c]).cast("date") for c in ("lo", "hi")})
    empty = lines.select("BusLineId", F.inline(periods)).select(
        "BusLineId", F.lit(0).cast("bigint").alias("n"), F.lit(None).cast("bigint").alias("delay"), "Grain", F.explode("starts").alias("PeriodStart")
    )
    return observed.unionByName(empty).groupBy("Grain", "PeriodStart", "BusLineId").agg(
        F.sum("n").alias("Reports"), F.sum("delay").alias("_delay")
    ).select("Grain", "PeriodStart", "BusLineId", "Reports", F.try_divide("_delay", "Reports").alias("AverageDelay"))
