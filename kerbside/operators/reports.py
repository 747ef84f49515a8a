"""Dashboard and monitoring reports over delay facts.

Every report aggregates fact rows directly (never averages of averages).
Rankings over lines or stops sort one row per line or stop, a set bounded
by the size of the network, not by the number of reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions import times

def _mean_delay():
    return F.avg("DelaySeconds").alias("AverageDelay")


def _reports():
    return F.count(F.lit(1)).alias("Reports")


def _month_col():
    return times.month_start("RecordDateTime").alias("DateMonth")


def slice_delays(
    fact: DataFrame,
    month: dt.date | str,
    lines: list[str] | None,
    directions: list[int],
    weekdays: list[int],
) -> DataFrame:
    """Facts of one month for the chosen line names (None: all), directions and weekdays.

    When the facts come from a month-partitioned table (a ``DateMonth``
    column is present) the month predicate also prunes partitions.
    """
    if isinstance(month, str):
        month = dt.date.fromisoformat(month)
    start = dt.datetime(month.year, month.month, 1)
    end = dt.datetime(month.year + (month.month == 12), month.month % 12 + 1, 1)
    rows = fact
    if "DateMonth" in fact.columns:
        rows = rows.where(F.col("DateMonth") == F.lit(start.date()))
    ts = F.col("RecordDateTime")
    rows = rows.where(
        (ts >= times.ntz_literal(start))
        & (ts < times.ntz_literal(end))
        & (F.col("BusLineName").isNotNull() if lines is None else F.col("BusLineName").isin(list(lines)))
        & F.col("BusLineDirection").isin([int(d) for d in directions])
        & F.col("DayOfWeek").isin([int(w) for w in weekdays])
    )
    return rows.drop("DateMonth") if "DateMonth" in fact.columns else rows


def rank_lines(fact: DataFrame, limit: int | None = None) -> DataFrame:
    """Lines by mean delay, worst first (ties by BusLineId), with a 1-based Rank."""
    # Name and direction are part of the line's key, so grouping by them too
    # keeps one group per line and lets Spark use hash aggregation (a string
    # min would force a sort-based aggregate).
    per_line = fact.groupBy("BusLineId", "BusLineName", "BusLineDirection").agg(_mean_delay(), _reports())
    order = [F.col("AverageDelay").desc_nulls_last(), F.col("BusLineId").asc()]
    if limit is not None:
        per_line = per_line.orderBy(*order).limit(int(limit))
    ranked = per_line.withColumn("Rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.select("Rank", "BusLineId", "BusLineName", "BusLineDirection", "AverageDelay", "Reports")


def delay_by_weekday(fact: DataFrame) -> DataFrame:
    """Mean delay per month and weekday over all lines."""
    out = fact.groupBy(_month_col(), "DayOfWeek").agg(_mean_delay(), _reports())
    return out.select(
        "DateMonth", "DayOfWeek", times.weekday_name("DayOfWeek").alias("DayOfWeekName"),
        "AverageDelay", "Reports",
    )


def delay_hotspots(fact: DataFrame, limit: int | None = None) -> DataFrame:
    """Mean delay per stop with its location; optionally only the ``limit`` worst stops."""
    # Name, line and location are fixed by the stop's key: grouping by them
    # keeps one group per stop with a hash aggregate.
    out = fact.groupBy("BusStopId", "BusStopName", "BusLineId", "BusStopLocation").agg(_mean_delay(), _reports())
    if limit is not None:
        out = out.orderBy(F.col("AverageDelay").desc_nulls_last(), "BusStopId").limit(int(limit))
    return out.select("BusStopId", "BusStopName", "BusLineId", "BusStopLocation", "AverageDelay", "Reports")


def dashboard_page(selection: DataFrame) -> DataFrame:
    """Line ranking, weekday chart and stop map of the selected facts, from one pass over them.

    One row per line, weekday and stop, told apart by ``Panel``. ``Position``
    is its place in the panel: lines and stops worst first, weekdays from Sunday.
    """
    panels = {
        "line": ["BusLineId", "BusLineName"],
        "weekday": ["DayOfWeek"],
        "stop": ["BusStopId", "BusStopName", "BusStopLocation"],
    }
    columns = [c for keys in panels.values() for c in keys]
    items = selection.groupingSets([[F.col(c) for c in keys] for keys in panels.values()], *columns).agg(
        _mean_delay(), _reports(), F.grouping("BusLineId").alias("_no_line"), F.grouping("DayOfWeek").alias("_no_weekday")
    )
    panel = F.when(F.col("_no_line") == 0, "line").when(F.col("_no_weekday") == 0, "weekday").otherwise("stop")
    items = items.select(
        panel.alias("Panel"),
        F.coalesce("BusLineId", "BusStopId", F.col("DayOfWeek").cast("string")).alias("ItemId"),
        F.coalesce("BusLineName", "BusStopName", times.weekday_name("DayOfWeek")).alias("Label"),
        F.col("BusStopLocation").alias("Location"), "AverageDelay", "Reports", "DayOfWeek",
    )
    order = Window.partitionBy("Panel").orderBy("DayOfWeek", F.desc("AverageDelay"), "ItemId")
    return items.select(
        "Panel", F.row_number().over(order).cast("bigint").alias("Position"), "ItemId", "Label", "Location", "AverageDelay", "Reports"
    )


def reconcile_fact(delays: DataFrame, fact: DataFrame) -> DataFrame:
    """Per month, what became of the delay rows in the production fact.

    Weather is matched by the hour, so both tables are counted by hour and
    then compared: an hour without fact rows had no weather, one with more
    of them than delays had repeated weather.
    """
    def hourly(rows: DataFrame, prefix: str) -> DataFrame:
        return rows.groupBy(times.hour_start("RecordDateTime").alias("_hour")).agg(
            F.count(F.lit(1)).alias(f"{prefix}_n"), F.sum("DelaySeconds").alias(f"{prefix}_s")
        )

    both = hourly(delays, "d").join(hourly(fact, "f"), "_hour", "left").fillna(0, ["f_n"])
    lost = F.col("f_n") == 0
    return both.groupBy(times.month_start("_hour").alias("DateMonth")).agg(
        F.sum("d_n").alias("Delays"),
        F.sum(F.when(lost, F.col("d_n")).otherwise(0)).alias("WithoutWeather"),
        F.sum(F.when(lost, 0).otherwise(F.col("f_n") - F.col("d_n"))).alias("ExtraCopies"),
        F.sum("f_n").alias("FactRows"),
        (F.sum("d_s") / F.sum("d_n")).alias("DelayMean"),
        F.try_divide(F.sum("f_s"), F.sum("f_n")).alias("FactMean"),
    )


def delay_by_weather(fact: DataFrame) -> DataFrame:
    """Mean delay per month and weather description across all lines."""
    return fact.groupBy(_month_col(), "Weather").agg(_mean_delay(), _reports())


def delay_by_band(fact: DataFrame, column: str, width: float) -> DataFrame:
    """Mean delay per band ``floor(value / width) * width`` of a weather reading."""
    band = (F.floor(F.col(column) / width) * width).cast("double").alias("BandLow")
    return fact.groupBy(band).agg(_mean_delay(), _reports())


def line_on_time_performance(delays: DataFrame, early: int = -60, late: int = 300) -> DataFrame:
    """Share of early (< early), on-time and late (> late) reports per line and month."""
    d = F.col("DelaySeconds")
    n = F.count(F.lit(1))
    early_n = F.sum(F.when(d < early, 1).otherwise(0))
    late_n = F.sum(F.when(d > late, 1).otherwise(0))
    out = delays.groupBy("BusLineId", _month_col()).agg(
        n.alias("Reports"), early_n.alias("_e"), late_n.alias("_l")
    )
    return out.select(
        "BusLineId",
        "DateMonth",
        "Reports",
        (F.col("_e") / F.col("Reports")).alias("EarlyShare"),
        ((F.col("Reports") - F.col("_e") - F.col("_l")) / F.col("Reports")).alias("OnTimeShare"),
        (F.col("_l") / F.col("Reports")).alias("LateShare"),
    )


def stop_delay_rank_within_line(delays: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` stops with the highest mean delay on each line.

    The window partitions per line over one row per stop, so a window
    partition holds at most the line's stop count.
    """
    per_stop = delays.groupBy("BusLineId", "BusStopId").agg(_mean_delay(), _reports())
    w = Window.partitionBy("BusLineId").orderBy(F.col("AverageDelay").desc_nulls_last(), "BusStopId")
    ranked = per_stop.withColumn("Rank", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("Rank") <= k).select("BusLineId", "Rank", "BusStopId", "AverageDelay", "Reports")


def weekday_hour_heatmap(delays: DataFrame) -> DataFrame:
    """Mean delay per line, weekday and hour of day."""
    hour = F.hour("RecordDateTime").cast("bigint").alias("HourOfDay")
    return delays.groupBy("BusLineId", "DayOfWeek", hour).agg(_mean_delay(), _reports())


def month_over_month_line_delay(delays: DataFrame) -> DataFrame:
    """Each line's monthly mean delay beside the previous calendar month's."""
    monthly = delays.groupBy("BusLineId", _month_col()).agg(_mean_delay())
    prev = monthly.select(
        "BusLineId",
        F.add_months("DateMonth", 1).alias("DateMonth"),
        F.col("AverageDelay").alias("PreviousAverageDelay"),
    )
    out = monthly.join(prev, ["BusLineId", "DateMonth"], "left")
    return out.select(
        "BusLineId", "DateMonth", "AverageDelay", "PreviousAverageDelay",
        (F.col("AverageDelay") - F.col("PreviousAverageDelay")).alias("Change"),
    )


def line_direction_comparison(delays: DataFrame) -> DataFrame:
    """Monthly mean delay of each route name in direction 0 and 1 side by side."""
    d = delays.where(F.col("BusLineDirection").isNotNull())
    out = d.groupBy("BusLineName", _month_col()).agg(
        F.avg(F.when(F.col("BusLineDirection") == 0, F.col("DelaySeconds"))).alias("Delay0"),
        F.avg(F.when(F.col("BusLineDirection") == 1, F.col("DelaySeconds"))).alias("Delay1"),
    )
    return out.withColumn("Difference", F.col("Delay1") - F.col("Delay0"))


def rolling_line_delay(delays: DataFrame, hours: int = 3) -> DataFrame:
    """Per line and hour, the mean delay over the ``hours``-hour window ending at that hour.

    Rows are first reduced to per-hour sums and counts, so the range window
    runs over one row per line and hour.
    """
    hourly = delays.groupBy("BusLineId", times.hour_start("RecordDateTime").alias("HourStart")).agg(
        F.sum("DelaySeconds").alias("_s"), F.count(F.lit(1)).alias("_n")
    ).where(F.col("HourStart").isNotNull())
    hourly = hourly.withColumn("_h", times.hours_since_epoch("HourStart"))
    w = Window.partitionBy("BusLineId").orderBy("_h").rangeBetween(-(hours - 1), 0)
    return hourly.select(
        "BusLineId",
        "HourStart",
        F.sum("_n").over(w).cast("bigint").alias("RollingReports"),
        (F.sum("_s").over(w) / F.sum("_n").over(w)).alias("RollingAverageDelay"),
    )


def exact_percentiles(delays: DataFrame) -> DataFrame:
    """Exact median and 90th percentile (linear interpolation) per line and month."""
    out = delays.groupBy("BusLineId", _month_col()).agg(
        _reports(),
        F.percentile("DelaySeconds", 0.5).alias("Median"),
        F.percentile("DelaySeconds", 0.9).alias("P90"),
    )
    return out


def approx_quantiles(delays: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of delay per line (rank error ~1/accuracy)."""
    q = F.percentile_approx("DelaySeconds", [0.5, 0.9, 0.99], accuracy)
    out = delays.groupBy("BusLineId").agg(_reports(), q.alias("_q"))
    return out.select(
        "BusLineId", "Reports",
        F.col("_q")[0].cast("double").alias("P50"),
        F.col("_q")[1].cast("double").alias("P90"),
        F.col("_q")[2].cast("double").alias("P99"),
    )


def approx_distinct_vehicles(stg_with_vehicle: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct vehicles per line and month (HyperLogLog++)."""
    rows = stg_with_vehicle.where(F.col("vehicle_ref").isNotNull() & F.col("RecordDateTime").isNotNull())
    return rows.groupBy("BusLineId", _month_col()).agg(
        F.approx_count_distinct("vehicle_ref", rsd).alias("Vehicles")
    )


def sampled_line_delay(delays: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each line's mean delay estimated from a seeded sample of the facts.

    A hash of the row decides, so the sample is the same however the table
    is split; rows that are equal in every column are in or out together.
    """
    share = F.pmod(F.xxhash64(F.lit(seed), *delays.columns), F.lit(1_000_000)) / 1_000_000
    kept = delays.where(share < fraction)
    return kept.groupBy("BusLineId").agg(
        F.count(F.lit(1)).alias("SampledRows"), F.avg("DelaySeconds").alias("EstimatedAverageDelay")
    )


def heavy_hitter_stops(delays: DataFrame, support: float = 0.005) -> DataFrame:
    """Stops holding more than ``support`` of all at-stop reports.

    Counts are exact: per-stop counting aggregates partially in every task,
    so the shuffle carries one row per stop per task and a hot stop costs
    nothing extra. The total is one scalar. Stops at or below the support
    are not listed.
    """
    counts = delays.groupBy("BusStopId").agg(F.count(F.lit(1)).alias("Reports"))
    total = counts.agg(F.sum("Reports")).first()[0] or 0
    return counts.where(F.col("Reports") > F.lit(total * support))


def fleet_activity_by_day(clean: DataFrame) -> DataFrame:
    """Vehicles, lines and reports seen per calendar day."""
    rows = clean.where(F.col("recorded_at_time").isNotNull())
    return rows.groupBy(F.to_date(times.parse_report_time("recorded_at_time")).alias("Day")).agg(
        F.count_distinct("vehicle_ref").alias("Vehicles"),
        F.count_distinct("published_line_name").alias("Lines"),
        _reports(),
    )


def vehicle_line_assignments(clean: DataFrame) -> DataFrame:
    """Sorted distinct route names each vehicle served on each day."""
    rows = clean.where(F.col("recorded_at_time").isNotNull() & F.col("vehicle_ref").isNotNull())
    day = F.to_date(times.parse_report_time("recorded_at_time")).alias("Day")
    return rows.groupBy(day, "vehicle_ref").agg(
        F.array_sort(F.collect_set("published_line_name")).alias("LineNames"), _reports()
    )


def late_delivery_report(raw: DataFrame) -> DataFrame:
    """Per feed file: readable reports, those recorded in an earlier month, oldest time."""
    from kerbside.sources.feed_csv import feed_month_start

    rec = times.parse_report_time("recorded_at_time")
    rows = raw.select("feed_file", rec.alias("_rec")).where(F.col("_rec").isNotNull())
    late = times.month_start("_rec") < feed_month_start("feed_file")
    return rows.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("LateRows"),
        F.min("_rec").alias("OldestRecorded"),
    )
