"""Ingest cleaning of raw reports, and data-quality checks on them.

Everything here is a narrow, per-row transformation (no shuffle) except
:func:`dedupe_reports` and the repeated-row count of :func:`quality_report`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions import times
from kerbside.functions._cols import with_once
from kerbside.functions.keys import row_hash
from kerbside.sources.feed_csv import feed_month_start

RECORDED = "recorded_at_time"
SCHEDULED = "scheduled_arrival_time"

# Typed companions of the cleaned time texts, kept by ``keep_typed``.
TYPED_RECORDED = "_recorded_ts"
TYPED_SCHEDULED = "_fixed_ts"


def repair_schedule_columns(df: DataFrame, tolerance: float = 12.0) -> DataFrame:
    """Add ``_recorded_ts``, ``_shift`` and ``_fixed_ts`` helper columns, each computed once per row."""
    df = with_once(df, **{TYPED_RECORDED: times.parse_report_time(RECORDED), "_clock": times.clock_number(SCHEDULED)})
    clock = times.number_seconds("_clock")
    df = df.withColumn("_shift", times.schedule_shift_days(TYPED_RECORDED, clock, tolerance))
    return with_once(df, **{TYPED_SCHEDULED: times.repaired_schedule(TYPED_RECORDED, clock, "_shift")}).drop("_clock")


def drop_missing_times(df: DataFrame) -> DataFrame:
    """Keep rows whose recorded and scheduled times are both present."""
    return df.where(F.col(RECORDED).isNotNull() & F.col(SCHEDULED).isNotNull())


def clean_bus_records(df: DataFrame, tolerance: float = 12.0, keep_typed: bool = False) -> DataFrame:
    """Ingest cleaning: drop rows missing a time, date the timetable clock, normalise time text.

    The recorded time is read strictly ('yyyy-MM-dd HH:mm:ss', blank or 'T');
    other text becomes NULL but the row stays. The scheduled clock gets the
    recorded date and at most a one-day shift (see
    :func:`kerbside.functions.times.schedule_shift_days`). Both are written
    back as 'yyyy-MM-dd HH:mm:ss' text; every other column passes unchanged.

    With ``keep_typed`` the two times are also kept as timestamps
    (``_recorded_ts``, ``_fixed_ts``), so staging in the same plan uses them
    instead of reading the texts back.
    """
    cols = df.columns
    fixed = repair_schedule_columns(drop_missing_times(df), tolerance)
    out = fixed.withColumns(
        {
            RECORDED: times.format_timestamp(TYPED_RECORDED),
            SCHEDULED: times.format_timestamp(TYPED_SCHEDULED),
        }
    )
    return out.select(*cols, *([TYPED_RECORDED, TYPED_SCHEDULED] if keep_typed else []))


def repair_scheduled_time(df: DataFrame, tolerance: float = 12.0) -> DataFrame:
    """Each dated clock with the day shift it needed ('forward', 'back', 'none').

    Rows missing either time are dropped; an unreadable recorded time or
    clock gives NULL ``FixedTime`` and ``Shift``.
    """
    fixed = repair_schedule_columns(drop_missing_times(df), tolerance)
    shift = F.col("_shift")
    name = F.when(shift == 1, "forward").when(shift == -1, "back").when(shift == 0, "none")
    return fixed.select(
        RECORDED,
        SCHEDULED,
        times.format_timestamp("_fixed_ts").alias("FixedTime"),
        F.when(F.col("_fixed_ts").isNotNull(), name).alias("Shift"),
    )


# Parts that the rows of one input split are dealt out to.
PARTS_PER_SPLIT = 16


def dedupe_reports(df: DataFrame) -> DataFrame:
    """One copy of each exactly repeated row (all columns, NULLs equal).

    Rows are dealt out by their values before they are compared, to more parts
    where there is more input, so what one task holds does not grow with it.
    """
    return df.repartition(PARTS_PER_SPLIT * df.rdd.getNumPartitions(), *df.columns).distinct()


# ---------------------------------------------------------------- quality checks

def _valid_location() -> Column:
    lat, lon = F.col("vehicle_location_latitude"), F.col("vehicle_location_longitude")
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & ~((lat == 0) & (lon == 0))
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
    )


def _bad_recorded() -> Column:
    return F.col(RECORDED).isNotNull() & times.parse_report_time(RECORDED).isNull()


def _bad_clock() -> Column:
    return F.col(SCHEDULED).isNotNull() & ~F.col(SCHEDULED).rlike(times.CLOCK_PATTERN)


def first_failed_check(df: DataFrame) -> Column:
    """Name of the first failed usability check of a raw report, NULL if none."""
    return (
        F.when(F.col(RECORDED).isNull() | F.col(SCHEDULED).isNull(), F.lit("missing_time"))
        .when(_bad_recorded(), F.lit("bad_recorded_time"))
        .when(_bad_clock(), F.lit("bad_clock"))
        .when(~_valid_location(), F.lit("bad_location"))
    )


def split_quarantine(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows unchanged, failing rows with a ``reason`` column)."""
    tagged = df.withColumn("reason", first_failed_check(df))
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return clean, bad


QUALITY_CHECKS = [
    "missing_recorded",
    "missing_scheduled",
    "bad_recorded_time",
    "bad_clock",
    "missing_expected",
    "bad_location",
    "missing_stop",
    "missing_direction",
    "repeated_row",
    "late_delivery",
]


def quality_report(df: DataFrame) -> DataFrame:
    """Rows failing each data-quality check, one row per check (0 when none).

    One shuffle of small rows: a row is two hashes of its values and the
    checks it fails, one bit each. Equal ones are counted, then summed.
    """
    rec_ts = times.parse_report_time(RECORDED)
    late = rec_ts.isNotNull() & (times.month_start(rec_ts) < feed_month_start("feed_file"))
    flags = {
        "missing_recorded": F.col(RECORDED).isNull(),
        "missing_scheduled": F.col(SCHEDULED).isNull(),
        "bad_recorded_time": _bad_recorded(),
        "bad_clock": _bad_clock(),
        "missing_expected": F.col("expected_arrival_time").isNull(),
        "bad_location": ~_valid_location(),
        "missing_stop": F.col("next_stop_point_name").isNull(),
        "missing_direction": F.col("direction_ref").isNull(),
        "late_delivery": F.coalesce(late, F.lit(False)),
    }
    failed = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(flags.values())), F.lit(0))
    # Two hashes of different kinds: one of 64 bits alone could take two of very many rows for equal.
    rows = df.select(row_hash(*df.columns).alias("_row"), F.hash(*df.columns).alias("_row2"), failed.alias("_failed"))
    groups = rows.groupBy("_row", "_row2", "_failed").agg(F.count(F.lit(1)).alias("_n"))
    sums = [
        F.sum(F.when(F.col("_failed").bitwiseAND(1 << i) != 0, F.col("_n")).otherwise(0)).alias(k)
        for i, k in enumerate(flags)
    ]
    sums.append(F.sum(F.col("_n") - 1).alias("repeated_row"))
    totals = groups.agg(*sums)
    stack = ", ".join(f"'{k}', coalesce(cast(`{k}` as bigint), 0L)" for k in QUALITY_CHECKS)
    return totals.selectExpr(f"stack({len(QUALITY_CHECKS)}, {stack}) as (check, rows)")
