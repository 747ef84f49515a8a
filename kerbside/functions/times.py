"""Column expressions for the feed's time values.

All timestamps are wall-clock values without a zone (``timestamp_ntz``).
Every expression here avoids the session time zone: hours and months are
rebuilt from their fields instead of ``date_trunc``, which would move
values that fall into a daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions._cols import as_col

# A report time as the feed writes it: date, blank or 'T', time of day.
REPORT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"

# A timetable clock: hours (may exceed 23), minutes and seconds 0-59.
CLOCK_PATTERN = r"^(\d+):([0-5]\d):([0-5]\d)\z"

SECONDS_PER_DAY = 86400

# The last date that 'yyyy-MM-dd' can write.
LAST_DATE = "9999-12-31"

# Weekday names for Spark's numbering, Sunday 1 to Saturday 7.
WEEKDAY_NAMES = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]


def parse_report_time(c) -> Column:
    """Read 'yyyy-MM-dd HH:mm:ss' (or with 'T') as a timestamp; anything else is NULL.

    A text that does not match extracts as '' and casts to NULL, so the
    input is used once and no conditional is needed.
    """
    matched = F.regexp_extract(as_col(c), REPORT_TIME_PATTERN, 0)
    return F.translate(matched, "T", " ").try_cast("timestamp_ntz")


# Day and month, either first, then the year, and a time of day with or without seconds.
LOCAL_TIME_PATTERN = r"^(\d{1,2})([/.-])(\d{1,2})\2(\d{4})[ T](\d{1,2}:\d{2})(:\d{2})?\z"


def parse_local_time(c, day_first: bool) -> Column:
    """Read '31/12/2028 08:15' (``day_first``) or '12/31/2028 08:15' as a timestamp; year-first times are read too.

    Anything else is NULL.
    """
    day, month = (1, 3) if day_first else (3, 1)
    part = {name: F.regexp_extract(as_col(c), LOCAL_TIME_PATTERN, i) for name, i in {"d": day, "m": month, "y": 4, "t": 5, "s": 6}.items()}
    text = F.concat(part["y"], F.lit("-"), F.lpad(part["m"], 2, "0"), F.lit("-"), F.lpad(part["d"], 2, "0"), F.lit(" "), part["t"], part["s"])
    return F.coalesce(parse_report_time(c), text.try_cast("timestamp_ntz"))


def format_timestamp(c) -> Column:
    """Render a whole-second timestamp as 'yyyy-MM-dd HH:mm:ss' (NULL stays NULL)."""
    return as_col(c).cast("timestamp_ntz").cast("string")


def clock_number(c) -> Column:
    """An 'H:MM:SS' clock as the number HMMSS; hours may exceed 23.

    Unreadable text (``--:--:--``, minutes or seconds above 59, more digits
    than a bigint holds) gives NULL: it extracts as '' and casts to NULL.
    """
    return F.translate(F.regexp_extract(as_col(c), CLOCK_PATTERN, 0), ":", "").try_cast("bigint")


def number_seconds(n) -> Column:
    """Seconds after midnight of a clock read by :func:`clock_number`."""
    n = as_col(n)
    # A minute is written as 100 and an hour as 10,000: 40 and 2,400 more than their seconds.
    return n - F.floor(n / F.lit(100)) * 40 - F.floor(n / F.lit(10_000)) * 2400


def clock_seconds(c) -> Column:
    """Seconds after midnight of an 'H:MM:SS' clock; NULL where :func:`clock_number` is."""
    return number_seconds(clock_number(c))


def seconds_of_day(ts) -> Column:
    ts = as_col(ts)
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def start_of_day(ts) -> Column:
    """Midnight of the timestamp's date."""
    return F.to_date(as_col(ts)).cast("timestamp_ntz")


def schedule_shift_days(recorded_ts, clock_secs, tolerance: float = 12.0) -> Column:
    """Day shift (+1, 0, -1) that dates a timetable clock next to its report.

    The candidate is midnight of the recorded date plus the clock. With
    ``delta`` = recorded minus candidate in hours, the candidate moves one
    day forward when ``delta > tolerance`` and one day back when
    ``delta < -tolerance``; both comparisons are strict and at most one
    shift is made. NULL when either input is NULL.
    """
    delta_hours = (seconds_of_day(recorded_ts) - as_col(clock_secs)) / F.lit(3600.0)
    # (delta > tol) - (delta < -tol): +1, -1 or 0, and NULL when delta is NULL.
    forward = (delta_hours > F.lit(float(tolerance))).cast("int")
    back = (delta_hours < F.lit(-float(tolerance))).cast("int")
    return forward - back


def repaired_schedule(recorded_ts, clock_secs, shift_days) -> Column:
    """Midnight of the recorded date + clock + shift, as a timestamp; NULL after the year 9999."""
    offset = as_col(clock_secs) + as_col(shift_days) * SECONDS_PER_DAY
    days_left = F.datediff(F.lit(LAST_DATE).cast("date"), F.to_date(as_col(recorded_ts)))
    within = F.when(offset < (days_left.cast("bigint") + 1) * SECONDS_PER_DAY, offset)
    return F.timestamp_add("SECOND", within, start_of_day(recorded_ts))


def hour_start(ts) -> Column:
    """Round down to the hour without touching the session time zone."""
    ts = as_col(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def month_start(ts) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(as_col(ts)), "month")


def day_of_week(ts) -> Column:
    """Weekday of the date, Sunday 1 to Saturday 7, as bigint."""
    return F.dayofweek(F.to_date(as_col(ts))).cast("bigint")


def weekday_name(n) -> Column:
    """'Sun'..'Sat' for 1..7; anything else (0, 8, negatives, NULL) is NULL."""
    n = as_col(n)
    expr = None
    for i, name in enumerate(WEEKDAY_NAMES, start=1):
        expr = (F.when(n == i, F.lit(name)) if expr is None else expr.when(n == i, F.lit(name)))
    return expr


def month_name(d) -> Column:
    """Short English month name, 'Jan'..'Dec'."""
    return F.date_format(as_col(d), "MMM")


def period_start(ts, grain: str) -> Column:
    """First day of the period holding the date of ``ts``.

    ``grain`` is one of day, week (weeks start on Sunday), month, quarter
    (January, April, July, October) or year.
    """
    d = F.to_date(as_col(ts))
    grain = grain.lower()
    if grain == "day":
        return d
    if grain == "week":
        return F.date_sub(d, F.dayofweek(d) - 1)
    if grain in ("month", "quarter", "year"):
        return F.trunc(d, grain)
    raise ValueError(f"unknown time grain {grain!r}")


# Distance between the starts of two periods that follow each other.
GRAIN_STEPS = {
    "day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAY", "month": "INTERVAL 1 MONTH", "quarter": "INTERVAL 3 MONTH", "year": "INTERVAL 1 YEAR"
}


def ntz_literal(value) -> Column:
    """A wall-clock literal (datetime, date or text) as ``timestamp_ntz``, zone-free."""
    text = value.isoformat(sep=" ") if hasattr(value, "hour") else str(value)
    return F.lit(text).cast("timestamp_ntz")


EPOCH = "1970-01-01 00:00:00"


def seconds_since_epoch(ts) -> Column:
    """Whole seconds from 1970-01-01 00:00 to a wall-clock time.

    Built from the date and the time of day, so no time zone is involved
    (``timestamp_diff`` would first convert to a zoned timestamp).
    """
    ts = as_col(ts)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * SECONDS_PER_DAY + seconds_of_day(ts)


def hours_since_epoch(ts) -> Column:
    """Whole hours from 1970-01-01 00:00 to a wall-clock time, zone-free."""
    return F.floor(seconds_since_epoch(ts) / 3600).cast("bigint")


def seconds_between(start, end) -> Column:
    """``end`` minus ``start`` in whole seconds, wall clock, zone-free."""
    return seconds_since_epoch(end) - seconds_since_epoch(start)
