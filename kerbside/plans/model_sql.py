"""Reference SQL (DuckDB dialect) stating what the model jobs return.

Each constant is one self-contained query over the raw tables registered
as views under their own names (``bus_positions``, ``temperature``,
``humidity``, ``weather_description``). Tests run them in DuckDB and
compare with the Spark jobs; they are a second, independent statement of
each rule, not the implementation.
"""

from __future__ import annotations

NULL_SENTINEL = "'_dbt_utils_surrogate_key_null_'"


def _parse_ts(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_cast(replace({c}, 'T', ' ') AS TIMESTAMP) END"
    )


def _key(*cols: str) -> str:
    parts = ", ".join(f"coalesce(cast({c} AS VARCHAR), {NULL_SENTINEL})" for c in cols)
    return f"md5(concat_ws('-', {parts}))"


_CLOCK = (
    "CASE WHEN regexp_full_match(scheduled_arrival_time, '(\\d+):([0-5]\\d):([0-5]\\d)') THEN "
    "try_cast(split_part(scheduled_arrival_time, ':', 1) AS BIGINT) * 3600 "
    "+ cast(split_part(scheduled_arrival_time, ':', 2) AS BIGINT) * 60 "
    "+ cast(split_part(scheduled_arrival_time, ':', 3) AS BIGINT) END"
)

_DELTA = "((hour(_rec) * 3600 + minute(_rec) * 60 + second(_rec)) - _clk) / 3600.0"

# Raw reports with the repaired schedule: _rec (timestamp), _clk (seconds), _shift, _fixed.
REPAIRED_CTE = f"""
_parsed AS (
    SELECT *, {_parse_ts('recorded_at_time')} AS _rec, {_CLOCK} AS _clk
    FROM bus_positions
    WHERE recorded_at_time IS NOT NULL AND scheduled_arrival_time IS NOT NULL
),
_shifted AS (
    SELECT *,
        CASE WHEN {_DELTA} > 12 THEN 1 WHEN {_DELTA} < -12 THEN -1
             WHEN {_DELTA} IS NOT NULL THEN 0 END AS _shift
    FROM _parsed
),
_repaired AS (
    SELECT *, date_trunc('day', _rec) + to_seconds(_clk + _shift * 86400) AS _fixed FROM _shifted
)"""

CLEAN_CTE = f"""{REPAIRED_CTE},
clean AS (
    SELECT * EXCLUDE (_rec, _clk, _shift, _fixed) REPLACE (
        strftime(_rec, '%Y-%m-%d %H:%M:%S') AS recorded_at_time,
        strftime(_fixed, '%Y-%m-%d %H:%M:%S') AS scheduled_arrival_time)
    FROM _repaired
)"""

_LINE = ("published_line_name", "direction_ref", "origin_name", "destination_name")

STG_CTE = f"""{CLEAN_CTE},
stg AS (
    SELECT
        {_key('recorded_at_time', *_LINE, 'vehicle_ref')} AS RecordId,
        {_parse_ts('recorded_at_time')} AS RecordDateTime,
        {_parse_ts('expected_arrival_time')} AS ExpectedArrivalDateTime,
        {_parse_ts('scheduled_arrival_time')} AS ScheduledArrivalDateTime,
        {_key(*_LINE)} AS BusLineId,
        published_line_name AS BusLineName,
        direction_ref AS BusLineDirection,
        origin_name AS BusLineOrigin,
        destination_name AS BusLineDestination,
        CASE WHEN vehicle_location_longitude IS NOT NULL AND vehicle_location_latitude IS NOT NULL
                  AND vehicle_location_latitude BETWEEN -90 AND 90
             THEN struct_pack(lon := vehicle_location_longitude, lat := vehicle_location_latitude) END
            AS VehicleLocation,
        {_key(*_LINE, 'next_stop_point_name')} AS BusStopId,
        next_stop_point_name AS BusStopName,
        arrival_proximity_text AS BusStatus,
        vehicle_ref
    FROM clean
)"""

DELAYS_CTE = f"""{STG_CTE},
delays AS (
    SELECT RecordId, RecordDateTime,
        cast(dayofweek(cast(RecordDateTime AS DATE)) + 1 AS BIGINT) AS DayOfWeek,
        BusLineId, BusLineName, BusLineDirection, BusLineOrigin, BusLineDestination, BusStopId,
        cast(epoch(ExpectedArrivalDateTime) - epoch(ScheduledArrivalDateTime) AS BIGINT) AS DelaySeconds
    FROM stg
    WHERE BusStatus = 'at stop'
      AND ExpectedArrivalDateTime IS NOT NULL AND ScheduledArrivalDateTime IS NOT NULL
)"""

STOPS_CTE = f"""{DELAYS_CTE},
_stop_sums AS (
    SELECT BusStopId, BusLineId, BusStopName,
        sum(cos(radians(VehicleLocation.lat)) * cos(radians(VehicleLocation.lon))) AS x,
        sum(cos(radians(VehicleLocation.lat)) * sin(radians(VehicleLocation.lon))) AS y,
        sum(sin(radians(VehicleLocation.lat))) AS z
    FROM stg WHERE BusStatus = 'at stop'
    GROUP BY BusStopId, BusLineId, BusStopName
),
stops AS (
    SELECT BusStopId, BusLineId, BusStopName,
        CASE WHEN sqrt(x * x + y * y + z * z) >= 1e-12
             THEN struct_pack(lon := degrees(atan2(y, x)), lat := degrees(atan2(z, sqrt(x * x + y * y)))) END
            AS BusStopLocation
    FROM _stop_sums
)"""


def _long(table: str, value: str, expr: str, cities: str = "COLUMNS(* EXCLUDE (datetime))") -> str:
    return f"""
    SELECT {_key('datetime', 'City')} AS RecordId, {_parse_ts('datetime')} AS RecordDateTime, City,
        {expr} AS {value}
    FROM {table} UNPIVOT INCLUDE NULLS (v FOR City IN ({cities}))"""


STG_TEMPERATURE_SQL = _long("temperature", "Temperature", "cast(v AS DOUBLE) - 273.15")
STG_HUMIDITY_SQL = _long("humidity", "Humidity", "cast(v AS DOUBLE)")
STG_WEATHER_DESCRIPTION_SQL = _long("weather_description", "Weather", "cast(v AS VARCHAR)")

WEATHER_CTE = f"""
_t AS ({_long('temperature', 'Temperature', 'cast(v AS DOUBLE) - 273.15', 'new_york')}),
_h AS ({_long('humidity', 'Humidity', 'cast(v AS DOUBLE)', 'new_york')}),
_d AS ({_long('weather_description', 'Weather', 'cast(v AS VARCHAR)', 'new_york')}),
weather AS (
    SELECT _t.RecordDateTime, _h.Humidity, _t.Temperature, _d.Weather
    FROM _t JOIN _h ON _t.RecordDateTime = _h.RecordDateTime
            JOIN _d ON _t.RecordDateTime = _d.RecordDateTime
)"""

FACT_CTE = f"""{STOPS_CTE},{WEATHER_CTE},
fact AS (
    SELECT d.RecordId, d.RecordDateTime, d.DayOfWeek, d.BusLineId, d.BusLineName, d.BusLineDirection,
        d.BusLineOrigin, d.BusLineDestination, d.BusStopId, s.BusStopName, s.BusStopLocation,
        d.DelaySeconds, w.Weather, w.Humidity, w.Temperature
    FROM delays d
    JOIN weather w ON w.RecordDateTime = date_trunc('hour', d.RecordDateTime)
    JOIN stops s ON s.BusStopId = d.BusStopId
)"""

_WEEKDAY_NAME = (
    "CASE DayOfWeek WHEN 1 THEN 'Sun' WHEN 2 THEN 'Mon' WHEN 3 THEN 'Tue' WHEN 4 THEN 'Wed' "
    "WHEN 5 THEN 'Thu' WHEN 6 THEN 'Fri' WHEN 7 THEN 'Sat' END"
)
_MONTH = "cast(date_trunc('month', RecordDateTime) AS DATE)"

CLEAN_BUS_RECORDS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

REPAIR_SCHEDULED_TIME_SQL = f"""WITH {REPAIRED_CTE}
SELECT recorded_at_time, scheduled_arrival_time,
    strftime(_fixed, '%Y-%m-%d %H:%M:%S') AS FixedTime,
    CASE WHEN _fixed IS NULL THEN NULL WHEN _shift = 1 THEN 'forward' WHEN _shift = -1 THEN 'back'
         ELSE 'none' END AS Shift
FROM _repaired"""

STG_BUS_RECORDS_SQL = f"WITH {STG_CTE} SELECT * EXCLUDE (vehicle_ref) FROM stg"

INT_BUS_DELAYS_SQL = f"WITH {DELAYS_CTE} SELECT * FROM delays"

RECORDED_BASIS_DELAYS_SQL = f"""WITH {STG_CTE}
SELECT RecordId, RecordDateTime,
    cast(dayofweek(cast(RecordDateTime AS DATE)) + 1 AS BIGINT) AS DayOfWeek,
    BusLineId, BusLineName, BusLineDirection, BusLineOrigin, BusLineDestination, BusStopId,
    cast(epoch(RecordDateTime) - epoch(ScheduledArrivalDateTime) AS BIGINT) AS DelaySeconds
FROM stg
WHERE BusStatus = 'at stop' AND ExpectedArrivalDateTime IS NOT NULL AND ScheduledArrivalDateTime IS NOT NULL"""

INT_BUS_STOPS_SQL = f"WITH {STOPS_CTE} SELECT * FROM stops"

INT_WEATHER_CITY_SQL = f"WITH {WEATHER_CTE} SELECT * FROM weather"

BUS_DELAYS_SQL = f"WITH {FACT_CTE} SELECT * FROM fact"

BUS_DELAYS_KEEP_UNMATCHED_SQL = f"""WITH {STOPS_CTE},{WEATHER_CTE}
SELECT d.RecordId, d.RecordDateTime, d.DayOfWeek, d.BusLineId, d.BusLineName, d.BusLineDirection,
    d.BusLineOrigin, d.BusLineDestination, d.BusStopId, s.BusStopName, s.BusStopLocation,
    d.DelaySeconds, w.Weather, w.Humidity, w.Temperature
FROM delays d
LEFT JOIN weather w ON w.RecordDateTime = date_trunc('hour', d.RecordDateTime)
JOIN stops s ON s.BusStopId = d.BusStopId"""

DELAY_PER_LINE_STOP_WEEKDAY_SQL = f"""WITH {FACT_CTE},
agg AS (
    SELECT {_MONTH} AS DateMonth, BusLineId, BusStopId, DayOfWeek, avg(DelaySeconds) AS AverageDelay
    FROM fact GROUP BY ALL
),
lines AS (SELECT DISTINCT BusLineId, BusLineName, BusLineDirection FROM fact)
SELECT a.DateMonth, strftime(a.DateMonth, '%b') AS MonthName, a.DayOfWeek,
    {_WEEKDAY_NAME.replace('DayOfWeek', 'a.DayOfWeek')} AS DayOfWeekName,
    a.BusLineId, l.BusLineName, l.BusLineDirection, a.BusStopId, s.BusStopLocation, a.AverageDelay
FROM agg a JOIN stops s ON s.BusStopId = a.BusStopId JOIN lines l ON l.BusLineId = a.BusLineId"""

DELAY_PER_LINE_WEATHER_SQL = f"""WITH {FACT_CTE},
agg AS (
    SELECT {_MONTH} AS DateMonth, BusLineId, Weather, avg(DelaySeconds) AS AverageDelay
    FROM fact GROUP BY ALL
),
lines AS (SELECT DISTINCT BusLineId, BusLineName, BusLineDirection FROM fact)
SELECT a.DateMonth, strftime(a.DateMonth, '%b') AS MonthName, a.BusLineId, l.BusLineName,
    a.Weather, a.AverageDelay
FROM agg a JOIN lines l ON l.BusLineId = a.BusLineId"""

SLICE_DELAYS_SQL = f"""WITH {FACT_CTE}
SELECT * FROM fact
WHERE RecordDateTime >= TIMESTAMP '2028-03-01 00:00:00' AND RecordDateTime < TIMESTAMP '2028-04-01 00:00:00'
  AND BusLineName IN ('TX1') AND BusLineDirection IN (0, 1) AND DayOfWeek IN (2, 3, 4, 5, 6)"""

RANK_LINES_SQL = f"""WITH {FACT_CTE},
per_line AS (
    SELECT BusLineId, min(BusLineName) AS BusLineName, min(BusLineDirection) AS BusLineDirection,
        avg(DelaySeconds) AS AverageDelay, count(*) AS Reports
    FROM fact GROUP BY BusLineId
)
SELECT cast(row_number() OVER (ORDER BY AverageDelay DESC, BusLineId) AS BIGINT) AS Rank,
    BusLineId, BusLineName, BusLineDirection, AverageDelay, cast(Reports AS BIGINT) AS Reports
FROM per_line"""

DELAY_BY_WEEKDAY_SQL = f"""WITH {FACT_CTE}
SELECT {_MONTH} AS DateMonth, DayOfWeek, {_WEEKDAY_NAME} AS DayOfWeekName,
    avg(DelaySeconds) AS AverageDelay, cast(count(*) AS BIGINT) AS Reports
FROM fact GROUP BY ALL"""

DELAY_HOTSPOTS_SQL = f"""WITH {FACT_CTE}
SELECT BusStopId, min(BusStopName) AS BusStopName, min(BusLineId) AS BusLineId,
    min(BusStopLocation) AS BusStopLocation, avg(DelaySeconds) AS AverageDelay,
    cast(count(*) AS BIGINT) AS Reports
FROM fact GROUP BY BusStopId"""

DISTINCT_LINES_SQL = f"WITH {FACT_CTE} SELECT DISTINCT BusLineId, BusLineName, BusLineDirection FROM fact"

DELAY_HIGH_WATER_MARK_SQL = f"""WITH {DELAYS_CTE}
SELECT max(RecordDateTime) AS HighWaterMark, cast(count(*) AS BIGINT) AS Rows FROM delays"""

DENSE_MONTHLY_LINE_DELAY_SQL = f"""WITH {FACT_CTE},
monthly AS (
    SELECT BusLineId, {_MONTH} AS DateMonth, avg(DelaySeconds) AS AverageDelay, count(*) AS Reports
    FROM fact GROUP BY ALL
),
months AS (
    SELECT cast(unnest(generate_series(min(DateMonth), max(DateMonth), INTERVAL 1 MONTH)) AS DATE) AS DateMonth
    FROM monthly
),
spine AS (SELECT l.BusLineId, m.DateMonth FROM (SELECT DISTINCT BusLineId FROM monthly) l, months m)
SELECT s.DateMonth, s.BusLineId, m.AverageDelay, cast(coalesce(m.Reports, 0) AS BIGINT) AS Reports
FROM spine s LEFT JOIN monthly m ON m.BusLineId = s.BusLineId AND m.DateMonth = s.DateMonth"""

DELAY_METRIC_BY_GRAIN_SQL = f"""WITH {FACT_CTE}
SELECT cast(cast(RecordDateTime AS DATE) - cast(dayofweek(cast(RecordDateTime AS DATE)) AS INTEGER) AS DATE)
        AS PeriodStart,
    BusLineId, avg(DelaySeconds) AS AverageDelay
FROM fact GROUP BY ALL"""

STAGING_TEST_RUN_SQL = f"""WITH {STG_CTE}
SELECT * EXCLUDE (vehicle_ref) FROM stg ORDER BY RecordId LIMIT 100"""
