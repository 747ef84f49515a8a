"""Reference SQL (DuckDB dialect) stating what the analysis jobs return.

Same conventions as :mod:`kerbside.plans.model_sql`: one self-contained
query per job over the raw tables registered under their own names.
"""

from __future__ import annotations

from kerbside.plans.model_sql import DELAYS_CTE, FACT_CTE, STG_CTE, _parse_ts

_MONTH = "cast(date_trunc('month', RecordDateTime) AS DATE)"
_FEED_MONTH = (
    "try_cast(regexp_extract(feed_file, '_(\\d{4})_(\\d{2})_[^_]*$', 1) || '-' || "
    "regexp_extract(feed_file, '_(\\d{4})_(\\d{2})_[^_]*$', 2) || '-01' AS DATE)"
)
_REC = _parse_ts("recorded_at_time")
_BAD_LOCATION = (
    "(vehicle_location_latitude IS NULL OR vehicle_location_longitude IS NULL "
    "OR (vehicle_location_latitude = 0 AND vehicle_location_longitude = 0) "
    "OR NOT vehicle_location_latitude BETWEEN -90 AND 90 "
    "OR NOT vehicle_location_longitude BETWEEN -180 AND 180)"
)
_BAD_CLOCK = "NOT regexp_full_match(scheduled_arrival_time, '\\d+:[0-5]\\d:[0-5]\\d')"

BUS_QUALITY_REPORT_SQL = f"""
WITH flags AS (
    SELECT
        recorded_at_time IS NULL AS missing_recorded,
        scheduled_arrival_time IS NULL AS missing_scheduled,
        recorded_at_time IS NOT NULL AND ({_REC}) IS NULL AS bad_recorded_time,
        scheduled_arrival_time IS NOT NULL AND {_BAD_CLOCK} AS bad_clock,
        expected_arrival_time IS NULL AS missing_expected,
        {_BAD_LOCATION} AS bad_location,
        next_stop_point_name IS NULL AS missing_stop,
        direction_ref IS NULL AS missing_direction,
        coalesce(date_trunc('month', {_REC}) < {_FEED_MONTH}, false) AS late_delivery
    FROM bus_positions
),
sums AS (
    SELECT
        count_if(missing_recorded) AS missing_recorded, count_if(missing_scheduled) AS missing_scheduled,
        count_if(bad_recorded_time) AS bad_recorded_time, count_if(bad_clock) AS bad_clock,
        count_if(missing_expected) AS missing_expected, count_if(bad_location) AS bad_location,
        count_if(missing_stop) AS missing_stop, count_if(missing_direction) AS missing_direction,
        (SELECT count(*) FROM bus_positions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bus_positions))
            AS repeated_row,
        count_if(late_delivery) AS late_delivery
    FROM flags
)
SELECT "check", cast(rows AS BIGINT) AS rows FROM sums
UNPIVOT (rows FOR "check" IN (missing_recorded, missing_scheduled, bad_recorded_time, bad_clock,
    missing_expected, bad_location, missing_stop, missing_direction, repeated_row, late_delivery))"""

LATE_DELIVERY_REPORT_SQL = f"""
SELECT feed_file, cast(count(*) AS BIGINT) AS Rows,
    cast(count_if(date_trunc('month', rec) < {_FEED_MONTH}) AS BIGINT) AS LateRows,
    min(rec) AS OldestRecorded
FROM (SELECT feed_file, {_REC} AS rec FROM bus_positions) WHERE rec IS NOT NULL
GROUP BY feed_file"""

DEDUPE_BUS_RECORDS_SQL = "SELECT DISTINCT * FROM bus_positions"

QUARANTINE_BAD_REPORTS_SQL = f"""
SELECT * FROM (
    SELECT *, CASE
        WHEN recorded_at_time IS NULL OR scheduled_arrival_time IS NULL THEN 'missing_time'
        WHEN ({_REC}) IS NULL THEN 'bad_recorded_time'
        WHEN {_BAD_CLOCK} THEN 'bad_clock'
        WHEN {_BAD_LOCATION} THEN 'bad_location'
    END AS reason
    FROM bus_positions
) WHERE reason IS NOT NULL"""

CSV_SKIP_BAD_LINES_SQL = """
WITH counted AS (
    SELECT feed_file, line_no, line,
        CASE WHEN line = '' THEN 0
             ELSE length(regexp_replace(line, '"[^"]*"', '', 'g'))
                  - length(replace(regexp_replace(line, '"[^"]*"', '', 'g'), ',', '')) + 1 END AS fields
    FROM bus_feed_lines
),
headers AS (SELECT feed_file, line AS header, fields AS header_fields FROM counted WHERE line_no = 1)
SELECT c.feed_file, c.line_no, cast(c.fields AS BIGINT) AS fields,
    r.reason IS NULL AS kept, r.reason
FROM counted c JOIN headers h USING (feed_file),
LATERAL (SELECT CASE WHEN c.line_no = 1 OR c.line = h.header THEN 'header'
                     WHEN c.line = '' THEN 'empty'
                     WHEN c.fields > h.header_fields THEN 'too_many_fields' END AS reason) r"""

FLEET_ACTIVITY_BY_DAY_SQL = f"""
WITH clean AS (
    SELECT {_REC} AS rec, vehicle_ref, published_line_name FROM bus_positions
    WHERE recorded_at_time IS NOT NULL AND scheduled_arrival_time IS NOT NULL
)
SELECT cast(rec AS DATE) AS Day, cast(count(DISTINCT vehicle_ref) AS BIGINT) AS Vehicles,
    cast(count(DISTINCT published_line_name) AS BIGINT) AS Lines, cast(count(*) AS BIGINT) AS Reports
FROM clean WHERE rec IS NOT NULL GROUP BY 1"""

VEHICLE_LINE_ASSIGNMENTS_SQL = f"""
WITH clean AS (
    SELECT {_REC} AS rec, vehicle_ref, published_line_name FROM bus_positions
    WHERE recorded_at_time IS NOT NULL AND scheduled_arrival_time IS NOT NULL
)
SELECT cast(rec AS DATE) AS Day, vehicle_ref,
    list_sort(list(DISTINCT published_line_name) FILTER (WHERE published_line_name IS NOT NULL)) AS LineNames,
    cast(count(*) AS BIGINT) AS Reports
FROM clean WHERE rec IS NOT NULL AND vehicle_ref IS NOT NULL GROUP BY 1, 2"""

DUPLICATE_RECORD_AUDIT_SQL = f"""WITH {STG_CTE},
rows AS (SELECT * EXCLUDE (vehicle_ref) FROM stg),
per_row AS (SELECT RecordId, count(*) AS n FROM rows GROUP BY ALL),
per_row_full AS (SELECT *, count(*) AS n FROM rows GROUP BY ALL)
SELECT RecordId, cast(sum(n) AS BIGINT) AS copies, cast(count(*) AS BIGINT) AS distinct_rows
FROM per_row_full GROUP BY RecordId HAVING sum(n) > 1"""

WEATHER_DUPLICATE_HOURS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS variable, datetime, cast(count(*) AS BIGINT) AS copies FROM {t} "
    "GROUP BY datetime HAVING count(*) > 1"
    for t in ("temperature", "humidity", "weather_description")
)

WEATHER_GAP_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
    WITH h AS (SELECT DISTINCT date_trunc('hour', {_parse_ts('datetime')}) AS h FROM {t}
               WHERE {_parse_ts('datetime')} IS NOT NULL),
    span AS (SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS MissingHour FROM h)
    SELECT '{t}' AS variable, MissingHour FROM span WHERE MissingHour NOT IN (SELECT h FROM h))"""
    for t in ("temperature", "humidity", "weather_description")
)

LINE_EXTENT_SQL = f"""WITH {STG_CTE}
SELECT BusLineId, min(VehicleLocation.lat) AS MinLat, max(VehicleLocation.lat) AS MaxLat,
    min(VehicleLocation.lon) AS MinLon, max(VehicleLocation.lon) AS MaxLon, cast(count(*) AS BIGINT) AS Points
FROM stg WHERE BusStatus = 'at stop' AND VehicleLocation IS NOT NULL GROUP BY BusLineId"""

LINE_ON_TIME_PERFORMANCE_SQL = f"""WITH {DELAYS_CTE}
SELECT BusLineId, {_MONTH} AS DateMonth, cast(count(*) AS BIGINT) AS Reports,
    count_if(DelaySeconds < -60) / count(*) AS EarlyShare,
    count_if(DelaySeconds BETWEEN -60 AND 300) / count(*) AS OnTimeShare,
    count_if(DelaySeconds > 300) / count(*) AS LateShare
FROM delays GROUP BY ALL"""

WEEKDAY_HOUR_HEATMAP_SQL = f"""WITH {DELAYS_CTE}
SELECT BusLineId, DayOfWeek, cast(hour(RecordDateTime) AS BIGINT) AS HourOfDay,
    avg(DelaySeconds) AS AverageDelay, cast(count(*) AS BIGINT) AS Reports
FROM delays GROUP BY ALL"""

STOP_DELAY_RANK_WITHIN_LINE_SQL = f"""WITH {DELAYS_CTE},
per_stop AS (SELECT BusLineId, BusStopId, avg(DelaySeconds) AS AverageDelay, count(*) AS Reports
             FROM delays GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY BusLineId ORDER BY AverageDelay DESC, BusStopId) AS Rank
           FROM per_stop)
SELECT BusLineId, cast(Rank AS BIGINT) AS Rank, BusStopId, AverageDelay, cast(Reports AS BIGINT) AS Reports
FROM ranked WHERE Rank <= 5"""

MONTH_OVER_MONTH_LINE_DELAY_SQL = f"""WITH {DELAYS_CTE},
monthly AS (SELECT BusLineId, {_MONTH} AS DateMonth, avg(DelaySeconds) AS AverageDelay FROM delays GROUP BY ALL)
SELECT m.BusLineId, m.DateMonth, m.AverageDelay, p.AverageDelay AS PreviousAverageDelay,
    m.AverageDelay - p.AverageDelay AS Change
FROM monthly m LEFT JOIN monthly p
  ON p.BusLineId = m.BusLineId AND p.DateMonth = cast(m.DateMonth - INTERVAL 1 MONTH AS DATE)"""

DELAY_PERCENTILES_BY_LINE_SQL = f"""WITH {DELAYS_CTE}
SELECT BusLineId, {_MONTH} AS DateMonth, cast(count(*) AS BIGINT) AS Reports,
    quantile_cont(DelaySeconds, 0.5) AS Median, quantile_cont(DelaySeconds, 0.9) AS P90
FROM delays GROUP BY ALL"""

LINE_DIRECTION_COMPARISON_SQL = f"""WITH {DELAYS_CTE}
SELECT BusLineName, {_MONTH} AS DateMonth,
    avg(DelaySeconds) FILTER (WHERE BusLineDirection = 0) AS Delay0,
    avg(DelaySeconds) FILTER (WHERE BusLineDirection = 1) AS Delay1,
    avg(DelaySeconds) FILTER (WHERE BusLineDirection = 1) - avg(DelaySeconds) FILTER (WHERE BusLineDirection = 0)
        AS Difference
FROM delays WHERE BusLineDirection IS NOT NULL GROUP BY ALL"""

ROLLING_LINE_DELAY_SQL = f"""WITH {DELAYS_CTE},
hourly AS (SELECT BusLineId, date_trunc('hour', RecordDateTime) AS HourStart,
                  sum(DelaySeconds) AS s, count(*) AS n
           FROM delays WHERE RecordDateTime IS NOT NULL GROUP BY ALL)
SELECT BusLineId, HourStart,
    cast(sum(n) OVER w AS BIGINT) AS RollingReports, sum(s) OVER w / sum(n) OVER w AS RollingAverageDelay
FROM hourly
WINDOW w AS (PARTITION BY BusLineId ORDER BY HourStart RANGE BETWEEN INTERVAL 2 HOUR PRECEDING AND CURRENT ROW)"""

DELAY_BY_WEATHER_ALL_LINES_SQL = f"""WITH {FACT_CTE}
SELECT {_MONTH} AS DateMonth, Weather, avg(DelaySeconds) AS AverageDelay, cast(count(*) AS BIGINT) AS Reports
FROM fact GROUP BY ALL"""

DELAY_BY_TEMPERATURE_BAND_SQL = f"""WITH {FACT_CTE}
SELECT cast(floor(Temperature / 5) * 5 AS DOUBLE) AS BandLow, avg(DelaySeconds) AS AverageDelay,
    cast(count(*) AS BIGINT) AS Reports
FROM fact GROUP BY ALL"""

DELAY_BY_HUMIDITY_BAND_SQL = f"""WITH {FACT_CTE}
SELECT cast(floor(Humidity / 10) * 10 AS DOUBLE) AS BandLow, avg(DelaySeconds) AS AverageDelay,
    cast(count(*) AS BIGINT) AS Reports
FROM fact GROUP BY ALL"""

_T = ("temperature", "Temperature", "cast(v AS DOUBLE) - 273.15")
_H = ("humidity", "Humidity", "cast(v AS DOUBLE)")
_D = ("weather_description", "Weather", "cast(v AS VARCHAR)")


def _long_all(table, name, expr):
    return (
        f"SELECT City, {_parse_ts('datetime')} AS RecordDateTime, {expr} AS {name} "
        f"FROM {table} UNPIVOT INCLUDE NULLS (v FOR City IN (COLUMNS(* EXCLUDE (datetime))))"
    )


WEATHER_ALL_CITIES_HOURLY_SQL = f"""
WITH t AS ({_long_all(*_T)}), h AS ({_long_all(*_H)}), d AS ({_long_all(*_D)})
SELECT t.City, t.RecordDateTime, t.Temperature, h.Humidity, d.Weather
FROM t JOIN h ON h.City = t.City AND h.RecordDateTime = t.RecordDateTime
       JOIN d ON d.City = t.City AND d.RecordDateTime = t.RecordDateTime"""

STOP_SPREAD_SQL = f"""WITH {FACT_CTE},
pts AS (SELECT s.BusStopId, s.BusLineId, g.VehicleLocation AS p, s.BusStopLocation AS c
        FROM stg g JOIN stops s ON s.BusStopId = g.BusStopId AND s.BusLineId = g.BusLineId
             AND s.BusStopName IS NOT DISTINCT FROM g.BusStopName
        WHERE g.BusStatus = 'at stop' AND g.VehicleLocation IS NOT NULL AND s.BusStopLocation IS NOT NULL),
d AS (SELECT BusStopId, BusLineId,
        2 * 6371000.0 * asin(least(1.0, sqrt(
            pow(sin(radians(c.lat - p.lat) / 2), 2)
            + cos(radians(p.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - p.lon) / 2), 2)))) AS m
      FROM pts)
SELECT BusStopId, BusLineId, cast(count(*) AS BIGINT) AS Points, avg(m) AS MeanDistanceM, max(m) AS MaxDistanceM
FROM d GROUP BY ALL"""
