"""Model jobs compared with their reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from kerbside.plans import model, model_sql
from tests.compare import assert_same_rows

CASES = [
    ("clean_bus_records", model_sql.CLEAN_BUS_RECORDS_SQL),
    ("repair_scheduled_time", model_sql.REPAIR_SCHEDULED_TIME_SQL),
    ("stg_bus_records", model_sql.STG_BUS_RECORDS_SQL),
    ("stg_temperature", model_sql.STG_TEMPERATURE_SQL),
    ("stg_humidity", model_sql.STG_HUMIDITY_SQL),
    ("stg_weather_description", model_sql.STG_WEATHER_DESCRIPTION_SQL),
    ("int_bus_delays", model_sql.INT_BUS_DELAYS_SQL),
    ("recorded_basis_delays", model_sql.RECORDED_BASIS_DELAYS_SQL),
    ("int_bus_stops", model_sql.INT_BUS_STOPS_SQL),
    ("int_weather_city", model_sql.INT_WEATHER_CITY_SQL),
    ("bus_delays", model_sql.BUS_DELAYS_SQL),
    ("bus_delays_keep_unmatched", model_sql.BUS_DELAYS_KEEP_UNMATCHED_SQL),
    ("delay_per_line_stop_weekday", model_sql.DELAY_PER_LINE_STOP_WEEKDAY_SQL),
    ("delay_per_line_weather", model_sql.DELAY_PER_LINE_WEATHER_SQL),
    ("slice_delays", model_sql.SLICE_DELAYS_SQL),
    ("rank_lines", model_sql.RANK_LINES_SQL),
    ("delay_by_weekday", model_sql.DELAY_BY_WEEKDAY_SQL),
    ("delay_hotspots", model_sql.DELAY_HOTSPOTS_SQL),
    ("distinct_lines", model_sql.DISTINCT_LINES_SQL),
    ("delay_high_water_mark", model_sql.DELAY_HIGH_WATER_MARK_SQL),
    ("dense_monthly_line_delay", model_sql.DENSE_MONTHLY_LINE_DELAY_SQL),
    ("delay_metric_by_grain", model_sql.DELAY_METRIC_BY_GRAIN_SQL),
    ("delay_model_build", model_sql.BUS_DELAYS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, name, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(model, name)(spark, data_dir), data_dir, sql)
