"""A warehouse kept current by deliveries, and stored totals: equal to a full build, whatever happens between."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from kerbside.operators import marts, weather
from kerbside.plans import model, refresh
from kerbside.plans.versions import VersionedTables
from kerbside.sources import tables
from tests.compare import _close, normalise


def folder() -> str:
    return tempfile.mkdtemp(prefix="kerbside-versions-")


def test_versions_publish_all_tables_at_once(spark):
    root = folder()
    rows = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "part string, n int")
    writer = VersionedTables(spark, root)
    assert writer.read("t") is None
    assert writer.add("t", rows, by="part") == ["a", "b", "none"]
    writer.put("u", rows.drop("part"))
    assert VersionedTables(spark, root).read("t") is None  # not published yet
    writer.publish("first")

    late = VersionedTables(spark, root)
    writer.add("t", rows.where("n = 1"), by="part")
    writer.put("t", rows.where("n = 2").withColumn("n", F.lit(9)), by="part", parts=["b"])
    writer.publish("second")
    now = VersionedTables(spark, root)
    assert sorted(r.n for r in now.read("t").collect()) == [1, 1, 3, 9]
    assert [r.n for r in now.read("t", ["b", "c"]).collect()] == [9] and now.read("t", ["c"]).count() == 0
    assert now.marks == ["first", "second"] and now.read("u").count() == 3
    with pytest.raises(ValueError):
        now.put("t", rows, by="part", parts=["b"])
    assert sorted(r.n for r in late.read("t").collect()) == [1, 2, 3]  # an old version stays readable
    with pytest.raises(RuntimeError):
        late.publish("third")


def assert_equal_tables(found, expected):
    for name in expected:
        a, b = (normalise(df.select(*sorted(expected[name].columns)).collect(), 7) for df in (found[name], expected[name]))
        assert len(a) == len(b), name
        assert all(_close(x, y) for x, y in zip(a, b)), name


def full_build(spark, data_dir, raw, wide):
    from kerbside.operators import cleaning, delays, facts, staging, stops

    stg = staging.stg_bus_records(cleaning.clean_bus_records(raw, keep_typed=True))
    hourly = weather.int_weather_city(wide["temperature"], wide["humidity"], wide["weather_description"])
    delay, stop = delays.int_bus_delays(stg), stops.int_bus_stops(stg)
    fact = facts.bus_delays(delay, hourly, stop)
    return {
        "int_bus_delays": delay, "int_bus_stops": stop, "bus_delays": fact,
        "delay_per_line_stop_weekday": marts.delay_per_line_stop_weekday(fact, stop),
        "delay_per_line_weather": marts.delay_per_line_weather(fact),
    }


def test_totals_do_not_depend_on_the_order_of_deliveries(spark, sf0001):
    raw, wide, root = tables.bus_positions(spark, sf0001), model.weather_tables(spark, sf0001), folder()
    found = refresh.delay_metric_store(spark, sf0001, warehouse=root)
    assert normalise(refresh.delay_metric_store(spark, sf0001, warehouse=root).collect()) == normalise(found.collect())
    full = full_build(spark, sf0001, raw.where("feed_file is not null"), wide)
    assert_equal_tables(refresh.marts_from_totals(VersionedTables(spark, root)), {k: v for k, v in full.items() if k.startswith("delay_per")})
    rows = found.collect()
    lines = {r.BusLineId for r in rows}
    for grain in ("day", "week", "month", "quarter", "year"):
        mine = [r for r in rows if r.Grain == grain]
        periods = sorted({r.PeriodStart for r in mine})
        assert len(mine) == len(lines) * len(periods)
        exact = {(r.PeriodStart, r.BusLineId): r.AverageDelay for r in marts.metric_by_grain(full["bus_delays"], grain).collect()}
        assert sum(r.Reports > 0 for r in mine) == len(exact)
        assert all(_close(r.AverageDelay, exact.get((r.PeriodStart, r.BusLineId))) for r in mine)
        if grain == "day":
            assert len(periods) == (periods[-1] - periods[0]).days + 1
