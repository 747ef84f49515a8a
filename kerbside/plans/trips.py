"""Jobs over vehicle movements: visits, headways, bunching, trips and line structure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import delays, lines, predictions, visits
from kerbside.plans import model


def delays_with_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    stg = model.staged_reports(spark, data_dir, extra=["vehicle_ref"])
    return delays.int_bus_delays(stg, extra=["vehicle_ref"])


def first_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """One delay per vehicle visit at a stop, from its first at-stop report."""
    return visits.first_arrival_delays(delays_with_vehicle(spark, data_dir))


def stop_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and longest time buses stay at each stop."""
    return visits.stop_dwell_times(delays_with_vehicle(spark, data_dir))


def _headways(spark, data_dir):
    return visits.stop_headways(visits.visits(delays_with_vehicle(spark, data_dir)))


def stop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time between successive bus arrivals at each stop."""
    return _headways(spark, data_dir).drop("BusLineId")


def bunching_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bus bunching (a different bus within 60 s) per line and month."""
    return visits.bunching_events(_headways(spark, data_dir), 60)


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's reports split into trips by 30-minute gaps or a change of line."""
    return visits.vehicle_trips(model.staged_reports(spark, data_dir, extra=["vehicle_ref"]))


def stop_order_along_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order of stops along each line from trip sequences, with each stop's mean delay."""
    stg = model.staged_reports(spark, data_dir, extra=["vehicle_ref"])
    trip_rows = visits.trip_reports(stg, columns=["BusStopId", "BusStopName", "BusStatus"])
    return lines.stop_order_along_line(trip_rows, model.delay_rows(spark, data_dir))


def delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of a delay at one stop carries to the next stop of the trip, per line."""
    return lines.delay_propagation(visits.visits(delays_with_vehicle(spark, data_dir)))


def segment_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running times between successive stops of vehicle trips, by hour of day."""
    stg = model.staged_reports(spark, data_dir, extra=["vehicle_ref"])
    times_and_stop = ["BusStopId", "BusStatus", "ExpectedArrivalDateTime", "ScheduledArrivalDateTime"]
    trip_rows = visits.trip_reports(stg, columns=times_and_stop).withColumnRenamed("_session", "_trip")
    rows = delays.int_bus_delays(
        trip_rows, extra=["vehicle_ref", "_trip"], columns=["RecordDateTime", "BusLineId", "BusStopId", "DelaySeconds"]
    )
    return lines.segment_running_times(visits.visits(rows, first_values=("_trip",)))


def arrival_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well expected arrival times match real arrivals, per line and report status."""
    return predictions.prediction_accuracy(model.staged_reports(spark, data_dir, extra=["vehicle_ref"]))


def stop_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean delay at each stop of a line, listed in stop order along the line."""
    return lines.stop_delay_profile(stop_order_along_line(spark, data_dir), model.delay_rows(spark, data_dir))
