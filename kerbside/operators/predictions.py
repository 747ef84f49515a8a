"""How well the feed's expected arrival times match the arrivals that followed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions import times
from kerbside.operators.delays import AT_STOP

WITHIN_S = 1800


def with_next_arrival(predictions: DataFrame, arrivals: DataFrame, keys: list[str], within_s: int = WITHIN_S) -> DataFrame:
    """Each prediction with ``_arrival``: the first arrival of its ``keys`` from its own time on.

    Both sides need ``_at`` (whole seconds). An arrival more than
    ``within_s`` later does not count; without one, ``_arrival`` is NULL.

    Time is cut into slots as long as the bound, and every arrival stands in its
    own slot and the one before. So all that a prediction can match lies in
    one slot, and a window holds one key's rows of two slots at most: no
    join, and no group that grows with history.
    """
    slot = F.floor(F.col("_at") / within_s)
    asked = predictions.withColumns({"_slot": slot, "_reached": F.lit(None).cast("bigint"), "_asks": F.lit(True)})
    reached = arrivals.select(*keys, "_at", F.explode(F.array(slot, slot - 1)).alias("_slot")).distinct()
    rows = asked.unionByName(reached.withColumns({"_reached": F.col("_at"), "_asks": F.lit(False)}), allowMissingColumns=True)
    ahead = Window.partitionBy(*keys, "_slot").orderBy("_at").rangeBetween(0, within_s)
    return rows.withColumn("_arrival", F.min("_reached").over(ahead)).where("_asks").drop("_slot", "_reached", "_asks")


def prediction_accuracy(stg_with_vehicle: DataFrame, within_s: int = WITHIN_S) -> DataFrame:
    """Predictions, arrivals and the mean error in seconds per line and status ('approaching', ...).

    A prediction is a report of a bus on its way; exact repeats count once.
    A negative error means that the bus came later than predicted.
    """
    rows = stg_with_vehicle.where("vehicle_ref is not null and RecordDateTime is not null")
    keys = ["vehicle_ref", "BusStopId"]
    asked = rows.where((F.col("BusStatus") != AT_STOP) & F.col("ExpectedArrivalDateTime").isNotNull()).distinct().select(
        *keys, "BusLineId", "BusStatus", times.seconds_since_epoch("RecordDateTime").alias("_at"),
        times.seconds_since_epoch("ExpectedArrivalDateTime").alias("_expected"),
    )
    reached = rows.where(F.col("BusStatus") == AT_STOP).select(*keys, times.seconds_since_epoch("RecordDateTime").alias("_at"))
    error = F.col("_expected") - F.col("_arrival")
    return with_next_arrival(asked, reached, keys, within_s).groupBy("BusLineId", "BusStatus").agg(
        F.count(F.lit(1)).alias("Predictions"), F.count("_arrival").alias("Arrived"),
        F.avg(error).alias("MeanErrorSeconds"), F.avg(F.abs(error)).alias("MeanAbsoluteErrorSeconds"),
    )
