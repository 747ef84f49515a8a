"""The delay model over a stream of reports (Structured Streaming).

Reports arrive as Parquet files in a folder. Every query runs the same
stateless transformations as the batch model (cleaning, staging, delay
facts), writes through the exactly-once Parquet file sink and keeps a
checkpoint, so a stopped query restarts where it left off without losing
or repeating input. Jobs here use ``trigger(availableNow=True)``: process
everything present, then stop; the same query runs continuously with a
processing-time trigger.

Sinks are append-only files, so no driver-side callback is involved. Window
aggregates need no state: the stream appends slim delay rows, which are
aggregated when the table is read. A vehicle's latest state is kept by
``applyInPandasWithState`` and emitted as versioned rows; the table's current
content is the highest version per vehicle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kerbside._shipping import ship_by_value
from kerbside.functions import times
from kerbside.operators import cleaning, delays, facts, staging

ship_by_value(__name__)


# Micro-batches end at this size: a backlog is worked off in few of them, and
# what a batch costs besides its rows (state commits, broadcasts) stays small.
BYTES_PER_BATCH = 8 * 1024**3

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def report_stream(
    spark: SparkSession, source_dir: str, glob: str = "*.parquet", schema=None, files_per_batch: int | None = None
) -> DataFrame:
    """Raw reports read as a stream from the Parquet files under ``source_dir``.

    A micro-batch holds at most ``files_per_batch`` files, or :data:`BYTES_PER_BATCH` if that is not given.
    """
    if schema is None:
        schema = spark.read.option("pathGlobFilter", glob).parquet(source_dir).schema
    limit = ("maxBytesPerTrigger", BYTES_PER_BATCH) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option("pathGlobFilter", glob).option(*limit).parquet(source_dir)


def run_to_files(
    df: DataFrame, out_dir: str, checkpoint_dir: str, partition_by: str | None = None, available_now: bool = True
):
    """Append a stream to Parquet files under ``out_dir`` with a checkpoint; waits when ``available_now``.

    State is kept in RocksDB, so it may outgrow the executors' memory. A
    stream that began with another state store goes on with that one.
    """
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    conf = df.sparkSession.conf
    before = {key: conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        conf.set(key, value)
    try:
        query = writer.start(out_dir)  # the query keeps its own copy of the settings
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    if available_now:
        query.awaitTermination()
    return query


def delay_stream(reports: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Delay facts of a report stream (stateless: cleaning, staging, filter)."""
    stg = staging.stg_bus_records(cleaning.clean_bus_records(reports, keep_typed=True), extra)
    return delays.int_bus_delays(stg, extra=extra)


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("DateMonth", times.month_start("RecordDateTime"))


def record_stream_dedup(reports: DataFrame) -> DataFrame:
    """First appearance of each RecordId in the stream, with its time and line.

    Streaming deduplication keeps every RecordId seen in the state store
    (distributed by RecordId over the shuffle partitions), so a RecordId is
    never emitted twice, however late it repeats.
    """
    stg = staging.stg_bus_records(cleaning.clean_bus_records(reports, keep_typed=True))
    return stg.select("RecordId", "RecordDateTime", "BusLineId").dropDuplicates(["RecordId"])


def enriched_stream(reports: DataFrame, weather: DataFrame, stops: DataFrame) -> DataFrame:
    """Production fact from a report stream joined to static weather hours and stops."""
    return facts.bus_delays(delay_stream(reports), weather, stops)


# ---------------------------------------------------------------- windows

def line_window_rows(delay_rows: DataFrame, minutes: int = 15) -> DataFrame:
    """Each delay with the tumbling window it falls in.

    Without state, nothing has to be kept for reports that come in late:
    they are appended like all others.
    """
    w = F.window("RecordDateTime", f"{minutes} minutes")
    return delay_rows.where(F.col("RecordDateTime").isNotNull()).select(
        "BusLineId", w.start.alias("WindowStart"), w.end.alias("WindowEnd"), "DelaySeconds"
    )


def line_windows(rows: DataFrame) -> DataFrame:
    """Reports and mean delay per line and window."""
    return rows.groupBy("BusLineId", "WindowStart", "WindowEnd").agg(
        F.count(F.lit(1)).alias("Reports"), F.avg("DelaySeconds").alias("AverageDelay")
    )


# ---------------------------------------------------------------- stateful, versioned

VEHICLE_COLUMNS = [
    "published_line_name",
    "direction_ref",
    "vehicle_location_latitude",
    "vehicle_location_longitude",
    "next_stop_point_name",
    "arrival_proximity_text",
]
VEHICLE_OUT = (
    "vehicle_ref string, LastSeen timestamp_ntz, published_line_name string, direction_ref bigint, "
    "vehicle_location_latitude double, vehicle_location_longitude double, "
    "next_stop_point_name string, arrival_proximity_text string, Version bigint"
)
VEHICLE_STATE = (
    "seen_s bigint, published_line_name string, direction_ref bigint, "
    "vehicle_location_latitude double, vehicle_location_longitude double, "
    "next_stop_point_name string, arrival_proximity_text string, version bigint"
)


_STATE_FIELDS = ["seen_s", *VEHICLE_COLUMNS]


def _best_row(pdf: pd.DataFrame) -> pd.DataFrame:
    """The greatest row by (seen_s, stop name, status), NULLs smallest, vectorised."""
    pdf = pdf[pdf["seen_s"] == pdf["seen_s"].max()]  # only ties need the texts
    keyed = pdf.assign(
        _stop_set=pdf["next_stop_point_name"].notna(),
        _stop=pdf["next_stop_point_name"].fillna(""),
        _prox_set=pdf["arrival_proximity_text"].notna(),
        _prox=pdf["arrival_proximity_text"].fillna(""),
    )
    order = ["seen_s", "_stop_set", "_stop", "_prox_set", "_prox"]
    return keyed.sort_values(order, kind="mergesort").tail(1)[_STATE_FIELDS]


def _vehicle_update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    candidates = [_best_row(pdf) for pdf in batches if len(pdf)]
    version = 0
    if state.exists:
        old = state.get
        version = old[-1]
        candidates.append(pd.DataFrame([old[:-1]], columns=_STATE_FIELDS))
    best = _best_row(pd.concat(candidates, ignore_index=True))
    row = best.iloc[0]
    if state.exists and tuple(_plain(v) for v in row) == tuple(_plain(v) for v in state.get[:-1]):
        return
    values = tuple(_plain(v) for v in row)
    state.update(values + (version + 1,))
    out = {c: [v] for c, v in zip(_STATE_FIELDS, values)}
    out["LastSeen"] = [pd.Timestamp(values[0], unit="s")]
    del out["seen_s"]
    out["direction_ref"] = pd.array(out["direction_ref"], dtype="Int64")
    out["Version"] = [version + 1]
    yield pd.DataFrame({"vehicle_ref": [key[0]], **out})[
        ["vehicle_ref", "LastSeen", *VEHICLE_COLUMNS, "Version"]
    ]


def _plain(v):
    """A pandas scalar as a plain Python value, missing values as None."""
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    return v.item() if hasattr(v, "item") else v


def vehicle_state_stream(reports: DataFrame) -> DataFrame:
    """Each vehicle's latest report, kept in state and emitted as versions when it changes.

    Order: recorded time, then stop name, then status (NULLs smallest); a
    late report never replaces a newer state. The per-vehicle state is one
    row, so it stays small however long a vehicle reports.
    """
    clean = cleaning.clean_bus_records(reports, keep_typed=True)
    ts = F.col(cleaning.TYPED_RECORDED)
    rows = clean.where(F.col("vehicle_ref").isNotNull() & ts.isNotNull()).select(
        "vehicle_ref", times.seconds_since_epoch(ts).alias("seen_s"), *VEHICLE_COLUMNS
    )
    return rows.groupBy("vehicle_ref").applyInPandasWithState(
        _vehicle_update, VEHICLE_OUT, VEHICLE_STATE, "append", GroupStateTimeout.NoTimeout
    )


def current_vehicle_state(versions: DataFrame) -> DataFrame:
    """The latest version per vehicle."""
    cols = ["LastSeen", *VEHICLE_COLUMNS]
    latest = versions.groupBy("vehicle_ref").agg(
        F.max_by(F.struct(*cols), F.col("Version")).alias("_v")
    )
    return latest.select("vehicle_ref", *[F.col(f"_v.{c}").alias(c) for c in cols])
