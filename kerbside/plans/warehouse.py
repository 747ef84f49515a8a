"""Where jobs keep their tables, and how tables are laid out on write.

A :class:`Warehouse` is a folder of Parquet tables on shared storage. Its
root comes from ``kerbside.warehouse.dir`` when set, otherwise from a
fresh folder under the cluster's ``spark.checkpoint.dir``. Only in local
mode, with neither set, does it fall back to a new local temporary folder.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions import times

log = logging.getLogger("kerbside")

WAREHOUSE_CONF = "kerbside.warehouse.dir"

# Partition folders listed on the driver when a table is read back.
LOCAL_LISTING_MAX_PATHS = 4096


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    In local mode without one, a new local temporary folder is used (and
    registered as the checkpoint folder); on a cluster this is an error,
    because machine-local folders are not visible to every executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="kerbside-")
    sc.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: register the shared folder if needed."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for dimension tables that are counted (for a broadcast check) and
    then joined, so the scan that builds them runs once. A lost executor
    does not force a recompute from the raw tables.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class Warehouse:
    """A folder of Parquet tables with partitioned, ordered writes."""

    def __init__(self, spark: SparkSession, root: str, fresh: bool = False):
        self.spark = spark
        self.fresh = fresh
        self.root = root.rstrip("/")
        self._written: set[str] = set()
        self.last_rows = 0

    @classmethod
    def for_session(cls, spark: SparkSession, folder: str | None = None) -> "Warehouse":
        """The warehouse in ``folder``, whose tables are continued, or a fresh one for one run.

        A fresh one lies under the configured or shared folder. Its tables
        are tracked as they are written, so existence checks never touch storage.
        """
        if folder is not None:
            return cls(spark, folder)
        base = spark.conf.get(WAREHOUSE_CONF, None) or f"{shared_dir(spark)}/kerbside-warehouse"
        return cls(spark, f"{base.rstrip('/')}/run-{uuid.uuid4().hex}", fresh=True)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        if table in self._written:
            return True
        if self.fresh:
            return False
        try:
            self.spark.read.parquet(self.path(table)).schema
            return True
        except Exception as exc:  # the reader raises when the path has no data
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return False
            raise

    def read(self, table: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        # Listing a few hundred partition folders is faster on the driver
        # than as a distributed job; the setting is restored afterwards.
        key = "spark.sql.sources.parallelPartitionDiscovery.threshold"
        previous = self.spark.conf.get(key, None)
        self.spark.conf.set(key, str(LOCAL_LISTING_MAX_PATHS))
        try:
            return reader.parquet(self.path(table))
        finally:
            if previous is None:
                self.spark.conf.unset(key)
            else:
                self.spark.conf.set(key, previous)

    def write(
        self,
        df: DataFrame,
        table: str,
        *,
        mode: str = "overwrite",
        partition_by: str | None = None,
        partition_expr=None,
        order_by: list[str] | None = None,
        dynamic: bool = False,
    ) -> DataFrame:
        """Write ``df`` as a table and return the table read back.

        ``partition_by`` names a partition column, derived by
        ``partition_expr`` when given (for example the month of a
        timestamp). With ``order_by``, rows are range-partitioned and sorted
        by (partition, keys) so each file holds a narrow key range and
        row-group statistics can skip data; the record id (when present)
        ends the range key, which splits a single hot key over several
        tasks. ``dynamic`` overwrites only the partitions present in ``df``.
        The number of rows written is logged.
        """
        out = df
        if partition_by and partition_expr is not None:
            out = out.withColumn(partition_by, partition_expr)
        if order_by:
            keys = ([partition_by] if partition_by else []) + list(order_by)
            tie = ["RecordId"] if "RecordId" in out.columns and "RecordId" not in keys else []
            out = out.repartitionByRange(*keys, *tie).sortWithinPartitions(*keys, *tie)
        elif partition_by and not dynamic:
            # One task per partition value writes one file per value, instead
            # of every task writing a file into every value's folder.
            out = out.repartition(partition_by)
        # Rows written are counted from the table's Parquet footers before and
        # after the write (no extra pass over the data).
        before = self.read(table).count() if mode == "append" and self.exists(table) else 0
        writer = out.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(partition_by)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path(table))
        self._written.add(table)
        written = self.read(table, out.schema)
        rows = written.count() - before
        log.info("wrote %d rows to %s (%s)", rows, table, mode)
        self.last_rows = rows
        return written


def month_of(column: str):
    """Partition value: first day of the month of a timestamp column."""
    return times.month_start(column)


def day_of(column: str):
    """Partition value: the date of a timestamp column."""
    return F.to_date(F.col(column))
