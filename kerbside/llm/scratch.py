"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans.warehouse import shared_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once: written as a table under the shared folder and read back.

    Cuts the lineage, so a lost executor costs no recomputation, and gives
    later joins the table's real size. The table goes away when the program
    that runs the session ends.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/kerbside-work/{uuid.uuid4().hex}"
    df.write.parquet(path)
    atexit.register(_remove, spark, path)
    return spark.read.schema(df.schema).parquet(path)


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a table that ``saved`` made, if the session still runs."""
    context = spark.sparkContext
    if context._jsc is None or context._jsc.sc().isStopped():
        return
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(context._jsc.hadoopConfiguration()).delete(place, True)
