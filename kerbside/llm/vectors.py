"""Vectors as numpy matrices, and which rows of a table hold usable ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside._shipping import ship_by_value

ship_by_value(__name__)


def finite(column: str) -> Column:
    """True for vectors that are not null or empty and hold finite numbers only."""
    ordinary = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(column) > 0) & ordinary, F.lit(False))


def numbered(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector, label, width) of usable rows; rows that repeat a vec_id are one vector."""
    label = F.col("label").cast("long") if "label" in vectors.columns else F.lit(None).cast("long")
    return vectors.where(F.col("vec_id").isNotNull() & finite("embedding")).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
        label.alias("label"), F.size("embedding").alias("width"),
    ).dropDuplicates(["vec_id"])


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of equally long lists as a matrix."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1).astype(np.float64, copy=False)
