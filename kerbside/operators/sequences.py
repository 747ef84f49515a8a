"""Ordered-sequence building blocks: previous row and sessions of a key.

Both use one window over the key's rows, in one order. Rows that are already
dealt out by the key (or by part of it) are therefore shuffled no more and
sorted once. A key's rows are sorted in one task, on disk where they do not
fit its memory, so keys should be things that report one by one, such as a
vehicle or a stop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame, keys: list[str], order: list[str], carry: list[str], bucket: str
) -> DataFrame:
    """Add ``_prev_<c>`` for every ``c`` in ``carry``: the values of the previous row.

    Rows are ordered by ``order`` within ``keys``; ``bucket`` must be a
    column that never decreases along that order (such as the date of the
    first order column) and is sorted first. A key's first row gets NULLs.
    """
    w = Window.partitionBy(*keys).orderBy(bucket, *order)
    return df.withColumns({f"_prev_{c}": F.lag(c).over(w) for c in carry})


def number_sessions(
    df: DataFrame, keys: list[str], order: list[str], bucket: str, new_session: Column
) -> DataFrame:
    """Add ``_session``: 1-based session number within ``keys``, in ``order``.

    ``new_session`` is a boolean per row (usually built from ``_prev_*``
    columns) that is true where a new session starts. ``bucket`` is as in
    :func:`with_previous`.
    """
    w = Window.partitionBy(*keys).orderBy(bucket, *order).rowsBetween(Window.unboundedPreceding, 0)
    flagged = df.withColumn("_new", F.when(new_session, 1).otherwise(0))
    return flagged.withColumn("_session", F.sum("_new").over(w)).drop("_new")
