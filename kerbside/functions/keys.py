"""Surrogate keys for reports, lines, stops and weather readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions._cols import as_col

# Text that stands for a NULL value inside a key, so that NULLs in
# different positions give different keys.
NULL_SENTINEL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols) -> Column:
    """Lower-case hex MD5 of the values as text joined by '-'.

    Each value is cast to text first (integers give '0', not '0.0') and a
    NULL becomes the sentinel, because ``concat_ws`` would skip it.
    """
    parts = [F.coalesce(as_col(c).cast("string"), F.lit(NULL_SENTINEL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def row_hash(*cols) -> Column:
    """A 64-bit number that stands for the values together, NULLs included.

    Rows of one key are told apart by it without carrying all their columns.
    """
    values = [as_col(c) for c in cols]
    # The hash skips NULLs, so it also gets where they are.
    return F.xxhash64(F.lit(0), *values, *[v.isNull() for v in values])
