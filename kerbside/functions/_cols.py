from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def let(body, **values) -> Column:
    """Evaluate each of ``values`` once and compute ``body`` from them.

    ``body`` receives one struct column whose fields are the named values.
    The optimizer copies a column's whole expression into every place that
    uses it (including filters it pushes down), so an expression that uses
    a costly input several times would evaluate it several times; binding
    the input here keeps one copy.
    """
    bound = F.struct(*[as_col(v).alias(k) for k, v in values.items()])
    return F.transform(F.array(bound), body)[0]


def with_once(df: DataFrame, **values) -> DataFrame:
    """``df`` with columns that are computed once per row, whatever uses them later.

    They come from a one-row generator, so the optimizer can copy their
    expressions neither into later columns nor into filters it pushes
    down. Unlike :func:`let`, a generator is part of the generated code.
    """
    return df.select("*", F.inline(F.array(F.struct(*[as_col(v).alias(k) for k, v in values.items()]))))
