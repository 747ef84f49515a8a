"""Column types and time formats of CSV files that nobody has described.

Types follow from all values of a column, not from the first rows: one
aggregation counts, per column, the values that each type can read. The
result does not depend on how files are split or ordered.
"""

from __future__ import annotations

import csv
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions import times
from kerbside.sources import feed_csv

# Plain numbers only: a cast alone would also read '5d' or ' 5'.
INTEGER = r"^[+-]?\d+\z"
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


@dataclass(frozen=True)
class ColumnType:
    """``kind`` is bigint, double, string or timestamp; ``day_first`` only matters for the last."""

    kind: str
    day_first: bool = False

    def read(self, column: str) -> Column:
        c = F.col(f"`{column}`")
        if self.kind == "timestamp":
            return times.parse_local_time(c, self.day_first)
        return c if self.kind == "string" else c.try_cast(self.kind)


def text_table(lines: DataFrame) -> DataFrame:
    """CSV lines as one table of texts, with the header names of all files, full stops left out.

    Columns are in order of name, after ``feed_file`` and ``line_no``.
    """
    # Different headers are few, however many files there are.
    headers = [row["line"] for row in lines.where("line_no = 1").select("line").distinct().collect()]
    names = sorted({name for row in csv.reader(headers) for name in row})
    return feed_csv.bound_fields(feed_csv.classify_lines(lines), {name: name.replace(".", "") for name in names})


def column_types(text: DataFrame, time_columns: set[str]) -> dict[str, ColumnType]:
    """The first type that reads every value of each column; times are day-first only where that reads more."""
    columns = [c for c in text.columns if c not in ("feed_file", "line_no")]
    counts = []
    for i, name in enumerate(columns):
        c = F.col(f"`{name}`")
        if name in time_columns:
            tests = [times.parse_local_time(c, False), times.parse_local_time(c, True)]
        else:
            tests = [F.when(c.rlike(INTEGER), c).try_cast("bigint"), F.when(c.rlike(NUMBER), c).try_cast("double")]
        counts += [F.count(value).alias(f"n{i}_{j}") for j, value in enumerate([c, *tests])]
    seen = text.agg(*counts).first()
    types = {}
    for i, name in enumerate(columns):
        filled, first, second = (seen[f"n{i}_{j}"] for j in range(3))
        if name in time_columns:
            types[name] = ColumnType("timestamp", day_first=second > first)
        else:
            types[name] = ColumnType("bigint" if first == filled else "double" if second == filled else "string")
    return types


def typed(text: DataFrame, types: dict[str, ColumnType]) -> DataFrame:
    return text.select("feed_file", "line_no", *[kind.read(name).alias(name) for name, kind in types.items()])


def profile(table: DataFrame, name: str, types: dict[str, ColumnType]) -> DataFrame:
    """One row per column: its type, rows with and without a value, and the range of times."""
    none = F.lit(None).cast("timestamp_ntz")
    facts = [
        F.struct(
            F.lit(column).alias("ColumnName"), F.lit(kind.kind).alias("Type"), F.count(f"`{column}`").alias("Filled"),
            (F.count(F.lit(1)) - F.count(f"`{column}`")).alias("Missing"),
            (F.min(f"`{column}`") if kind.kind == "timestamp" else none).alias("Earliest"),
            (F.max(f"`{column}`") if kind.kind == "timestamp" else none).alias("Latest"),
        )
        for column, kind in types.items()
    ]
    return table.agg(F.array(*facts).alias("_columns")).select(F.lit(name).alias("TableName"), F.inline("_columns"))
