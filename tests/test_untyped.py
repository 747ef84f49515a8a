"""Types and time formats found from all values, and zipped files read as a stream."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import tracemalloc
import zipfile

import pandas as pd
from kerbside.sources import untyped, zipped

# Made-up files: a header, then rows.
FILES = {
    "trips_1.csv": ['when,n,"x.y",t,none', "13/01/2028 08:05,1,2,a,", "02/01/2028 8:05:30,+2,2.5e1,NA,null", "2028-01-02T00:00:00,,.5,5d,"],
    "trips_2.csv": ["t,x.y,when", "b,3,31/12/2028 23:59", 'when "quoted",1,2028-13-01 00:00:00', "a,b,c,d"],
    "hours.csv": ["when,big", "02/01/2028 08:05,99999999999999999999", "1/2/2028 08:05,1", "01/13/2028 08:05,2"],
}


def archives(files: dict[str, list[str]]) -> str:
    folder = tempfile.mkdtemp(prefix="kerbside-zip-")
    for name, lines in files.items():
        with zipfile.ZipFile(os.path.join(folder, f"{name}.zip"), "w", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr(name, "\r\n".join(lines))
    return folder


def test_types_do_not_depend_on_the_order_of_rows(spark):
    rows = [("1", "01/02/2028 00:00"), ("2.5", "13/02/2028 00:00"), (None, None), ("3", "x")]
    expected = {"n": untyped.ColumnType("double"), "t": untyped.ColumnType("timestamp", day_first=True)}
    for some in (rows, rows[::-1]):
        table = spark.createDataFrame([(*row, "f", 1) for row in some], "n string, t string, feed_file string, line_no int")
        assert untyped.column_types(table.repartition(3), {"t"}) == expected


def test_large_files_are_inflated_in_batches():
    folder = archives({"large.csv": ["a line of made-up text, " * 8] * 300_000})
    with open(os.path.join(folder, "large.csv.zip"), "rb") as file:
        content = file.read()
    tracemalloc.start()
    count = sum(len(batch) for batch in zipped._archive_lines([pd.DataFrame({"content": [content]})]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == 300_000 and peak < 40_000_000  # the file has 58 MB
