"""Feed CSV files delivered as zip archives.

Spark's text and CSV readers do not open zip archives (they return the
raw archive bytes as data), and an archive cannot be split. So archives
are listed with the ``binaryFile`` source, each archive is opened in one
Arrow batch by ``mapInPandas`` and emitted as ``(feed_file, line_no, line)``
rows. The files inside are inflated as they are read, so a task holds
the compressed archive (``binaryFile`` limits it to 2 GB) and one batch of
lines, however large the files are.
"""

from __future__ import annotations

import io
import zipfile
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from kerbside._shipping import ship_by_value

ship_by_value(__name__)

LINE_SCHEMA = "feed_file string, line_no bigint, line string"

# Lines emitted per Arrow batch when an archive holds a large file.
LINES_PER_BATCH = 50_000


def _archive_lines(batches):
    for pdf in batches:
        for content in pdf["content"]:
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                for member in archive.infolist():
                    if not member.is_dir():
                        yield from _member_lines(archive, member)


def _member_lines(archive: zipfile.ZipFile, member: zipfile.ZipInfo):
    """Numbered lines of one file, inflated as they are read."""
    name, number = member.filename.rsplit("/", 1)[-1], 1
    with io.TextIOWrapper(archive.open(member), encoding="utf-8", newline="\n") as text:
        while chunk := [line.removesuffix("\n").removesuffix("\r") for line in islice(text, LINES_PER_BATCH)]:
            yield pd.DataFrame({"feed_file": name, "line_no": range(number, number + len(chunk)), "line": chunk})
            number += len(chunk)


def read_zipped_lines(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """Lines of every CSV inside the zip archives under ``path``.

    ``feed_file`` is the name of the CSV inside its archive and ``line_no``
    its 1-based line number, as for plain feed lines.
    """
    archives = (
        spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("content")
    )
    # One archive per task: an archive is the unit that cannot be split.
    archives = archives.repartition(max(1, spark.sparkContext.defaultParallelism))
    return archives.mapInPandas(_archive_lines, LINE_SCHEMA)
