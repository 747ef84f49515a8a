"""Tables that change together: every version is complete, whenever a job stops.

Rows are written to new folders and never changed. A version is one small file
that lists the folders of every table, and the newest version is what
readers see. So a job that updates several tables publishes them, and
the record of what it loaded, in one step; a job that stops before that leaves
nothing behind but unused folders. Updating a part of a table rewrites
only that part, and earlier versions stay readable.
"""

from __future__ import annotations

import copy
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside.plans.warehouse import shared_dir

WHOLE = ""  # the one part of a table that is not divided


class VersionedTables:
    """The tables in one folder on shared storage.

    ``add`` and ``put`` write rows that only this object reads until
    ``publish`` makes all of them the next version. A part is the text of the
    value of the column ``by``, such as a month. ``marks`` are short texts that
    jobs keep in the version, such as the deliveries they have loaded.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        versions = [name for name in self._names("versions") if name.endswith(".json")]
        self.number = max((int(name[:-5]) for name in versions), default=0)
        self.state = {"tables": {}, "marks": []}
        if self.number:
            text = self.spark.read.text(self._version_path(self.number), wholetext=True).first()[0]
            self.state = json.loads(text)

    @classmethod
    def for_session(cls, spark: SparkSession, folder: str | None = None) -> "VersionedTables":
        """The tables in ``folder``, which are continued, or new ones under the shared folder."""
        return cls(spark, folder or f"{shared_dir(spark)}/kerbside-tables/{uuid.uuid4().hex}")

    # ------------------------------------------------------------ reading

    @property
    def marks(self) -> list[str]:
        return self.state["marks"]

    def parts(self, table: str) -> list[str]:
        """Names of the parts that hold rows, in order."""
        return sorted(self.state["tables"].get(table, {"parts": {}})["parts"])

    def read(self, table: str, parts: list[str] | None = None) -> DataFrame | None:
        """The table or some of its parts; None if it was never written."""
        entry = self.state["tables"].get(table)
        if entry is None:
            return None
        schema = T.StructType.fromJson(entry["schema"])
        chosen = self.parts(table) if parts is None else [p for p in parts if p in entry["parts"]]
        paths = [f"{self.root}/{path}" for part in chosen for path in entry["parts"][part]]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    # ------------------------------------------------------------ writing

    def add(self, table: str, rows: DataFrame, by: str | None = None, order_by: list[str] | None = None) -> list[str]:
        """Write ``rows`` beside those already there; returns the parts they fall into."""
        written = self._written(table, rows, by, order_by)
        parts = self._entry(table, rows, by)["parts"]
        for part, path in written.items():
            parts[part] = [*parts.get(part, []), path]
        return sorted(written)

    def put(
        self, table: str, rows: DataFrame, by: str | None = None, parts: list[str] | None = None, order_by: list[str] | None = None
    ) -> None:
        """Write ``rows`` in place of the given parts, or of the whole table.

        All rows must fall into those parts.
        """
        written = self._written(table, rows, by, order_by)
        if parts is None:
            self.state["tables"].pop(table, None)
        entry = self._entry(table, rows, by)
        if parts is not None and not set(written) <= set(parts):
            raise ValueError(f"rows of {table} lie outside the parts to replace: {sorted(set(written) - set(parts))}")
        kept = {} if parts is None else {p: paths for p, paths in entry["parts"].items() if p not in parts}
        entry["parts"] = kept | {part: [path] for part, path in written.items()}

    def publish(self, *marks: str) -> None:
        """Make everything written so far the next version, with ``marks`` added."""
        state = copy.deepcopy(self.state)
        state["marks"] = [*state["marks"], *marks]
        draft = self._hadoop_path(f"{self.root}/versions/{uuid.uuid4().hex}.draft")
        files = draft.getFileSystem(self.spark._jsc.hadoopConfiguration())
        out = files.create(draft, False)
        out.write(bytearray(json.dumps(state).encode()))
        out.close()
        # A version appears whole or not at all, and no job can overwrite another's.
        final = self._hadoop_path(self._version_path(self.number + 1))
        if files.exists(final) or not files.rename(draft, final):
            raise RuntimeError(f"version {self.number + 1} of {self.root} was published by another job; run this one again")
        self.state, self.number = state, self.number + 1

    def _entry(self, table: str, rows: DataFrame, by: str | None) -> dict:
        columns = T.StructType([field for field in rows.schema.fields if field.name != by])
        return self.state["tables"].setdefault(table, {"schema": json.loads(columns.json()), "parts": {}})

    def _written(self, table: str, rows: DataFrame, by: str | None, order_by: list[str] | None) -> dict[str, str]:
        """Folder of each part of ``rows``, written anew."""
        folder = f"data/{table}-{uuid.uuid4().hex}"
        if by is not None:
            # Few files for each part, and several for one that is too large for a task.
            rows = rows.withColumn(by, F.coalesce(F.col(by).cast("string"), F.lit("none"))).hint("rebalance", by)
        if order_by:
            rows = rows.sortWithinPartitions(*([by] if by else []), *order_by)
        writer = rows.write if by is None else rows.write.partitionBy(by)
        writer.parquet(f"{self.root}/{folder}")
        if by is None:
            return {WHOLE: folder}
        return {name.split("=", 1)[1]: f"{folder}/{name}" for name in self._names(folder) if name.startswith(f"{by}=")}

    # ------------------------------------------------------------ storage

    def _hadoop_path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _version_path(self, number: int) -> str:
        return f"{self.root}/versions/{number:010d}.json"

    def _names(self, folder: str) -> list[str]:
        """Names in a folder, none if it is missing."""
        path = self._hadoop_path(f"{self.root}/{folder}")
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []
