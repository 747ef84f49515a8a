"""Near-duplicate vectors by the order of their nearest reference points.

Every vector is described by its nearest pivots (vectors sampled from the
table that lie apart, so a large group of near copies gives one of them). Vectors of one label meet in the inverted lists of their pivots; a
pair that shares enough pivots is verified by its cosine, in the list of
the first pivot it shares, so it counts once. Long lists are compared in
blocks, and a block reports counts and a spanning set of links instead of
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside._shipping import ship_by_value
from kerbside.llm.grouping import component_labels, contiguous_groups, spanning_links
from kerbside.llm.scratch import saved
from kerbside.llm.vectors import matrix, numbered

ship_by_value(__name__)

COSINE = 0.98
# Number of pivots; every vector keeps its nearest ones.
PIVOTS, NEAREST, SHARED = 64, 8, 3
# Pivots are chosen from so many vectors, and no two have a higher cosine than this:
# near copies would order pivots from among themselves almost at random.
CANDIDATES, APART = 1024, 0.7
BLOCK_VECTORS = 1024


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """One row per ``vec_id``: vec_id, n_links, component_id, kept.

    Only vectors with equal labels link. Vectors without a label, null,
    empty, zero or not finite link with nothing and stay. Rows that repeat
    a vec_id are one vector; rows without one are left out.
    """
    usable = numbered(vectors).where("label is not null").where(F.exists("vector", lambda x: x != 0))
    sample = _apart([r.vector for r in usable.orderBy(F.xxhash64("vec_id"), "vec_id").select("vector").limit(CANDIDATES).collect()])
    described = saved(usable.mapInArrow(_described(sample), "vec_id long, vector array<double>, label long, width int, pivots array<int>"))
    listed = described.withColumn("pivot", F.explode("pivots"))
    lists = listed.groupBy("label", "width", "pivot").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    placed = listed.join(lists, ["label", "width", "pivot"]).withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    meeting = placed.withColumn("other", other).select(
        "label", "width", "pivot", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right"),
        "part", "vec_id", "vector", "pivots",
    )
    keys = ["label", "width", "pivot", "left", "right"]
    found = saved(
        meeting.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_linked(keys, cosine), "vec_id long, n long, first long")
    )
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    labels = component_labels(found.where("first is not null").select(F.col("vec_id").alias("a"), F.col("first").alias("b")))
    linked = counts.join(labels.withColumnRenamed("id", "vec_id"), "vec_id")
    everyone = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id")).distinct()
    return everyone.join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and classes of all embeddings."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def _apart(candidates: list[list[float]]) -> list[list[float]]:
    """The first vectors that are not close to one chosen before; where they are too few, fixed random directions too."""
    width = max(map(len, candidates), default=0)
    random = np.random.default_rng(0).normal(size=(PIVOTS, width)).tolist()
    chosen, units = [], np.zeros((0, width))
    for vector in candidates:
        unit = np.array(vector + [0.0] * (width - len(vector)))
        unit /= np.abs(unit).max()
        unit /= np.linalg.norm(unit)
        if len(chosen) < PIVOTS and (units @ unit <= APART).all():
            chosen.append(vector)
            units = np.vstack([units, unit])
    return (chosen + random)[:PIVOTS]


def _described(sample: list[list[float]]):
    """Adds each vector's nearest pivots. Pivots of another width are cut or filled with zeros."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest: list[np.ndarray | None] = [None] * batch.num_rows
            widths = np.array(batch.column("width"))
            for width in np.unique(widths):
                at = np.flatnonzero(widths == width)
                pivots = np.array([(p + [0.0] * width)[:width] for p in sample])
                pivots /= np.maximum(np.linalg.norm(pivots, axis=1, keepdims=True), 1e-300)
                close = matrix(batch.column("vector").take(pa.array(at))) @ pivots.T
                for i, row in zip(at, np.argsort(-close, axis=1, kind="stable")[:, :NEAREST]):
                    nearest[i] = row.astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest, pa.list_(pa.int32()))], [*batch.schema.names, "pivots"])

    return describe


def _linked(keys: list[str], cosine: float):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in contiguous_groups(batches, keys):
            left, right, pivot = (group.column(k)[0].as_py() for k in ("left", "right", "pivot"))
            part = np.array(group.column("part"))
            ids, vectors = np.array(group.column("vec_id")), matrix(group.column("vector"))
            near = np.zeros((len(ids), PIVOTS), np.float32)
            near[np.arange(len(ids))[:, None], matrix(group.column("pivots")).astype(int)] = 1
            unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            rows, columns = np.flatnonzero(part == left), np.flatnonzero(part == right)
            # Pairs that share an earlier pivot were met in its list.
            here = (near[rows] @ near[columns].T >= SHARED) & (near[rows, :pivot] @ near[columns, :pivot].T == 0)
            linked = here & (unit[rows] @ unit[columns].T >= cosine)
            if left == right:
                linked = np.triu(linked, 1)
            a, b = np.nonzero(linked)
            if not len(a):
                continue
            a, b = rows[a], columns[b]
            counts = np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
            first, joined = spanning_links(a, b, len(ids))
            to = np.full(len(ids), -1)
            to[joined] = first
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[at]), pa.array(counts[at]), pa.array(ids[to[at]], mask=to[at] < 0)], ["vec_id", "n", "first"]
            )

    return link
