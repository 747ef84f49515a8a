"""Exact inner-product search by refining score histograms.

Every query is scored against every candidate, in blocks of bounded size.
Blocks only report, per query, how many scores fall into each of 256
ranges; summed over all blocks these counts show the range that holds the
query's k-th best score, and the next round divides that range. When a
range is a single score, one more pass keeps the candidates above it and
breaks ties by the smaller id. Scores are never stored or sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside._shipping import ship_by_value
from kerbside.llm.grouping import contiguous_groups
from kerbside.llm.scratch import saved
from kerbside.llm.vectors import matrix, numbered

ship_by_value(__name__)

RANGES = 256
QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 8192
SCALE = 256


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` best candidates of each query: query_id, rank, vec_id, score.

    Components become floor(256 * x), and the score is their integer inner
    product. Candidates of a query are all other rows with vectors of its
    width. Rows without an id or with a vector that is null, empty or not
    finite take no part; rows that repeat an id are one vector. A query
    with fewer candidates returns them all.
    """
    rows = saved(numbered(vectors).withColumn("vector", F.transform("vector", lambda x: F.floor(x * SCALE).cast("double"))))
    queries = saved(rows.where(is_query))
    blocks = max(1, -(-rows.count() // CANDIDATE_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    largest = rows.agg(F.max(norm)).first()[0] or 1.0
    lowest, width = -int(largest * largest) - 2, 1
    while width * RANGES < 2 * -lowest:
        width *= RANGES

    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    none = F.lit(None).cast("long")
    candidates = rows.select(
        "width", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), numbers(query_blocks).alias("query_block"),
        "vec_id", "vector", none.alias("low"),
    )
    state = queries.select(F.col("vec_id").alias("query_id"), F.lit(lowest).cast("long").alias("low"), F.lit(k).cast("long").alias("wanted"))
    keys = ["width", "query_block", "block"]

    def in_blocks(state: DataFrame) -> DataFrame:
        asked = queries.join(state.withColumnRenamed("query_id", "vec_id"), "vec_id").select(
            "width", numbers(blocks).alias("block"), F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("query_block"),
            "vec_id", "vector", "low",
        )
        return candidates.unionByName(asked).repartition(*keys).sortWithinPartitions(*keys)

    while True:
        counts = in_blocks(state).mapInArrow(_histograms(keys, width), "query_id long, range int, n long")
        totals = counts.groupBy("query_id", "range").agg(F.sum("n").alias("n"))
        above = F.sum("n").over(Window.partitionBy("query_id").orderBy(F.desc("range")))
        placed = state.join(totals.withColumn("above", above), "query_id", "left")
        # The range of the k-th best score; a query with fewer candidates keeps its lowest bound.
        found = placed.groupBy("query_id", "low", "wanted").agg(
            F.max(F.when(F.col("above") >= F.col("wanted"), F.struct("range", "above", "n"))).alias("hit"),
        )
        state = saved(found.select(
            "query_id", (F.col("low") + F.coalesce("hit.range", F.lit(0)) * F.lit(width)).alias("low"),
            F.coalesce(F.col("wanted") - F.col("hit.above") + F.col("hit.n"), F.lit(1 << 40)).alias("wanted"),
        ))
        if width == 1:
            break
        width //= RANGES
    best = in_blocks(state).mapInArrow(_above(keys, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth embedding."""
    return top_k(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)


def _scored(batches: Iterator[pa.RecordBatch], keys: list[str]):
    """(query ids, their lower bounds, candidate ids, scores) of each block, for 128 queries at a time."""
    for group in contiguous_groups(batches, keys):
        ids, vectors = np.array(group.column("vec_id")), matrix(group.column("vector"))
        low = np.array(group.column("low").fill_null(np.iinfo(np.int64).min))
        asked = np.array(group.column("low").is_valid())
        candidates = ids[~asked]
        for start in range(0, int(asked.sum()), 128):
            part = np.flatnonzero(asked)[start : start + 128]
            yield ids[part], low[part], candidates, (vectors[part] @ vectors[~asked].T).astype(np.int64)


def _histograms(keys: list[str], width: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for queries, low, candidates, scores in _scored(batches, keys):
            place = (scores - low[:, None]) // width
            inside = (place >= 0) & (place < RANGES) & (queries[:, None] != candidates)
            row, column = np.nonzero(inside)
            counts = np.bincount(row * RANGES + place[row, column], minlength=len(queries) * RANGES)
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(queries[at // RANGES]), pa.array((at % RANGES).astype(np.int32)), pa.array(counts[at])],
                ["query_id", "range", "n"],
            )

    return count


def _above(keys: list[str], k: int):
    """Candidates that reach the k-th best score; of equal scores only the k smallest ids of a block can matter."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for queries, low, candidates, scores in _scored(batches, keys):
            row, column = np.nonzero((scores >= low[:, None]) & (queries[:, None] != candidates))
            score, ids = scores[row, column], candidates[column]
            order = np.lexsort((ids, -score, row))
            row, score, ids = row[order], score[order], ids[order]
            first = np.searchsorted(row, row)
            best = np.arange(len(row)) - first < k
            yield pa.RecordBatch.from_arrays(
                [pa.array(queries[row[best]]), pa.array(ids[best]), pa.array(score[best])], ["query_id", "vec_id", "score"]
            )

    return keep
