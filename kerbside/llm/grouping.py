"""Groups that span Arrow batches, and connected components within a block and of a whole table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside._shipping import ship_by_value
from kerbside.llm.scratch import saved

ship_by_value(__name__)


def contiguous_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """One table per run of equal ``keys``, for batches sorted by them.

    Cheaper than a grouped UDF when most groups hold a few rows. Only the
    current group is held in memory, so callers bound the size of a group.
    """
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        columns = [batch.column(k).to_pylist() for k in keys]
        start = 0
        rows = list(zip(*columns))
        for i, key in enumerate(rows):
            if key != current:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, start, current = [], i, key
        if len(rows) > start:
            held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def spanning_links(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same indexes as (a, b), at most one per index."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            own = np.flatnonzero(root != np.arange(n))
            return root[own], own


def component_labels(links: DataFrame) -> DataFrame:
    """Smallest id that each linked id reaches: links (a, b) -> (id, component_id).

    Every round, each node points to the first of itself and its neighbours,
    pointers are followed for three more steps, and the links move
    along, until no link is left. Two rounds order nodes by id, two by a
    fresh hash, and so on: two rounds in one order close any star, and by
    hash a constant share of the nodes goes away whatever the shape.
    Neighbours are aggregated before they are shuffled, so a node with very
    many links is no single task's work.
    """
    links = saved(_undirected(links))
    owner = None
    turn = 0
    while not links.isEmpty():
        ends = links.select(F.col("a").alias("id"), F.col("b").alias("other")).union(links.select("b", "a"))
        first = ends.groupBy("id").agg(F.min(_ranked("other", turn)).alias("best"))
        moves = saved(first.select("id", F.least("best", _ranked("id", turn))["node"].alias("at")))
        moves = saved(_followed(_followed(_followed(moves, moves), moves), moves))
        owner = moves if owner is None else saved(_followed(owner, moves))
        to_a = moves.select(F.col("id").alias("a"), F.col("at").alias("new_a"))
        to_b = moves.select(F.col("id").alias("b"), F.col("at").alias("new_b"))
        moved = links.join(to_a, "a").join(to_b, "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        links = saved(_undirected(moved))
        turn += 1
    if owner is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    smallest = owner.groupBy("at").agg(F.min("id").alias("component_id"))
    return owner.join(smallest, "at").select("id", "component_id")


def _followed(pointers: DataFrame, moves: DataFrame) -> DataFrame:
    """Pointers (id, at) moved on by one step of ``moves`` (id, at)."""
    step = moves.select(F.col("id").alias("at"), F.col("at").alias("next"))
    return pointers.join(step, "at", "left").select("id", F.coalesce("next", "at").alias("at"))


def _undirected(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _ranked(column: str, turn: int) -> Column:
    rank = F.lit(0).cast("long") if turn % 4 < 2 else F.xxhash64(F.col(column), F.lit(turn // 2))
    return F.struct(rank.alias("rank"), F.col(column).alias("node"))
