"""Near-duplicate documents: weighted minhash signatures, banded, then verified.

Two documents are near duplicates when the weighted Jaccard similarity of
their five-word shingles (each shingle weighs as often as it occurs) is at
least 0.8. Classes are the connected components of these links.

1. Every document gets a signature by consistent sampling: each shingle
   owns Poisson processes of points in time, one per weight range
   ([0,1), [1,2), [2,4), ... : ranges double), and a document sees the
   points below its own weight. Each signature slot keeps its first point,
   so two documents agree on a slot with a probability of exactly their
   weighted similarity, and the work grows with the logarithm of a weight.
2. Texts with the same words collapse into one. Signatures are cut into
   bands; texts that share a band are candidates and meet in the group of
   the smallest id among them.
3. Groups are split into blocks of bounded size, and each block compares
   its texts by their real shingles. Texts that are still apart from most
   of their group are then compared with its other blocks, so no link
   between two classes is lost however large a group is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside._shipping import ship_by_value
from kerbside.llm.grouping import component_labels, contiguous_groups, spanning_links
from kerbside.llm.hashing import PLACE, WordHashes, mixed, shingles
from kerbside.llm.scratch import saved

ship_by_value(__name__)

SIMILARITY = 0.8
# 16 bands of 4 slots miss a pair at a similarity of 0.8 once in 5,000 times.
BANDS, SLOTS = 16, 4
BLOCK_TEXTS = 512
# Texts are sketched in batches of about this many shingles.
BATCH_SHINGLES = 300_000


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """One row per distinct ``doc_id`` of ``docs``: doc_id, class_id, kept.

    ``class_id`` is the smallest id of the class and ``kept`` tells whether
    the row is that document. Null and empty texts, and texts without a
    word, have no shingles: each is a class of its own. Rows without a
    doc_id cannot be named and are left out. Where rows repeat a doc_id with
    different texts, one of the texts places the document.
    """
    sketches = saved(
        docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(_sketched, "doc_id long, content binary, bands array<long>")
    )
    one = sketches.groupBy("doc_id").agg(F.max(F.struct("content", "bands")).alias("text")).select("doc_id", "text.*")
    ids = one.select("doc_id", "content")
    texts = one.where("content is not null").groupBy("content").agg(
        F.min("doc_id").alias("id"), F.first("bands").alias("bands")
    )
    members = saved(_candidate_groups(texts, block_texts))
    # Texts are shuffled once, here; what is compared below reads the candidates alone.
    candidates = members.select("id").distinct().hint("merge")
    wanted = saved(docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(candidates, "id"))
    links = saved(_compared(members.withColumn("outlier", F.lit(None).cast("boolean")), wanted, similarity))
    labels = saved(component_labels(links))
    rest = _outliers(members, labels, block_texts)
    if rest is not None:
        more = saved(_compared(rest, wanted, similarity))
        if not more.isEmpty():
            labels = saved(component_labels(links.union(more)))
    classes = texts.join(labels, "id", "left").select("content", F.coalesce("component_id", "id").alias("class_id"))
    named = ids.join(classes, "content", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    return named.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with the document of the smallest doc_id of each class; rows without a doc_id stay.

    A document is a doc_id with its text: sources may number their documents
    separately, so different texts that share a doc_id are different
    documents. Rows that repeat both are one document, of which one row stays.
    """
    keyed = docs.withColumn("__key", F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))
    classes = near_duplicates(keyed.select(F.col("__key").alias("doc_id"), "text")).select(F.col("doc_id").alias("__key"), "class_id")
    named = saved(keyed.select("__key", "doc_id").join(classes.hint("merge"), "__key"))
    first = named.groupBy("class_id").agg(F.min(F.struct("doc_id", "__key")).alias("first")).select("first.__key")
    gone = saved(named.select("__key").join(first.hint("merge"), "__key", "left_anti"))
    again = keyed.groupBy("__key").count().where("count > 1 and __key is not null").select("__key")
    stay = keyed.join(gone, "__key", "left_anti")
    if again.isEmpty():
        return stay.select(docs.columns)
    once = stay.join(again, "__key", "left_anti")
    return once.unionByName(stay.join(again, "__key", "left_semi").dropDuplicates(["__key"])).select(docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def _candidate_groups(texts: DataFrame, block_texts: int) -> DataFrame:
    """Texts that share a band, by the smallest id among them: (leader, block, blocks, id)."""
    banded = texts.select("id", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = saved(banded.join(leaders, "band").select("leader", "id").distinct())
    sizes = members.groupBy("leader").agg(F.ceil(F.count("*") / block_texts).alias("blocks"))
    return members.join(sizes, "leader").select(
        "leader", F.pmod(F.xxhash64("id", "leader"), "blocks").alias("block"), "blocks", "id"
    )


def _outliers(members: DataFrame, labels: DataFrame, block_texts: int) -> DataFrame | None:
    """Blocks to compare for groups of several blocks that are not one class yet.

    All texts outside a group's largest class meet every block of the group.
    """
    split = members.where("blocks > 1")
    if split.isEmpty():
        return None
    placed = saved(
        split.join(labels, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    )
    counts = placed.groupBy("leader", "component_id").count()
    main = counts.groupBy("leader").agg(
        F.max_by("component_id", F.struct("count", "component_id")).alias("main"),
        (F.sum("count") - F.max("count")).alias("apart"),
    ).where("apart > 0")
    open_groups = placed.join(main, "leader").withColumn("parts", F.ceil(F.col("apart") / block_texts))
    apart = open_groups.where("component_id <> main").select(
        "leader", F.pmod(F.xxhash64("id"), "parts").alias("part"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "id", F.lit(True).alias("outlier"),
    )
    all_texts = open_groups.select(
        "leader", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
        "block", "id", F.lit(False).alias("outlier"),
    )
    return apart.union(all_texts).select("leader", (F.col("part") * F.lit(1 << 32) + F.col("block")).alias("block"), "id", "outlier")


def _compared(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) found inside each (leader, block) of ``members``."""
    keys = ["leader", "block"]
    # Members grow with the texts: merged at every size, so that no estimate broadcasts them.
    rows = members.select("leader", "block", "id", "outlier").hint("merge").join(texts, "id")
    rows = rows.repartition(*keys).sortWithinPartitions(*keys)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for group in contiguous_groups(batches, keys):
            ids = np.array(group.column("id"))
            if len(ids) < 2:
                continue
            sets = [_occurrences(shingles(hashes.of(t))) for t in group.column("text").to_pylist()]
            a, b = _similar(sets, similarity)
            outlier = group.column("outlier").to_pylist()
            if outlier[0] is not None:
                apart = np.array(outlier)
                across = apart[a] != apart[b]
                a, b = a[across], b[across]
            else:
                a, b = spanning_links(a, b, len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[a], pa.int64()), pa.array(ids[b], pa.int64())], ["a", "b"])

    return rows.mapInArrow(compare, "a long, b long")


def _occurrences(keys: np.ndarray) -> np.ndarray:
    """The multiset as a set: the n-th occurrence of a shingle is an element of its own."""
    keys = np.sort(keys)
    if len(keys) == 0:
        return keys
    new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    nth = np.arange(len(keys)) - np.repeat(new, np.diff(np.r_[new, len(keys)]))
    return np.where(nth == 0, keys, mixed(keys + nth.astype(np.uint64) * PLACE[0]))


def _similar(sets: list[np.ndarray], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of the sets whose Jaccard similarity is at least ``similarity``."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    element = np.concatenate(sets)
    order = np.argsort(element, kind="stable")
    element, owner = element[order], owner[order]
    first = np.r_[True, element[1:] != element[:-1]] if len(element) else np.zeros(0, bool)
    column = np.cumsum(first) - 1
    counts = np.bincount(column) if len(column) else np.zeros(0, int)
    shared = counts > 1
    keep = shared[column] if len(column) else np.zeros(0, bool)
    owner, column = owner[keep], (np.cumsum(shared) - 1)[column[keep]]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    bounds = np.searchsorted(column, np.arange(0, int(shared.sum()) + width, width))
    for k in range(len(bounds) - 1):
        part = slice(bounds[k], bounds[k + 1])
        rows, local = np.unique(owner[part], return_inverse=True)
        held = np.zeros((len(rows), width), np.float32)
        held[local, column[part] - k * width] = 1
        overlap[np.ix_(rows, rows)] += held @ held.T
    a, b = np.nonzero(np.triu(overlap, 1))
    both = overlap[a, b].astype(np.float64)
    linked = both >= similarity * (sizes[a] + sizes[b] - both) - 1e-9
    return a[linked], b[linked]


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) -> (doc_id, hash of the text's words, band keys); null for texts without words."""
    hashes = WordHashes()
    for batch in batches:
        ids = batch.column(0)
        contents: list[bytes | None] = []
        weights: list[tuple[np.ndarray, np.ndarray]] = []
        bands: list[np.ndarray] = []
        pending = 0
        for text in batch.column(1):
            words = hashes.of(text.as_py())
            contents.append(xxhash.xxh3_128_digest(words.tobytes()) if len(words) else None)
            weights.append(np.unique(shingles(words), return_counts=True))
            pending += len(words)
            if pending >= BATCH_SHINGLES:
                bands.append(_bands(signatures(weights, BANDS * SLOTS)))
                weights, pending = [], 0
        if weights:
            bands.append(_bands(signatures(weights, BANDS * SLOTS)))
        flat = np.concatenate(bands).ravel().view(np.int64) if bands else np.zeros(0, np.int64)
        offsets = np.arange(len(contents) + 1, dtype=np.int32) * BANDS
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(contents, pa.binary()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
            ["doc_id", "content", "bands"],
        )


def signatures(weights: list[tuple[np.ndarray, np.ndarray]], slots: int) -> np.ndarray:
    """First point in each of ``slots`` for every weighted set of (keys, whole weights).

    Slots of an empty set stay infinite.
    """
    total = np.array([w.sum() for _, w in weights], dtype=np.float64)
    found = np.full((len(weights), slots), np.inf)
    # Points up to this time fill all slots of nearly every set; the rest look further.
    until = slots * (np.log(slots) + 4) / np.maximum(total, 1)
    open_sets = np.flatnonzero(total > 0)
    while len(open_sets):
        _first_points([weights[i] for i in open_sets], open_sets, until, found)
        open_sets = open_sets[np.isinf(found[open_sets]).any(axis=1)]
        until[open_sets] *= 2
    return found


def _first_points(weights, sets: np.ndarray, until: np.ndarray, found: np.ndarray) -> None:
    """Lower ``found`` to the points of the given sets that come before ``until``."""
    slots = found.shape[1]
    of = np.repeat(sets, [len(k) for k, _ in weights])
    key = np.concatenate([k for k, _ in weights])
    weight = np.concatenate([w for _, w in weights]).astype(np.float64)
    low, width = 0.0, 1.0
    while len(key):
        seed = mixed(key ^ mixed(np.full(1, low).view(np.uint64)))
        limit, time, owner, top = until[of], np.zeros(len(key)), of, weight
        while len(seed):
            seed = mixed(seed + PLACE[0])
            time = time - np.log1p(-(seed >> np.uint64(11)).astype(np.float64) * 2.0**-53) / width
            early = time < limit
            seed, time, limit, owner, top = seed[early], time[early], limit[early], owner[early], top[early]
            place = mixed(seed ^ PLACE[2])
            height = low + width * (place & np.uint64(0xFFFFFFFF)).astype(np.float64) * 2.0**-32
            below = height < top
            slot = (place[below] >> np.uint64(32)) % np.uint64(slots)
            np.minimum.at(found.reshape(-1), owner[below] * slots + slot.astype(np.int64), time[below])
        low, width = low + width, max(1.0, low + width)
        more = weight > low
        of, key, weight = of[more], key[more], weight[more]


def _bands(found: np.ndarray) -> np.ndarray:
    """One key per band: equal when all slots of the band hold the same points."""
    slots = found.view(np.uint64).reshape(len(found), BANDS, SLOTS)
    return mixed((slots * PLACE[:SLOTS]).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
