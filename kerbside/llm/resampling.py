"""Importance resampling: draw documents whose words are distributed like those of a target text.

Words are hashed into buckets by their CRC-32. A bucket's gain is the
logarithm of how much more often the target uses it than the documents do, and
a document's weight is the mean gain of its features. Adding Gumbel
noise to the weights and taking the highest sums draws documents without
replacement in proportion to their weights.

CRC-32 is linear but for a constant of the length: it is the XOR of one
number for every byte, which depends on the byte and its distance from the
end. Those numbers are kept in a table, so the hashes of all words of a batch
are one table look-up and one ``bitwise_xor.reduceat``. Features longer
than the table are cut into blocks, whose results are folded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside._shipping import ship_by_value
from kerbside.llm.scratch import saved

ship_by_value(__name__)

BUCKETS = 10_000
LONGEST_RUN = 1
MIN_WORDS = 20
PERCENT = 10
SEED = 2024

# Bytes of text taken at once; a longer text is taken alone, its features in parts of this size.
PART_BYTES = 1 << 20


def resampled(
    docs: DataFrame, target: DataFrame, longest_run: int = LONGEST_RUN, buckets: int = BUCKETS,
    min_words: int = MIN_WORDS, percent: int = PERCENT, seed: int = SEED,
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every row; ``rank`` is null if it is not drawn.

    Features are all runs of 1 to ``longest_run`` words. Of the documents
    with at least ``min_words`` words, ``percent`` in a hundred are drawn,
    rounded down, best score first and ties to the smaller id. Null and empty
    texts have no features and weight 0. Rows that repeat count and are
    ranked one by one. A row without an id has no score and is never drawn, but
    its words count.
    """
    gains = bucket_gains(bucket_counts(docs, longest_run, buckets), bucket_counts(target, longest_run, buckets), buckets)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(longest_run, buckets)
        for batch in batches:
            words, sizes, totals = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            for document, bucket, is_word in features.of(batch.column(1)):
                sizes += np.bincount(document, minlength=batch.num_rows)
                words += np.bincount(document[is_word], minlength=batch.num_rows)
                totals += np.bincount(document, gains[bucket], batch.num_rows).astype(np.int64)
            weight = totals // np.maximum(sizes, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (sizes, words, weight))], ["doc_id", "n_features", "n_words", "weight"])

    ids = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    weights = ids.mapInArrow(weigh, "doc_id long, n_features long, n_words long, weight long")
    # The texts are read once more at this point only.
    scored = saved(weights.withColumn("score", F.col("weight") + gumbel_noise(seed)))
    drawn_from = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    chance = scored.where(drawn_from)
    draws = chance.count() * percent // 100
    order = [F.col("score").desc(), F.col("doc_id"), F.col("n_features")]
    ranked = numbered_in_order(chance, order).withColumn("rank", F.when(F.col("rank") <= draws, F.col("rank")))
    rest = scored.where(~drawn_from).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def gumbel_noise(seed: int):
    """1000 times a Gumbel variable, rounded down, fixed by the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(chance))).cast("long")


def numbered_in_order(rows: DataFrame, order: list) -> DataFrame:
    """``rows`` with their ``rank`` from 1 in a total order, sorted in parts by all tasks.

    Only the number of rows of each part is brought together.
    """
    part, place = F.shiftright("_at", 33).cast("int"), F.col("_at").bitwiseAND((1 << 33) - 1)
    parts = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()))
    sizes = parts.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    ranked = parts.withColumn("_part", part).join(F.broadcast(before), "_part")
    return ranked.withColumn("rank", place + F.col("_before") + 1).drop("_at", "_part", "_before")


def bucket_counts(texts: DataFrame, longest_run: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket.

    Every task sends one count per bucket; ``buckets`` numbers reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, total = Features(longest_run, buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for _, bucket, _ in features.of(batch.column(0)):
                total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(docs: np.ndarray, target: np.ndarray, buckets: int) -> np.ndarray:
    """1000 times the log of each bucket's share in the target over its share in the documents, each count plus one."""
    docs, target = docs.astype(np.float64), target.astype(np.float64)
    ratio = (target + 1) * (docs.sum() + buckets) / ((docs + 1) * (target.sum() + buckets))
    return np.floor(1000 * np.log(ratio))


class Features:
    """Buckets of the features of many texts, computed over their bytes."""

    def __init__(self, longest_run: int, buckets: int):
        self.longest_run, self.buckets = longest_run, buckets
        self.crc = SpanCrc()
        byte = np.arange(256)
        upper = (byte >= ord("A")) & (byte <= ord("Z"))
        self.lower = np.where(upper, byte + 32, byte).astype(np.uint8)
        # Digits, letters and every byte of a character beyond ASCII.
        self.in_word = (byte >= 0x80) | ((byte >= 0x30) & (byte <= 0x39)) | ((self.lower >= 0x61) & (self.lower <= 0x7A))

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(row, bucket, whether it is a single word) of the features, in parts of bounded size."""
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        row = 0
        while row < len(texts):
            stop = max(row + 1, int(np.searchsorted(ends, ends[row] + PART_BYTES, "right")) - 1)
            yield from self._part(data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row], row)
            row = stop

    def _part(self, data: np.ndarray, bounds: np.ndarray, first_row: int):
        inside = self.in_word[data]
        before = np.concatenate([[False], inside[:-1]])[: len(data)]
        begins = bounds[:-1][bounds[:-1] < len(data)]
        before[begins] = False
        starts = np.flatnonzero(inside & ~before)
        if not len(starts):
            return
        # A word ends before the next byte outside of words, or with its text.
        after = np.concatenate([inside[1:], [False]])
        after[begins[begins > 0] - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        rows = np.searchsorted(bounds, starts, "right") - 1
        if self.longest_run > 1:
            # Between the words of a run stands one space, whatever the text has there.
            gap = np.zeros(len(data), bool)
            gap[ends[(ends < len(data))]] = True
            gap &= ~inside
            kept = inside | gap
            data = np.where(inside, data, ord(" ")).astype(np.uint8)[kept]
            place = np.concatenate([[0], np.cumsum(kept)])
            starts, ends = place[starts], place[ends]
        data = self.lower[data]
        for run in range(1, min(self.longest_run, len(starts)) + 1):
            last = slice(run - 1, None)
            whole = np.flatnonzero(rows[: len(rows) - run + 1] == rows[last])
            start, length = starts[whole], ends[last][whole] - starts[whole]
            cuts = np.searchsorted(np.cumsum(length), np.arange(PART_BYTES, length.sum(), PART_BYTES))
            for some in np.split(np.arange(len(whole)), np.unique(cuts)):
                if len(some):
                    crc = self.crc.of(data, start[some], length[some])
                    yield first_row + rows[whole[some]], crc % self.buckets, np.full(len(some), run == 1)


class SpanCrc:
    """CRC-32 of many spans of one byte array."""

    BLOCK = 64

    def __init__(self):
        zeros = [bytes(n) for n in range(self.BLOCK + 1)]
        self.constants = np.array([zlib.crc32(z) for z in zeros], np.int64)
        self.table = np.array(
            [[zlib.crc32(bytes([b]) + zeros[d]) ^ zlib.crc32(zeros[d + 1]) for b in range(256)] for d in range(self.BLOCK)], np.uint32
        ).ravel()
        # What a checksum becomes when a block of zeros follows, for each of its four bytes.
        moved = (np.arange(256, dtype=np.uint32)[None] << (8 * np.arange(4, dtype=np.uint32))[:, None]).ravel()
        for _ in range(self.BLOCK):
            moved = (moved >> np.uint32(8)) ^ self.table[moved & np.uint32(255)]
        self.moved = moved.reshape(4, 256)

    def of(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Checksum of each span of at least one byte."""
        # Every span is blocks of BLOCK bytes behind a first one of what is left over.
        blocks = -(-lengths // self.BLOCK)
        first = np.cumsum(blocks) - blocks
        sizes = np.full(int(blocks.sum()), self.BLOCK)
        sizes[first] = lengths - (blocks - 1) * self.BLOCK
        place = np.cumsum(sizes) - sizes
        at = np.arange(int(sizes.sum()))
        span_place = place[first]
        byte = data[at + np.repeat(starts - span_place, lengths)]
        distance = np.repeat(place + sizes - 1, sizes) - at
        parts = np.bitwise_xor.reduceat(self.table[(distance << 8) | byte], place)
        crc = parts[first]
        long = np.flatnonzero(blocks > 1)
        constants = self.constants[np.minimum(lengths, self.BLOCK)]
        constants[long] = [zlib.crc32(bytes(n)) for n in lengths[long].tolist()]
        step = 1
        while len(long):
            state = crc[long]
            followed = parts[first[long] + step]
            for i in range(4):
                followed = followed ^ self.moved[i][(state >> np.uint32(8 * i)) & np.uint32(255)]
            crc[long] = followed
            step += 1
            long = long[blocks[long] > step]
        return crc.astype(np.int64) ^ constants


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn towards the words of the benchmark texts."""
    return resampled(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
