"""Subword encoding and decoding with a SentencePiece model, by matching all pieces at once.

New words of a batch are joined into one text, whose suffix array is
sorted as deep as the longest piece. Every piece is looked up in it by
binary search, which gives all its occurrences as one range. Occurrences
are edges from their start to their end; sorted by position, they are
relaxed from left to right: each position keeps the one piece that may
follow the piece before it. The ids equal those of the ``sentencepiece``
library for the same byte-pair model.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kerbside._shipping import ship_by_value
from kerbside.llm.vocabulary import SPACE, Pieces

ship_by_value(__name__)

# Characters of new words matched at once, and words whose ids are remembered.
BATCH_CHARS = 400_000
REMEMBERED_WORDS = 400_000


def encoded(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, ids, n_tokens) of every row; null and empty texts have no ids."""
    with open(model_path, "rb") as file:
        model = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Pieces(model))
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ids = encoder.encode(part.column(1).to_pylist())
                sizes = np.array([len(x) for x in ids], np.int32)
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                flat = pa.array(np.concatenate(ids), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(offsets), flat), pa.array(sizes)],
                    ["doc_id", "ids", "n_tokens"],
                )

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, n_tokens int")


def decoded(tokens: DataFrame, model_path: str) -> DataFrame:
    """Adds ``text`` for the ids of every row; null ids give null, no ids an empty text."""
    with open(model_path, "rb") as file:
        model = file.read()
    at = tokens.columns.index("ids")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema if f.name != "text")
    kept = tokens.drop("text")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(Pieces(model))
        for batch in batches:
            lists = batch.column(at)
            texts = [decoder.decode(x.values.to_numpy(zero_copy_only=False)) if x.is_valid else None for x in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    at = kept.columns.index("ids")
    return kept.mapInArrow(decode, f"{schema}, text string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document and the text they decode to, for the 32,000-piece model in TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return decoded(encoded(spark.read.parquet(f"{data_dir}/documents.parquet"), model), model)


class _Names(dict):
    """A number for every piece and character seen, with its ids in one flat array."""

    def __init__(self, pieces: Pieces, names: list[str]):
        super().__init__()
        self.pieces = pieces
        self.names: list[str] = []
        self.spelled: list[list[int]] = []
        for name in names:
            self[name]

    def __missing__(self, name: str) -> int:
        number = self[name] = len(self.names)
        self.names.append(name)
        self.spelled.append(self.pieces.spelled(name))
        return number


class _Fits(dict):
    """Whether two numbered names may stand side by side; the key holds both numbers."""

    def __init__(self, pieces: Pieces, names: list[str]):
        super().__init__()
        self.pieces, self.names = pieces, names

    def __missing__(self, key: int) -> bool:
        value = self[key] = self.pieces.stay_apart(self.names[key >> 32], self.names[key & 0xFFFFFFFF])
        return value


class Encoder:
    """Encodes lists of texts; every word is matched once and remembered."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.known: dict[str, bytes] = {}
        usable = [p for p in pieces.ids if len(p) > 1 and pieces.whole(p)]
        self.numbers = _Names(pieces, usable)
        self.fits = _Fits(pieces, self.numbers.names)
        self.lengths = np.array([len(p) for p in usable])
        self.letters = np.zeros((len(usable), pieces.longest), np.int32)
        for row, name in zip(self.letters, usable):
            row[: len(name)] = [ord(c) for c in name]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        words = [self.pieces.words(t) for t in texts]
        pending, chars = [], 0
        for word in set().union(*words).difference(self.known):
            pending.append(word)
            chars += len(word)
            if chars >= BATCH_CHARS:
                self._learn(pending)
                pending, chars = [], 0
        if pending:
            self._learn(pending)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, ws)), np.int32) for ws in words]

    def _learn(self, words: list[str]) -> None:
        """Match all pieces in the joined words, relax the matches and remember each word's ids."""
        text = ("\0".join(words) + "\0").replace(" ", SPACE)
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.int32)
        suffixes = suffix_array(codes, self.pieces.longest)
        low, high = occurrence_ranges(codes, suffixes, self.letters, self.lengths)
        found = high - low
        piece = np.repeat(np.arange(len(found)), found)
        start = suffixes[np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found) + np.repeat(low, found)]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        begins = np.cumsum(sizes + 1) - sizes - 1
        last, length = self._relaxed(codes, begins, sizes, start, piece)

        ends = np.zeros(len(codes) + 1, bool)
        at, begin = begins + sizes, begins
        while len(at):
            ends[at] = True
            at = at - length[at]
            more = at > begin
            at, begin = at[more], begin[more]
        at = np.flatnonzero(ends)
        spelled = list(map(self.numbers.spelled.__getitem__, last[at].tolist()))
        counts = np.fromiter(map(len, spelled), np.int64, len(spelled))
        ids = np.fromiter(chain.from_iterable(spelled), np.int32, counts.sum()).tobytes()
        upto = np.concatenate([[0], 4 * np.cumsum(counts)])
        bounds = upto[np.searchsorted(at, np.append(begins, len(codes)), side="right")].tolist()
        for word, first, after in zip(words, bounds, bounds[1:]):
            self.known[word] = ids[first:after]

    def _relaxed(self, codes, begins, sizes, start, piece) -> tuple[np.ndarray, np.ndarray]:
        """Number and length of the last piece at every position, all words side by side.

        Positions are taken by their distance from the start of their word:
        each gets the one match that may follow the last piece at its start,
        or its single character where there is none.
        """
        letters = np.unique(codes)
        single = np.array([self.numbers[chr(c)] for c in letters])[np.searchsorted(letters, codes)]
        last = np.concatenate([[0], single])
        length = np.ones(len(codes) + 1, np.int64)
        origin = np.repeat(begins, sizes + 1)
        end = start + self.lengths[piece]
        distance = end - origin[start]
        order = np.argsort(distance.astype(np.uint16) if sizes.max() < 65536 else distance, kind="stable")
        start, end, piece = start[order], end[order], piece[order]
        first = start == origin[start]
        bounds = np.flatnonzero(np.diff(distance[order], prepend=-1))
        for low, high in zip(bounds, np.append(bounds[1:], len(order))):
            part = slice(low, high)
            keys = (last[start[part]] << 32) | piece[part]
            fits = first[part].copy()
            ask = np.flatnonzero(~fits)
            fits[ask] = list(map(self.fits.__getitem__, keys[ask].tolist()))
            chosen = np.flatnonzero(fits) + low
            last[end[chosen]] = piece[chosen]
            length[end[chosen]] = self.lengths[piece[chosen]]
        return last, length


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes in order of at least their first ``depth`` values, by prefix doubling."""
    # A text has far fewer than 65,535 different characters, so four fit in the first key.
    letter = (np.searchsorted(np.unique(codes), codes) + 1).astype(np.uint64)
    key = np.zeros(len(codes), np.uint64)
    for i in range(4):
        key[: len(codes) - i] |= letter[i:] << np.uint64(48 - 16 * i)
    done = 4
    while True:
        order = np.argsort(key)
        ordered = key[order]
        if done >= depth:
            return order
        rank = np.empty(len(key), np.uint64)
        rank[order] = np.cumsum(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        key = rank << np.uint64(32)
        key[:-done] |= rank[done:]
        done *= 2


def occurrence_ranges(codes, suffixes, letters, lengths) -> tuple[np.ndarray, np.ndarray]:
    """For every piece, the range of suffixes that begin with it: binary searches, all pieces side by side."""
    low, high = np.zeros(len(lengths), np.int64), np.full(len(lengths), len(suffixes), np.int64)
    padded = np.concatenate([codes, np.zeros(letters.shape[1], codes.dtype)])
    for depth in range(letters.shape[1]):
        alive = np.flatnonzero((lengths > depth) & (low < high))
        wanted = letters[alive, depth]
        first = _bound(padded, suffixes, depth, low[alive], high[alive], wanted)
        beyond = _bound(padded, suffixes, depth, first, high[alive], wanted + 1)
        low[alive], high[alive] = first, beyond
    high = np.maximum(low, high)
    return low, high


def _bound(codes, suffixes, depth, low, high, wanted) -> np.ndarray:
    """First place in [low, high) whose suffix has at least ``wanted`` at ``depth``."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        less = np.zeros(len(low), bool)
        less[open_] = codes[suffixes[middle[open_]] + depth] < wanted[open_]
        low = np.where(open_ & less, middle + 1, low)
        high = np.where(open_ & ~less, middle, high)
    return low


class Decoder:
    """Text of piece ids: the inverse of :class:`Encoder` for every text it spells without unknown ids."""

    def __init__(self, pieces: Pieces):
        byte_of = {i: b for b, i in pieces.bytes.items()}
        plain = set(pieces.ids.values())
        self.spelling = [
            bytes([byte_of[i]]) if i in byte_of else name.replace(SPACE, " ").encode() if i in plain else b""
            for i, name in enumerate(pieces.names)
        ]
        self.spelling[pieces.unknown] = " ⁇ ".encode()

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.spelling.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.removeprefix(" ")
