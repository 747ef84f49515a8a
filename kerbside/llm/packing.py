"""Packing of documents into as few training sequences of fixed length as possible.

Documents become token ids with an end token; only those longer than a
sequence are cut. Pieces are then placed by vector best fit: largest
first, each into the open sequence where the weighted norm of what stays
free is smallest, among those with room for its tokens, one more document
and its attention cost (its length squared). Only piece lengths are
shuffled, in random groups large enough that the last, partly filled
sequence of a group does not matter.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside._shipping import ship_by_value
from kerbside.llm.grouping import contiguous_groups
from kerbside.llm.scratch import saved

ship_by_value(__name__)

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
GROUP_PIECES = 20_000
REMEMBERED_WORDS = 500_000
# Tokenizer settings under which plain words can be split before the tokenizer sees them.
LOWER_CASED = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"},
]}
BYTES = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def packed(
    docs: DataFrame,
    tokenizer_path: str,
    tokens: int = SEQUENCE_TOKENS,
    documents: int | None = None,
    attention: int | None = None,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """One row per piece: where it lies in its document and in which sequence.

    ``documents`` and ``attention`` limit the pieces of a sequence and the
    sum of their squared lengths; by default only ``tokens`` binds. A null
    text counts as empty and is one piece with the end token alone. Rows
    that repeat a doc_id are packed like any others.
    """
    documents = documents or tokens
    attention = attention or tokens * tokens
    if attention < tokens * tokens:
        raise ValueError("a full piece alone must fit the attention limit")
    pieces = saved(tokenized(docs, tokenizer_path, tokens))
    groups = max(1, round(pieces.count() / group_pieces))
    key = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    grouped = pieces.withColumn("group", key).repartition("group").sortWithinPartitions("group")
    limits = np.array([tokens, documents, attention], np.float64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in contiguous_groups(batches, ["group"]):
            bins, offsets = best_fit(np.array(group.column("length")), limits)
            ids = bins + (group.column("group")[0].as_py() << 32)
            out = group.drop_columns(["group"]).append_column("sequence_id", pa.array(ids))
            yield from out.append_column("offset", pa.array(offsets)).combine_chunks().to_batches()

    return grouped.mapInArrow(place, f"{PIECES}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 4,096 tokens, for the 49,000-token vocabulary in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed(spark.read.parquet(f"{data_dir}/documents.parquet"), path)


def tokenized(docs: DataFrame, tokenizer_path: str, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``tokens`` ids: doc_id, piece, start, length, ids_crc32."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), words.of_each(batch.column(1))):
                ids += END_TOKEN.to_bytes(4, "little")
                for piece, start in enumerate(range(0, len(ids), 4 * tokens)):
                    part = ids[start : start + 4 * tokens]
                    rows.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(cut, PIECES)


class WordIds:
    """Token ids of texts as little-endian bytes; each word between blanks is encoded once.

    Tokens of this kind of vocabulary never span white space, so a text's
    ids are those of its words. Most words are plain: ASCII and western
    European letters and marks. Where the tokenizer lower-cases text and
    splits it by a pattern, plain words are split here, which is several
    times faster, and the tokenizer encodes each distinct part of them once.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.known: dict[str, bytes] = {}
        self.known_parts: dict[str, bytes] = {}
        added = self.tokenizer.get_added_tokens_decoder()
        # A special token that is cut out of a text before anything else can stand between words.
        self.divider = next((
            (number, token.content) for number, token in added.items()
            if not (token.normalized or token.lstrip or token.rstrip or token.single_word)
            and token.content[0] not in token.content[1:]
        ), None)
        rules = json.loads(tokenizer)
        splitter = rules["pre_tokenizer"]
        self.split = self.parts = None
        if rules["normalizer"] == LOWER_CASED and splitter and splitter.get("pretokenizers", [])[1:] == [BYTES]:
            first = splitter["pretokenizers"][0]
            if first == {"type": "Split", "pattern": first.get("pattern"), "behavior": "Removed", "invert": True}:
                pattern = first["pattern"].get("Regex", "").replace(r"\p{L}", "a-zß-öø-ÿ").replace(r"\p{N}", "0-9")
                # Added tokens are looked for in whole words, so words with the first character of one are not plain.
                starts = re.escape("".join({token.content[0] for token in added.values()}))
                other = f"(?![{starts}])" if starts else ""
                if pattern and r"\p" not in pattern:
                    self.split = re.compile(pattern).findall
                    self.plain = re.compile(f"(?:{other}[!-~À-ÖØ-öø-ÿ])+").fullmatch
                    self.parts = Tokenizer.from_str(json.dumps(rules | {"normalizer": None, "pre_tokenizer": BYTES}))

    def of_each(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of every text (null: none), a thousand texts at a time."""
        for start in range(0, len(texts), 1000):
            words = pc.ascii_split_whitespace(texts.slice(start, 1000).fill_null(""))
            places = words.flatten().dictionary_encode()
            distinct = places.dictionary.to_numpy(zero_copy_only=False).tolist()
            if len(self.known) > REMEMBERED_WORDS:
                self.known.clear()
                self.known_parts.clear()
            self._learn([word for word in distinct if word not in self.known])
            ids = [self.known[word] for word in distinct]
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            which = places.indices.to_numpy()
            lengths = sizes[which]
            ends = np.r_[0, np.cumsum(lengths)]
            # Where each word's ids begin among those of the distinct words, less where they go.
            shift = (np.cumsum(sizes) - sizes)[which] - ends[:-1]
            found = np.frombuffer(b"".join(ids), "<u4")[np.arange(ends[-1]) + np.repeat(shift, lengths)]
            bounds = ends[np.r_[0, np.cumsum(words.value_lengths().to_numpy())]].tolist()
            for first, last in zip(bounds, bounds[1:]):
                yield found[first:last].tobytes()

    def _learn(self, words: list[str]) -> None:
        plain = [word for word in words if self.plain(word)] if self.split else []
        parts = [self.split(word.lower()) for word in plain]
        new = list(set().union(*parts) - self.known_parts.keys())
        # ASCII characters stand for their own bytes, so the model takes them as they are.
        for part in filter(str.isascii, new):
            ids = [token.id for token in self.parts.model.tokenize(part)]
            self.known_parts[part] = struct.pack(f"<{len(ids)}I", *ids)
        self._remember(self.known_parts, [part for part in new if not part.isascii()], self.parts)
        self.known.update((word, b"".join([self.known_parts[x] for x in own])) for word, own in zip(plain, parts))
        self._remember(self.known, [word for word in words if word not in self.known], self.tokenizer)

    def _remember(self, known: dict[str, bytes], new: list[str], tokenizer) -> None:
        for first in range(0, len(new), 1000):
            some = new[first : first + 1000]
            known.update(zip(some, self._encoded_words(some, tokenizer)))

    def _encoded_words(self, words: list[str], tokenizer=None) -> list[bytes]:
        """Ids of each word, from one text with all of them: a call per word costs twice the time."""
        if self.divider:
            number, text = self.divider
            ids = np.frombuffer(self._encoded([text.join(words)], tokenizer)[0], "<u4")
            ends = np.flatnonzero(ids == number)
            # Words that hold the divider themselves give more cuts; then each is encoded alone.
            if len(ends) == len(words) - 1:
                starts = np.r_[0, ends + 1].tolist()
                return [ids[a:b].tobytes() for a, b in zip(starts, [*ends.tolist(), len(ids)])]
        return self._encoded(words, tokenizer)

    def _encoded(self, texts: list[str], tokenizer=None) -> list[bytes]:
        found = (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]


def best_fit(lengths: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece.

    ``limits`` are tokens, pieces and attention cost of one sequence.
    """
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    weight = 1 / limits
    # Free room of open sequences as shares of the limits, and their numbers.
    free, number, opened = np.zeros((len(lengths), 3)), np.zeros(len(lengths), np.int64), 0
    smallest = lengths.min(initial=1)
    total = 0
    for i in order:
        need = np.array([lengths[i], 1, lengths[i] ** 2]) * weight
        left = free[:opened] - need
        fits = (left >= -1e-12).all(axis=1)
        if fits.any():
            place = int(np.where(fits, (left * left).sum(axis=1), np.inf).argmin())
        else:
            place, opened = opened, opened + 1
            free[place], number[place] = 1.0, total
            total += 1
        bins[i], offsets[i] = number[place], round((1 - free[place, 0]) * limits[0])
        free[place] -= need
        if free[place, 0] * limits[0] < smallest - 0.5:
            opened -= 1
            free[place], number[place] = free[opened], number[opened]
    return bins, offsets
