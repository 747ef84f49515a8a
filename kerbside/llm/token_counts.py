"""Token counts of documents without encoding them: scores shared along a prefix tree.

The distinct words of a batch are put in order, so that words with a
common beginning follow each other: a walk through their prefix tree.
The forward state (pieces so far, last piece) is computed once for every
node of it, that is for every shared prefix, and the count at a word's
last node is remembered. A document's count is the sum over its words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kerbside._shipping import ship_by_value
from kerbside.llm.vocabulary import SPACE, Pieces

ship_by_value(__name__)

REMEMBERED_WORDS = 500_000


def token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, n_tokens, n_words) of every row; null and empty texts count 0.

    Counts equal the number of ids that the model's own library gives.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(Pieces(model))
        for batch in batches:
            tokens, words = counter.count(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tokens), pa.array(words)], ["doc_id", "n_tokens", "n_words"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(count, "doc_id long, n_tokens long, n_words long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, for the 32,000-piece model in TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"), model)


class Counter:
    """Counts pieces of words; every distinct word is scored once and remembered."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.known: dict[str, int] = {}
        # Lengths of the pieces that end in two given characters, longest first.
        self.lengths: dict[str, list[int]] = {}
        self.usable = {name for name in pieces.ids if len(name) > 1 and pieces.whole(name)}
        for name in sorted(self.usable, key=len, reverse=True):
            lengths = self.lengths.setdefault(name[-2:], [])
            if len(name) not in lengths:
                lengths.append(len(name))

    def count(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """Pieces and words of each text. Texts are taken in parts, so that few words are held at once."""
        tokens, sizes = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for start in range(0, len(texts), 1000):
            words = [self.pieces.words(t.as_py()) for t in texts[start : start + 1000]]
            if len(self.known) > REMEMBERED_WORDS:
                self.known.clear()
            self._walk(sorted({w for ws in words for w in ws if w not in self.known}))
            for i, ws in enumerate(words, start):
                tokens[i], sizes[i] = sum(map(self.known.__getitem__, ws)), len(ws)
        return tokens, sizes

    def _walk(self, words: list[str]) -> None:
        """Visit the prefix tree of ``words`` (in order); states of the current path stay on a stack."""
        path = [(0, "")]
        before = ""
        for word in words:
            shared = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                shared += 1
            del path[shared + 1 :]
            marked = word.replace(" ", SPACE)
            for position in range(shared + 1, len(word) + 1):
                path.append(self._forward(marked, position, path))
            self.known[word] = path[-1][0]
            before = word

    def _forward(self, word: str, position: int, path: list[tuple[int, str]]) -> tuple[int, str]:
        """(pieces so far, last piece): the one piece ending here that may follow the piece before it."""
        for length in self.lengths.get(word[max(0, position - 2) : position], ()):
            start = position - length
            if start < 0:
                continue
            name = word[start:position]
            if name in self.usable and (not start or self.pieces.side_by_side(path[start][1], name)):
                return path[start][0] + 1, name
        name = word[position - 1]
        return path[position - 1][0] + len(self.pieces.spelled(name)), name
