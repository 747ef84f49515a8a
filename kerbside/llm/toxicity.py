"""Abusive documents: a lexicon learned from labels, matched with misspellings and read in context.

1. From labelled documents, words and word beginnings that stand almost
   only in toxic ones become the lexicon. A beginning is an entry when it
   is shared by several such words.
2. The lexicon is a trie. Every distinct word is run through it as a
   Levenshtein automaton (one bit per letter of the word, one row of bits
   per allowed edit), which finds whole-word entries within one edit.
   Words that clean documents use themselves are no misspellings.
3. A hit counts by the window around it: less inside quotation marks or
   after a reporting verb, more with other hits close by. A logistic model
   over these counts gives the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside._shipping import ship_by_value
from kerbside.llm.hashing import WORD
from kerbside.llm.scratch import saved

ship_by_value(__name__)

# Labelled documents that the lexicon and the model are fitted on, at most.
FIT_DOCUMENTS = 20_000
# An entry stands in at least so many different toxic texts: a word of one copied text is no insult.
LEAST_TEXTS = 4
# Share of documents with an entry that must be toxic, smoothed toward the overall share.
LEAST_PURITY = 0.8
SHORTEST_BEGINNING, LONGEST_BEGINNING = 3, 10
SHORTEST_MISSPELLED = 5
WINDOW_WORDS = 12
REMEMBERED_WORDS = 500_000

REPORTING = frozenset(
    "said says say called calls wrote writes quoted quote quotes shouted reported word words term slur insult"
    " dit a dit appelle écrit mot sagte sagt nannte schrieb wort dijo dice llamó escribió palabra".split()
)
OPENING, CLOSING = "\"“„«‘", "\"”“»’"

EXACT, MISSPELLED = 1, 2


@dataclass
class Model:
    """What was learned.

    ``entries`` maps lexicon texts to whether they are whole words,
    ``ordinary`` holds words of clean documents that only look like
    entries, and ``weights`` are those of the constant, hits and density.
    """

    entries: dict[str, bool]
    ordinary: frozenset[str]
    weights: np.ndarray


def fit(docs: DataFrame, labels: DataFrame, most: int = FIT_DOCUMENTS) -> Model:
    """Learn from at most ``most`` documents of ``labels`` (doc_id, toxic), chosen by a hash of the id.

    Without a toxic and a clean document, every score is 0.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    some = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = saved(docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic")))
    total, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not toxic or toxic == total:
        return Model({}, frozenset(), np.array([-10.0, 0, 0]))
    texts = rows.groupBy("text").agg(F.max("toxic").alias("toxic"))
    words = saved(
        texts.mapInArrow(_word_documents, "word string, toxic long, documents long").groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents"))
    )
    entries = _lexicon(words, toxic / total)
    alike = words.where("documents > toxic").mapInArrow(_exempt(entries), "word string")
    ordinary = frozenset(r.word for r in alike.collect())
    features = rows.mapInArrow(_featured(entries, ordinary), "toxic int, hits double, density double").toPandas()
    return Model(entries, ordinary, _logistic(features.iloc[:, 1:].to_numpy(), features["toxic"].to_numpy()))


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score, predicted, hits) of every row; null and empty texts have no hits."""
    weights = model.weights

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model.entries, model.ordinary)
        for batch in batches:
            found = np.array([reader.features(t.as_py()) for t in batch.column(1)]).reshape(-1, 2)
            scores = 1 / (1 + np.exp(-(weights[0] + found @ weights[1:])))
            columns = [pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)), pa.array(np.expm1(found[:, 0]))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "score", "predicted", "hits"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        score, "doc_id long, score double, predicted int, hits double"
    )


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """Rows of ``docs`` whose text scores below 0.5, with all their columns."""
    at = docs.columns.index("text")
    weights = model.weights

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model.entries, model.ordinary)
        for batch in batches:
            found = np.array([reader.features(t.as_py()) for t in batch.column(at)]).reshape(-1, 2)
            yield batch.filter(pa.array(weights[0] + found @ weights[1:] < 0))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five is kept from fitting, by a checksum of its id; rows without an id are too."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def fitted(spark: SparkSession, data_dir: str) -> Model:
    """The model of the labelled documents of a data folder, without those held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic").where(~held_out())
    return fit(spark.read.parquet(f"{data_dir}/documents.parquet"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether it was held out from fitting."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = scored(docs, fitted(spark, data_dir))
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted", "hits")


def _lexicon(words: DataFrame, share: float) -> dict[str, bool]:
    """Entries: words and beginnings with many toxic and hardly any clean documents."""
    sizes = F.sequence(F.lit(SHORTEST_BEGINNING), F.least(F.length("word"), F.lit(LONGEST_BEGINNING)))
    begun = words.where(F.length("word") >= SHORTEST_BEGINNING).select(
        F.explode(F.transform(sizes, lambda n: F.substring("word", F.lit(1), n))).alias("entry"), "toxic", "documents"
    )
    purity = (F.col("toxic") + 2 * share) / (F.col("documents") + 2)
    begun = begun.groupBy("entry").agg(
        F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents"), F.max("toxic").alias("largest")
    ).where((F.col("toxic") >= LEAST_TEXTS) & (purity >= LEAST_PURITY)).select("entry", "toxic", (F.col("documents") - F.col("toxic")).alias("clean"), "largest")
    whole = words.where((F.col("toxic") >= LEAST_TEXTS) & (purity >= LEAST_PURITY)).select("word", "toxic")
    # Both come from the labelled documents, whose number is bounded.
    pure = {r.entry: r for r in begun.collect()}
    entries = {r.word: True for r in whole.collect()}
    following: dict[str, list] = {}
    for text, row in pure.items():
        following.setdefault(text[:-1], []).append(row)
    for text, row in pure.items():
        # A longer beginning is better when it keeps the toxic documents: the shorter one also begins other words.
        longer = following.get(text, [])
        cleaner = sum(r.toxic for r in longer) >= 0.9 * row.toxic and sum(r.clean for r in longer) < row.clean
        covered = any(r.toxic >= row.toxic for r in longer)
        if row.largest < 0.9 * row.toxic and not cleaner and not covered:
            entries.setdefault(text, False)
    beginnings = {t for t, word in entries.items() if not word}
    # Whole words stay beside their beginning, which is only matched exactly: their misspellings count too.
    return {
        t: word for t, word in entries.items()
        if word or not any(t[:n] in beginnings for n in range(SHORTEST_BEGINNING, len(t)))
    }


def _word_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and toxic documents of every word in the batches."""
    for batch in batches:
        counts: dict[str, list[int]] = {}
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
            for word in set(WORD.findall((text.as_py() or "").lower())):
                entry = counts.setdefault(word, [0, 0])
                entry[0] += toxic
                entry[1] += 1
        toxic, documents = zip(*counts.values()) if counts else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(counts, pa.string()), pa.array(toxic, pa.int64()), pa.array(documents, pa.int64())],
            ["word", "toxic", "documents"],
        )


def _exempt(entries: dict[str, bool]):
    """Words of clean documents that look like misspelled entries, or that begin like one and stand in no toxic document."""
    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(entries)
        for batch in batches:
            rows = zip(batch.column("word").to_pylist(), batch.column("toxic").to_pylist())
            words = [w for w, toxic in rows if (kind := trie.kind(w)) == MISSPELLED or (kind == EXACT and not toxic)]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string())], ["word"])

    return alike


def _featured(entries: dict[str, bool], ordinary: frozenset[str]):
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(entries, ordinary)
        for batch in batches:
            found = np.array([reader.features(t.as_py()) for t in batch.column(0)]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column(1), *map(pa.array, found.T.copy())], ["toxic", "hits", "density"])

    return features


def _logistic(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights (constant first) by Newton's method with a small ridge; no feature may speak for a clean text."""
    x = np.column_stack([np.ones(len(features)), features])
    used = np.ones(x.shape[1], bool)
    while True:
        w = np.zeros(x.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x[:, used] @ w[used], -30, 30)))
            ridge = np.full(used.sum(), 0.1)
            slope = x[:, used].T @ (toxic - p) - ridge * w[used]
            curve = (x[:, used] * (p * (1 - p))[:, None]).T @ x[:, used] + np.diag(ridge)
            w[used] += np.linalg.solve(curve, slope)
        against = used & (w < 0)
        against[0] = False
        if not against.any():
            return w
        used &= ~against


def _shortened(word: str) -> list[str]:
    """The word, and the word without each of its letters."""
    return [word, *(word[:i] + word[i + 1 :] for i in range(len(word)))]


class Trie:
    """Lexicon entries by letters; matches words exactly or within one edit."""

    def __init__(self, entries: dict[str, bool]):
        self.root: dict = {}
        for text, word in entries.items():
            node = self.root
            for letter in text:
                node = node.setdefault(letter, {})
            node["word" if word else "beginning"] = len(text)
        words = [t for t, word in entries.items() if word and len(t) >= SHORTEST_MISSPELLED]
        self.longest = max(map(len, words), default=-1)
        # Texts within one edit are equal once each has lost a letter at most, so few words need the automaton.
        self.shortened = {short for word in words for short in _shortened(word)}

    def kind(self, word: str) -> int:
        """EXACT, MISSPELLED or 0."""
        node = self.root
        for letter in word:
            node = node.get(letter)
            if node is None:
                break
            if "beginning" in node:
                return EXACT
        else:
            if "word" in node:
                return EXACT
        if not SHORTEST_MISSPELLED - 1 <= len(word) <= self.longest + 1 or self.shortened.isdisjoint(_shortened(word)):
            return 0
        return MISSPELLED if self._within_one_edit(word) else 0

    def _within_one_edit(self, word: str) -> bool:
        """Walk the trie with the automaton of ``word``.

        Bit i of ``same`` says that the path spells the first i letters; bit
        i of ``edited`` that it does so with one letter replaced, added or
        left out.
        """
        places: dict[str, int] = {}
        for i, letter in enumerate(word):
            places[letter] = places.get(letter, 0) | 1 << i
        done = 1 << len(word)
        stack = [(self.root, 1, 2)]
        while stack:
            node, same, edited = stack.pop()
            for letter, below in node.items():
                if len(letter) > 1:
                    continue
                at = places.get(letter, 0)
                kept = (same & at) << 1
                changed = (edited & at) << 1 | same << 1 | same | kept << 1
                if below.get("word", 0) >= SHORTEST_MISSPELLED and changed & done:
                    return True
                if kept or changed & (2 * done - 1):
                    stack.append((below, kept, changed))
        return False


class Reader:
    """Counts the hits of texts, weighted by their context."""

    def __init__(self, entries: dict[str, bool], ordinary: frozenset[str] = frozenset()):
        self.trie = Trie(entries)
        self.ordinary = ordinary
        self.kinds: dict[str, int] = {}

    def features(self, text: str | None) -> tuple[float, float]:
        """log(1 + n) of weighted hits and of hits per hundred words; a misspelled hit counts a little less."""
        words = WORD.findall(text.lower()) if text else []
        if len(self.kinds) > REMEMBERED_WORDS:
            self.kinds.clear()
        kinds = self.kinds
        found = set()
        for word in set(words):
            kind = kinds.get(word)
            if kind is None:
                kind = kinds[word] = 0 if word in self.ordinary else self.trie.kind(word)
            if kind:
                found.add(word)
        if not found:
            return 0.0, 0.0
        at = [i for i, word in enumerate(words) if word in found]
        quoted = _quoted(text, at)
        hits = 0.0
        for n, i in enumerate(at):
            near = (n > 0 and i - at[n - 1] <= WINDOW_WORDS) + (n + 1 < len(at) and at[n + 1] - i <= WINDOW_WORDS)
            reported = quoted[n] or not REPORTING.isdisjoint(words[max(0, i - 3) : i])
            hits += (0.1 if reported else 1 + 0.25 * near) * (1.0 if kinds[words[i]] == EXACT else 0.8)
        return float(np.log1p(hits)), float(np.log1p(100 * hits / len(words)))


def _quoted(text: str, at: list[int]) -> list[bool]:
    """For the words numbered ``at``: whether a quotation opens before and closes after them, both in the window."""
    if not any(mark in text for mark in OPENING):
        return [False] * len(at)
    spans = [m.span() for m in WORD.finditer(text)]
    if at and at[-1] >= len(spans):
        return [False] * len(at)
    inside = []
    for i in at:
        before = text[spans[max(0, i - WINDOW_WORDS)][0] : spans[i][0]]
        after = text[spans[i][1] : spans[min(len(spans) - 1, i + WINDOW_WORDS)][1] + 1]
        opened = max((before.rfind(mark), k) for k, mark in enumerate(OPENING))
        closing = CLOSING[opened[1]]
        straight = OPENING[opened[1]] == '"'
        still_open = before.count('"') % 2 == 1 if straight else closing not in before[opened[0] + 1 :]
        inside.append(opened[0] >= 0 and still_open and re.search(re.escape(closing), after) is not None)
    return inside
