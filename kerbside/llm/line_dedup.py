"""Removal of passages that repeat an earlier document, by winnowing.

A line here is any 16 words in a row, wherever the layout breaks them, so a
passage is found wherever it was pasted in. Every line has a hash; the
smallest hash of every 32 neighbours is a fingerprint, which two texts that
share at least 47 words in a row always have in common. Fingerprints are
joined with their first occurrence, matches are extended both ways word by
word, and runs of enough words that repeat something earlier are deleted.
The first occurrence of every run stays.

In scripts that set no blanks between words, every character counts as one.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.scratch import saved

LINE_WORDS = 16
WINDOW_LINES = 32
# A fingerprint with more than this part of all places is joined by broadcast: there are
# at most so many of them, and no task gets all places of one.
HOT_PART = 1000
# Shorter repeated runs, such as a stock phrase or a licence line, stay.
RUN_WORDS = 30
# Thai, Lao, Japanese and Chinese characters are words of their own.
UNSPACED = r"\u0e00-\u0eff\u3000-\u30ff\u3400-\u9fff\uff00-\uff65\x{20000}-\x{3ffff}"
# The first alternative says nothing new, but reads plain letters several times faster.
BARE_WORD = rf"[!-~]++(?:[^\s{UNSPACED}]++)?|[^\s{UNSPACED}]++|[{UNSPACED}]"
# With the white space around them, words put together are the text.
WORD = rf"\s*+(?:{BARE_WORD})\s*+"
# The lowest bits of a ranked line hold its place in the text.
PLACE_BITS = 28


def without_repeated_lines(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """``docs`` with repeated runs cut out of ``text``; all rows and columns stay.

    Documents are ordered by doc_id (rows without one come first) and then
    by a hash of the text; within a document, later repeats go too. Rows
    that are equal in both are one document and keep what it keeps. Null
    and empty texts stay as they are.

    Words around a match are compared by one byte of their hashes, so once
    in 256 times a run takes along the word beside it.
    A fingerprint is compared with its first place only: of a repeated run
    that begins or ends with words known from a third text, up to 31 words
    beyond these can stay.
    """
    found = repeated_runs(docs, run_words).select(F.col("key").alias("__key"), F.col("runs").alias("__runs"))
    # Repeats grow with the documents: merged at every size, so that no estimate broadcasts them.
    marked = docs.withColumn("__key", _document_key()).join(found.hint("merge"), "__key", "left")
    cut = _once(marked, "__words", F.when(F.col("__runs").isNotNull(), F.regexp_extract_all("text", F.lit(WORD), F.lit(0))))

    def kept_before(run: Column, i: Column) -> Column:
        start = F.coalesce(F.get("__runs", i - 1)["last"] + 1, F.lit(0))
        return F.array_join(F.slice("__words", start + 1, run["first"] - start), "")

    end = F.struct(F.size("__words").alias("first"), F.size("__words").alias("last"))
    kept = F.array_join(F.transform(F.concat("__runs", F.array(end)), kept_before), "")
    return cut.withColumn("text", F.when(F.col("__runs").isNull(), F.col("text")).otherwise(kept)).select(docs.columns)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Like :func:`without_repeated_lines`, but documents that only held repeats go; empty ones stay."""
    lost = "__had_text"
    cut = without_repeated_lines(docs.withColumn(lost, F.coalesce(F.trim("text") != "", F.lit(False))))
    return cut.where(~(F.col(lost) & (F.trim("text") == ""))).drop(lost)


def repeated_runs(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """(key, runs) of documents with repeats: runs of word numbers (first, last) seen earlier."""
    anchors = saved(_fingerprints(docs))
    place = F.struct("doc_id", "key", "word")
    marks = anchors.groupBy("mark").agg(F.min(place).alias("origin"), F.count("*").alias("n")).where("n > 1")
    marks = saved(marks.select("mark", "origin", (F.col("n") * HOT_PART > anchors.count()).alias("hot")))
    repeated = saved(_met(anchors, marks).withColumn("is_origin", place.eqNullSafe(F.col("origin"))).drop("origin"))
    origins = repeated.where("is_origin").groupBy("mark", "hot").agg(
        F.first("before").alias("origin_before"), F.first("after").alias("origin_after")
    )
    met = _met(repeated.where("not is_origin").drop("hot"), origins)
    met = _with_shared(_with_shared(met, "before", "origin_before"), "after", "origin_after")
    first = F.col("word") - F.col("shared_before")
    last = F.col("word") + (LINE_WORDS - 1) + F.col("shared_after")
    spans = met.select("key", F.struct(first.alias("first"), last.alias("last")).alias("span"))
    runs = spans.groupBy("key").agg(_merged(F.array_sort(F.collect_set("span"))).alias("runs"))
    long_runs = F.filter("runs", lambda run: run["last"] - run["first"] + 1 >= run_words)
    return _once(runs, "runs", long_runs).where(F.size("runs") > 0)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the runs of words they repeat from earlier ones."""
    return without_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))


def _met(anchors: DataFrame, marks: DataFrame) -> DataFrame:
    """``anchors`` with the columns of their mark; those of hot marks stay where they are."""
    hot = F.broadcast(marks.where("hot"))
    others = anchors.join(F.broadcast(marks.where("hot").select("mark")), "mark", "left_anti")
    return anchors.join(hot, "mark").unionByName(others.join(marks.where("not hot").hint("merge"), "mark"))


def _with_shared(rows: DataFrame, one: str, other: str) -> DataFrame:
    """``rows`` with the number of bytes, up to 32, that two binaries share from their start on."""
    name = f"shared_{one}"
    rows = rows.withColumn(name, F.lit(0))
    for part in (16, 8, 4, 2, 1, 1):
        more = F.substring(one, F.col(name) + 1, F.lit(part))
        same = (more == F.substring(other, F.col(name) + 1, F.lit(part))) & (F.length(more) == part)
        rows = rows.withColumn(name, F.col(name) + F.when(same, part).otherwise(0))
    return rows


def _once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """``rows`` with a column that is computed once per row.

    The one-row generator keeps the optimizer from copying ``value`` into
    lambda functions, which would compute it again for every word.
    """
    return rows.select(*[c for c in rows.columns if c != name], F.explode(F.array(value)).alias(name))


def _document_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _fingerprints(docs: DataFrame) -> DataFrame:
    """Selected lines: hash, place, and a byte for each word on either side, nearest first."""
    rows = docs.where("text <> ''").select(F.col("doc_id").cast("long").alias("doc_id"), _document_key().alias("key"), "text")
    words = F.regexp_extract_all("text", F.lit(BARE_WORD), F.lit(0))
    rows = _once(rows, "words", F.transform(words, lambda word: F.hash(word))).drop("text")
    rows = rows.where(F.size("words") >= LINE_WORDS)
    # Binaries are stored and compared much faster than arrays.
    letters = F.array_join(F.transform("words", lambda word: F.char(word.bitwiseAND(255))), "")
    rows = _once(rows, "letters", letters)
    rows = _once(rows, "onward", F.encode("letters", "ISO-8859-1"))
    rows = _once(rows, "back", F.encode(F.reverse("letters"), "ISO-8859-1")).drop("letters")
    rows = _once(rows, "fours", F.transform("words", lambda word, i: _four(word, "words", i, 1)))
    rows = rows.withColumn("size", F.size("words")).drop("words")

    def ranked(four: Column, i: Column) -> Column:
        return F.shiftleft(_four(four, "fours", i, 4), PLACE_BITS).bitwiseOR(i.cast("long"))

    return _selected(_once(rows, "ranks", F.transform("fours", ranked))).select(
        _four(F.get("fours", "word"), "fours", F.col("word"), 4).alias("mark"), "doc_id", "key", "word",
        F.substring("back", F.col("size") - F.col("word") + 1, F.lit(WINDOW_LINES)).alias("before"),
        F.substring("onward", F.col("word") + LINE_WORDS + 1, F.lit(WINDOW_LINES)).alias("after"),
    )


def _four(first: Column, name: str, i: Column, step: int) -> Column:
    """Hash of element ``i`` of an array, which is ``first``, and three more, each ``step`` further on.

    Of words this gives fours, and of fours the lines.
    """
    return F.xxhash64(first, *[F.get(name, i + step * n) for n in (1, 2, 3)])


def _selected(rows: DataFrame) -> DataFrame:
    """``rows`` once for each line selected by its rank, with its place in ``word``.

    Windows move on line by line, and count if the window before had
    another lowest line. They are rows here, not array elements, because Spark
    compiles what it does with rows, but not functions that it calls for
    each element.
    """
    final = F.col("size") - LINE_WORDS
    # A text with fewer lines than a window is one window.
    windows = F.sequence(F.least(final, F.lit(WINDOW_LINES - 1)), final)
    # With its first and last line, a copied text is found up to its ends, whatever passages
    # it quotes. These two are numbered downwards from -1, windows by their last line.
    ends = F.array_distinct(F.array(F.lit(-1), -1 - final))
    rows = rows.select("*", F.explode(F.concat(windows, ends)).alias("at"))
    at = F.col("at")
    start = F.greatest(at - (WINDOW_LINES - 1), F.lit(0))
    changed = F.least(F.get("ranks", at - WINDOW_LINES), F.get("ranks", at))
    # A look at a few of the lines that stay rules out most windows.
    stay = [F.get("ranks", at - back) for back in (1, 8, 16, 24)]
    stay.append(F.array_min(F.slice("ranks", start + 1, F.lit(WINDOW_LINES - 1))))
    rows = rows.where((at < WINDOW_LINES) | reduce(and_, [changed < rank for rank in stay]))
    window = F.slice("ranks", start + 1, F.least(final + 1, F.lit(WINDOW_LINES)))
    lowest = F.array_min(window).bitwiseAND((1 << PLACE_BITS) - 1).cast("int")
    rows = _once(rows, "word", F.when(at < 0, -1 - at).otherwise(lowest))
    return rows.where((at < 0) | ((F.col("word") > 0) & (F.col("word") < final)))


def _merged(spans: Column) -> Column:
    """Sorted spans joined where they touch or overlap."""
    empty = F.array().cast("array<struct<first:int,last:int>>")

    def add(done: Column, span: Column) -> Column:
        end = F.element_at(done, -1)
        longer = F.struct(end["first"].alias("first"), F.greatest(end["last"], span["last"]).alias("last"))
        touches = (F.size(done) > 0) & (span["first"] <= F.get(done, F.size(done) - 1)["last"] + 1)
        return F.when(touches, F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(span))
        )

    return F.aggregate(spans, empty, add)
