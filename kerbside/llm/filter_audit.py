"""How document filters interact: what each one removes, in every order they may run.

A document is described by the set of filters it fails, so a corpus
comes down to a few counts per part and set ("cells"). Every cell is folded
over all orders of the filters with SQL's ``aggregate`` and ``transform``,
which gives its counts at each step of each order, and the cells of a part
are added up element by element.

The filters, by letter:

- A: too few words
- B: too few different words
- C: too many capital letters
- D: holds a symbol that prose does without
- E: repeats the text of a document with a smaller id
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions._cols import let

BLANKS = r"[\x20\x09-\x0D]+"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
SYMBOLS = r"[#$%&*|]"

FILTERS = "ABCDE"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts per part (source), order of the filters and step, zeros included.

    ``kept`` documents are left after the step, ``removed`` ones go at it;
    ``redundant`` ones fail its filter but went earlier, ``unique_fails``
    ones fail no other filter. ``good_lost`` and ``toxic_lost`` are removed
    ones with label ``quality`` or ``toxic`` 1. ``shapley`` is what the
    step's filter removes, summed over all orders.

    A null text is empty and a null source is the empty part. Rows count
    one by one even if they repeat. A row without an id neither repeats
    another's text nor has its own repeated, and has no labels. No rows
    give no parts.
    """
    return over_all_orders(failure_cells(docs, labels), FILTERS)


def text_failures(text: Column) -> Column:
    """Letters of the filters A to D that a text fails."""
    words = F.array_remove(F.split(text, BLANKS), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return F.concat(
        F.when(F.size(words) < MIN_WORDS, "A").otherwise(""),
        F.when(100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words), "B").otherwise(""),
        F.when(100 * capitals > MAX_CAPITAL_PERCENT * F.length(text), "C").otherwise(""),
        F.when(text.rlike(SYMBOLS), "D").otherwise(""),
    )


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, n, good, toxic): documents by the letters of the filters they fail.

    Copies of a text are counted per part before they meet, so a text with
    very many copies is no single task's work.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"),
        F.when(F.col("doc_id").isNotNull(), F.md5(text)).alias("content"), text_failures(text).alias("failed"),
    ).groupBy("doc_id", "part", "content", "failed").agg(F.count("*").alias("n"))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    marked = rows.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    copies = marked.groupBy("content", "part", "failed", "good", "toxic").agg(
        F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first")
    )
    first_id = F.min("first.doc_id").over(Window.partitionBy("content"))
    original = (
        F.when(F.col("content").isNull(), F.col("n")).when(F.col("first.doc_id") == F.col("first_id"), F.col("first.n")).otherwise(0)
    )
    split = copies.withColumn("first_id", first_id).withColumn("original", original).select(
        "part", "good", "toxic",
        F.inline(F.array(
            F.struct(F.col("failed"), F.col("original").alias("n")),
            F.struct(F.concat("failed", F.lit("E")).alias("failed"), (F.col("n") - F.col("original")).alias("n")),
        )),
    )
    return split.where("n > 0").groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def over_all_orders(cells: DataFrame, filters: str) -> DataFrame:
    """Cells (part, failed, n, good, toxic) to one row per part, order of ``filters`` and step."""
    orders = [list(order) for order in permutations(filters)]
    # A part has at most one cell for each set of filters.
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))
    nothing = F.struct(*[F.lit(0).cast("long").alias(c) for c in COUNTS])
    totals = F.aggregate(
        "cells", F.array_repeat(nothing, len(orders) * len(filters)),
        lambda total, cell: F.zip_with(total, _cell_steps(cell, orders), _added),
    )
    steps = F.flatten(F.transform(F.lit(orders), lambda order: F.transform(
        order, lambda letter, i: F.struct(F.array_join(order, "").alias("filter_order"), (i + 1).alias("step"), letter.alias("filter"))
    )))
    # Bound by ``let``, the totals are folded once and not once for each use.
    counted = let(lambda of: F.zip_with(of["steps"], of["totals"], lambda at, count: F.struct(at.alias("at"), count.alias("count"))),
                  steps=steps, totals=totals)
    shares = let(lambda of: F.struct(of["counted"].alias("counted"), F.create_map(
        *[x for letter in filters for x in (F.lit(letter), _removed_by(letter, of["counted"]))]
    ).alias("by_filter")), counted=counted)
    rows = parts.select("part", F.inline(F.array(shares))).select("part", "by_filter", F.inline("counted"))
    return rows.select(
        "part", "at.filter_order", "at.step", *[f"count.{c}" for c in COUNTS],
        F.col("by_filter")[F.col("at.filter")].alias("shapley"), "at.filter",
    )


def _cell_steps(cell: Column, orders: list[list[str]]) -> Column:
    """A cell's counts at every step of every order, one order after the other."""
    def step(state: Column, letter: Column) -> Column:
        fails = F.contains(cell["failed"], letter)
        removed = (state["here"] & fails).cast("long")
        counts = F.struct(
            ((state["here"] & ~fails).cast("long") * cell["n"]).alias("kept"),
            (removed * cell["n"]).alias("removed"),
            ((~state["here"] & fails).cast("long") * cell["n"]).alias("redundant"),
            ((cell["failed"] == letter).cast("long") * cell["n"]).alias("unique_fails"),
            (removed * cell["good"]).alias("good_lost"),
            (removed * cell["toxic"]).alias("toxic_lost"),
        )
        return F.struct((state["here"] & ~fails).alias("here"), F.concat(state["steps"], F.array(counts)).alias("steps"))

    empty = F.array().cast("array<struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">>")
    start = F.struct(F.lit(True).alias("here"), empty.alias("steps"))
    return F.flatten(F.transform(F.lit(orders), lambda order: F.aggregate(order, start, step, lambda state: state["steps"])))


def _added(a: Column, b: Column) -> Column:
    return F.struct(*[(a[c] + b[c]).alias(c) for c in COUNTS])


def _removed_by(letter: str, counted: Column) -> Column:
    """What one filter removes, over all orders."""
    own = F.filter(counted, lambda row: row["at"]["filter"] == letter)
    return F.aggregate(own, F.lit(0).cast("long"), lambda total, row: total + row["count"]["removed"])


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five filters in all 120 orders, over all documents and their labels."""
    return filter_audit(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
