"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on all documents that
the stage before it kept. Stages hand over Parquet tables on shared
storage, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

import os
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession

from kerbside.llm import line_dedup, near_dedup, packing, pseudonyms, toxicity
from kerbside.plans.warehouse import shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the folder's labels, does not reject."""
    return toxicity.without_toxic(docs, toxicity.fitted(spark, data_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Runs of lines repeated from earlier documents are cut; documents left with nothing go."""
    return line_dedup.without_repeats(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate class stays."""
    return near_dedup.without_near_duplicates(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Personal data gives way to pseudonyms of the same format.

    Without a key in ``kerbside.pseudonym.key``, each run draws a secret one
    and forgets it: equal values stay linked within the run, and nobody
    can turn them back.
    """
    key = spark.conf.get("kerbside.pseudonym.key", None)
    return pseudonyms.pseudonymised(docs, key.encode() if key else secrets.token_bytes(32))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document lies in the training sequences."""
    return packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("pseudonyms", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    root = f"{shared_dir(spark)}/corpus-pipeline/{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{root}/{number}-{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
