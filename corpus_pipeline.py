"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. `run` writes every
stage's result to the cluster's shared folder, so a stage never repeats the work
of an earlier one, and removes the tables that it took on the way:

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/sequences")

The folder holds documents.parquet and labels.parquet.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.boilerplate import without_boilerplate
from shelfwise.llm.mixing import mix_sources
from shelfwise.llm.near_duplicates import without_near_duplicates
from shelfwise.llm.packing import pack
from shelfwise.llm.quality import good_documents
from shelfwise.llm.queries import LANGUAGE_WEIGHTS
from shelfwise.llm.storage import settled


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the line labeller finds good."""
    return good_documents(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that many sources share."""
    return without_boilerplate(docs).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Nine tenths of all tokens by estimate, as near to the target weights as single use of each document allows."""
    return mix_sources(docs, LANGUAGE_WEIGHTS, fraction=0.9, epochs=1).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of the documents in sequences of 2048 tokens."""
    return pack(docs)


STAGES = [
    ("quality", keep_good),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_copies),
    ("mixture", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = settled(spark, partial(stage, spark, docs, folder), name.replace(" ", "-"))
    return docs
