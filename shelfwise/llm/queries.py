"""The corpus operations applied to a folder of tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.alignment import aligned_tokens
from shelfwise.llm.boilerplate import without_boilerplate
from shelfwise.llm.html_text import page_texts
from shelfwise.llm.language import language_ids
from shelfwise.llm.mixing import mix_sources
from shelfwise.llm.near_duplicates import near_duplicates
from shelfwise.llm.nearest import top_inner_products
from shelfwise.llm.packing import pack
from shelfwise.llm.quality import quality_scores
from shelfwise.llm.sharding import shuffled_into_shards
from shelfwise.llm.storage import settled
from shelfwise.llm.token_counts import token_counts
from shelfwise.llm.vector_duplicates import vector_duplicates
from shelfwise.llm.whitening import whitened_vectors

# English has half of the mixture; languages not named here weigh 1 as well.
LANGUAGE_WEIGHTS = {"lang": {"en": 3.0, "de": 1.0, "fr": 1.0, "es": 1.0}}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that ten or more sources share."""
    return without_boilerplate(_table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of the embeddings with a cosine of 0.93 or more within a label."""
    return vector_duplicates(_table(spark, folder, "embeddings"), threshold=0.93)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and whether they exceed 4096."""
    return token_counts(_table(spark, folder, "documents"), limit=4096)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_inner_products(_table(spark, folder, "embeddings"), every=100, k=10)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their shingles of four words."""
    return settled(spark, lambda: near_duplicates(_table(spark, folder, "documents"), words=4, percent=80), "similar-documents")


def visible_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return page_texts(_table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document."""
    return quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return language_ids(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(_table(spark, folder, "documents"), capacity=2048)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in a mixture of half English, with up to two passes over scarce sources; tokens are estimated."""
    return mix_sources(_table(spark, folder, "documents"), LANGUAGE_WEIGHTS)


def aligned_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document."""
    found = aligned_tokens(_table(spark, folder, "documents"), hashed=True)
    return found.withColumnRenamed("groups", "groups_sha256")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in eight shuffled shards of equal length, with its size and checksum."""
    text = F.coalesce("text", F.lit(""))
    sized = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffled_into_shards(sized, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its four first principal components, at unit variance."""
    found = whitened_vectors(_table(spark, folder, "embeddings"), components=4)
    return found.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))      # null beyond 63 bits
