"""Exact duplicates: equal texts, found by a 128-bit content hash and confirmed byte by byte."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertscope.workspace import read_table


def content_hash(text: Column) -> Column:
    """128 bits of the text's bytes."""
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, keep: str = "smallest", hash_of=content_hash) -> DataFrame:
    """One row per document with the row that stays for its text.

    Texts group by hash and then by the bytes themselves, so colliding texts
    stay apart. Equal texts combine before the shuffle, however many there
    are. ``keep`` names the id that stays, ``smallest`` or ``largest``. A null
    text counts as empty. Rows with the same id and text are all kept or all
    dropped together; a row without an id stays only where no copy has one.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    hashed = texts.select("doc_id", "text", hash_of(F.col("text")).alias("hash"))
    chosen = {"smallest": F.min, "largest": F.max}[keep]("doc_id")
    groups = (
        hashed.groupBy("hash", "text")
        .agg(chosen.alias("keep_id"), F.count("*").alias("group_size"))
        .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = hashed.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256"))
    return members.join(groups, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def exact_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of equal texts, of which the latest (largest id) stays."""
    return exact_duplicates(read_table(spark, base_dir, "documents"), keep="largest")
