"""Turns raw documents into packed training sequences.

Five stages, each a function of (spark, docs, folder of the input tables): it
takes what the stage before kept and returns a DataFrame. Every stage but the
last returns the columns of ``documents``. Each row is judged by its own text,
also where rows share a ``doc_id`` or have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertscope.llm.decontamination import contaminated_documents
from alertscope.llm.exact_dedup import content_hash
from alertscope.llm.jaccard_join import linked_documents
from alertscope.llm.language import documents_in_known_languages, language_sample
from alertscope.llm.packing import pack_documents
from alertscope.llm.tokens import read_tokenizer
from alertscope.workspace import job_dir, materialize, read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop texts that have no language; the labelled documents teach the languages."""
    return documents_in_known_languages(docs, language_sample(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of equal texts keep the row with the smallest id, or one without an id where no copy has one; null counts as empty."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col("text").isNull().alias("no_text"), *others)
    text = F.coalesce("text", F.lit(""))
    kept = docs.select(content_hash(text).alias("hash"), text.alias("text"), row.alias("row")).groupBy("hash", "text").agg(F.min("row").alias("row"))
    return kept.select("row.*", F.when(~F.col("row.no_text"), F.col("text")).alias("text")).select(docs.columns)


def with_row_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row_id`` of its own for each row, in the order of ``doc_id``, which serves where it can."""
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return docs.withColumn("row_id", F.col("doc_id"))
    numbered = docs.orderBy(F.asc_nulls_last("doc_id")).withColumn("row_id", F.monotonically_increasing_id())
    return materialize(numbered, job_dir(docs.sparkSession, "numbered"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of linked documents keep the one with the smallest id."""
    rows = with_row_ids(docs)
    copies = linked_documents(rows.select(F.col("row_id").alias("doc_id"), "text")).where("component_id != doc_id")
    return rows.join(copies.select(F.col("doc_id").alias("row_id")), "row_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows = with_row_ids(docs)
    leaks = contaminated_documents(rows.select(F.col("row_id").alias("doc_id"), "text"), read_table(spark, base_dir, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias("row_id")).distinct(), "row_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Give each document its place in sequences of 2,048 tokens."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again as the next stage's input."""
    work = job_dir(spark, "corpus")
    docs = read_table(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, base_dir), f"{work}/{number}")
    return docs
