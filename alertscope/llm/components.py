"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertscope.workspace import job_dir


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Alternating large and small stars: each round links every node's larger
    neighbours, then its smaller ones, to the smallest it knows, until only
    stars are left. That takes a number of rounds logarithmic in the nodes,
    and each round is written, so lost executors never repeat earlier rounds.
    """
    spark = edges.sparkSession
    root = job_dir(spark, name)
    known, step = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), 0
    before = None
    while True:
        both = known.union(known.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select("b", "m").union(least).toDF("a", "b")
        path = f"{root}/round-{step}"
        small.where("a != b").distinct().write.parquet(path)
        known, step = spark.read.parquet(path), step + 1
        now = known.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return known.select(F.col("a").alias("node"), F.col("b").alias("component")).union(known.select("b", "b").distinct())
        before = now
