"""Approximate summaries for very large alert volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertscope.plans.catalog import AlertInputs


def approx_distinct_pages_per_operation(spark: SparkSession, base_dir: str, rsd: float = 0.02) -> DataFrame:
    """Per day and operation, a HyperLogLog++ estimate of the distinct pages its active alerts touched."""
    active = AlertInputs(spark, base_dir).active("1d")
    return active.select("period_start", "operation", F.explode("affected_pages").alias("page")).groupBy(
        "period_start", "operation"
    ).agg(F.approx_count_distinct("page", rsd).cast("bigint").alias("pages_estimate"))


def approx_hot_operations(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Operations holding more than ``share`` of all alerts, without grouping every key.

    A frequent-items pass (support share/2) returns a superset of the heavy
    operations; at most 2/share candidates, a proven bound. Only those are
    then counted, through a broadcast semi join, and kept above the share.
    """
    alerts = AlertInputs(spark, base_dir).alerts().select("operation")
    n = alerts.count()
    support = share / 2
    row = alerts.stat.freqItems(["operation"], support=support).first()
    candidates = [c for c in (row[0] if row else []) if c is not None]
    if not candidates:
        return spark.createDataFrame([], "operation string, count_estimate bigint")
    cand = spark.createDataFrame([(c,) for c in candidates], "operation string")
    counted = alerts.join(F.broadcast(cand), "operation", "left_semi").groupBy("operation").agg(
        F.count(F.lit(1)).alias("count_estimate")
    )
    return counted.filter(F.col("count_estimate") > share * n)
