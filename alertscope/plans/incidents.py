"""Jobs that tell trouble from noise: storms, failing services and how long incidents last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertscope.operators import incidents
from alertscope.operators.trend import lagged_trend
from alertscope.plans.catalog import AlertInputs


def alert_storms(spark: SparkSession, base_dir: str, factor: float = 5) -> DataFrame:
    """Hours in which an operation alerted far above its usual hourly level."""
    return incidents.alert_storms(AlertInputs(spark, base_dir).active("1h"), factor)


def service_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which host is getting worse? Daily alert counts per service over all its operations, with their trend."""
    days = AlertInputs(spark, base_dir).active("1d").groupBy("period_start", "period_end", "service").agg(
        F.count("*").alias("total_count"), F.count_distinct("operation").alias("operations")
    )
    return lagged_trend(days, key=("service",)).select(
        "period_start", "period_end", "service", "total_count", "operations", "previous_count", "trend_delta", "trend_direction"
    )


def incident_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long do problems last? Incidents per operation and service, from first alert to recovery."""
    return incidents.incidents(AlertInputs(spark, base_dir).alerts())
