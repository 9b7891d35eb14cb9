"""Storms and incidents: when an operation alerts far above its habit, and how long its problems last."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertscope import config
from alertscope.operators.alerts import is_active

HOUR = 3600


def alert_storms(active: DataFrame, factor: float = 5) -> DataFrame:
    """Hours whose alert count of an operation is above ``factor`` times its median hour, and clearly above it.

    ``active`` holds alerts with their hourly period. The median runs over all
    hours from the first to the last with any alert; an operation's silent
    hours count as 0. They enter the median as one weighted row, so no row is
    made per silent hour.
    """
    hours = active.groupBy("period_start", "period_end", "operation").agg(F.count("*").alias("alert_count"))
    start = F.unix_seconds("period_start")
    span = active.agg(((F.max(start) - F.min(start)) / HOUR + 1).cast("bigint")).scalar()
    heard = hours.groupBy("operation").agg(F.count("*").alias("heard"))
    silent = heard.select("operation", F.lit(0).cast("bigint").alias("alert_count"), (span - F.col("heard")).alias("hours"))
    usual = (
        hours.select("operation", "alert_count", F.lit(1).cast("bigint").alias("hours"))
        .unionByName(silent)
        .groupBy("operation")
        .agg(F.percentile("alert_count", 0.5, F.col("hours")).alias("usual_count"))
    )
    above = (F.col("alert_count") > factor * F.col("usual_count")) & (
        F.col("alert_count") - F.col("usual_count") > config.TREND_THRESHOLD
    )
    return hours.join(usual, "operation").where(above).select(
        "period_start", "period_end", "operation", "alert_count", "usual_count"
    )


def incidents(alerts: DataFrame) -> DataFrame:
    """One row per incident of an operation on a service, from its first active alert to the next recovery.

    An alert's incident is told by how many recoveries of its key came before
    it. These are counted within each hour and added to the total of the hours
    before, so that a busy operation is spread over many tasks.
    """
    key, at = ["operation", "service"], F.struct("alert_timestamp", "file_name")
    recovered = ~is_active(F.col("status"))
    rows = alerts.select(
        *key, at.alias("at"), recovered.alias("recovered"), F.floor(F.unix_seconds("alert_timestamp") / HOUR).alias("hour")
    )
    ended = F.col("recovered").cast("bigint")
    in_hour = Window.partitionBy(*key, "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    hours_before = Window.partitionBy(*key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*key, "hour").agg(F.sum(ended).alias("ended"))
    earlier = totals.select(
        *(F.col(c).alias(f"_{c}") for c in (*key, "hour")), F.coalesce(F.sum("ended").over(hours_before), F.lit(0)).alias("earlier")
    )
    same_hour = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*key, "hour")]
    numbered = rows.withColumn("within", F.coalesce(F.sum(ended).over(in_hour), F.lit(0))).join(earlier, same_hour)
    found = numbered.groupBy(*key, (F.col("earlier") + F.col("within")).alias("number")).agg(
        F.min(F.when(~F.col("recovered"), F.col("at"))).alias("first"),
        F.max(F.when(F.col("recovered"), F.col("at.alert_timestamp"))).alias("recovered_at"),
        F.count_if(~F.col("recovered")).alias("alerts"),
    )
    return found.where("alerts > 0").select(
        *key,
        F.col("first.file_name").alias("first_file"),
        F.col("first.alert_timestamp").alias("opened_at"),
        "recovered_at",
        (F.unix_seconds("recovered_at") - F.unix_seconds("first.alert_timestamp")).alias("duration_seconds"),
        "alerts",
    )
