"""Elapsed-time report periods from the scheduler clock, and the range join
that assigns alerts to them.

The scheduler closes a period at the first tick at least one period length
after the previous close, starting one period before the first tick. Each
close depends on the previous one, so the closes form a chain through the
ticks: ``next(t)`` is the first tick at or after ``t + p``. The chain is
found with pointer doubling (log2 of its length rounds of joins) instead of
a sequential scan, so no task ever holds the whole clock.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertscope.workspace import job_dir, materialize

DAY = 86400


def _next_tick(ticks: DataFrame, seconds: int) -> DataFrame:
    """(t, nxt): for each tick, the first tick at or after t + seconds (null if none)."""
    ticks = ticks.withColumn("day", F.floor(F.col("t") / DAY))
    probes = ticks.select(F.col("t").alias("src"), (F.col("t") + seconds).alias("at")).withColumn("day", F.floor(F.col("at") / DAY))
    rows = ticks.select("day", F.col("t").alias("at"), F.lit(1).alias("kind"), F.lit(None).cast("long").alias("src"), F.col("t").alias("tick")).unionByName(
        probes.select("day", "at", F.lit(0).alias("kind"), "src", F.lit(None).cast("long").alias("tick"))
    )
    forward = Window.partitionBy("day").orderBy("at", "kind").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    same_day = rows.withColumn("found", F.first("tick", ignorenulls=True).over(forward)).filter("kind = 0")
    # Not found within its own day: the first tick of the next day that has ticks.
    firsts = ticks.groupBy("day").agg(F.min("t").alias("first_tick"))
    asked = same_day.filter(F.col("found").isNull()).select("day").distinct()
    days = firsts.select("day", "first_tick", F.lit(1).alias("kind")).unionByName(
        asked.select("day", F.lit(None).cast("long").alias("first_tick"), F.lit(2).alias("kind"))
    )
    later = Window.orderBy("day", "kind").rowsBetween(1, Window.unboundedFollowing)
    next_day = (
        days.withColumn("next_first", F.first("first_tick", ignorenulls=True).over(later))
        .filter("kind = 2")
        .select("day", "next_first")
    )
    return same_day.join(next_day, "day", "left").select(
        F.col("src").alias("t"), F.coalesce("found", "next_first").alias("nxt")
    )


def elapsed_periods(ticks: DataFrame, seconds: int, tick_col: str = "tick_at", cursor: int | None = None) -> DataFrame:
    """(period_start, period_end) of every period the scheduler closes.

    Without ``cursor`` the clock starts one period before the first tick.
    With ``cursor`` (epoch seconds of the last close) the chain continues
    from it, which is how a stream resumes from its saved cursor.
    """
    spark = ticks.sparkSession
    scratch = job_dir(spark, "elapsed-periods")  # each round is written here, cutting the lineage
    t = ticks.select(F.unix_seconds(F.col(tick_col)).alias("t")).distinct()
    if cursor is not None:
        t = t.filter(F.col("t") > cursor)
        nodes = t.unionByName(spark.range(1).select(F.lit(cursor).cast("long").alias("t")))
    else:
        nodes = t
    jump = materialize(_next_tick(nodes, seconds), f"{scratch}/next")
    nxt = jump
    if cursor is not None:
        root = spark.range(1).select(F.lit(cursor).cast("long").alias("node"))
    else:
        root = t.agg(F.min("t").alias("node"))
    chain = materialize(root.filter(F.col("node").isNotNull()), f"{scratch}/chain-0")
    # Each hop advances at least one period, so the chain has at most
    # span / p + 1 nodes and ceil(log2) rounds of doubling reach its end.
    lo, hi = nodes.agg(F.min("t"), F.max("t")).first()
    rounds = 0 if lo is None else max(1, math.ceil(math.log2((hi - lo) // seconds + 2)))
    for level in range(rounds):
        # chain holds the nodes at offsets [0, 2^level); jump is nxt applied 2^level times
        reached = chain.join(jump, chain.node == jump.t).select(F.col("nxt").alias("node")).filter(F.col("node").isNotNull())
        chain = materialize(chain.unionByName(reached), f"{scratch}/chain-{level + 1}")
        if level + 1 < rounds:
            a, b = jump.alias("a"), jump.alias("b")
            jump = materialize(
                a.join(b, F.col("a.nxt") == F.col("b.t"), "left").select(F.col("a.t").alias("t"), F.col("b.nxt").alias("nxt")),
                f"{scratch}/jump-{level + 1}",
            )
    closes = chain.join(nxt, chain.node == nxt.t).filter(F.col("nxt").isNotNull()).select(
        F.col("node").alias("s"), F.col("nxt").alias("e")
    )
    if cursor is None:
        first = root.filter(F.col("node").isNotNull()).select((F.col("node") - seconds).alias("s"), F.col("node").alias("e"))
        closes = closes.unionByName(first)
    return closes.select(F.timestamp_seconds("s").alias("period_start"), F.timestamp_seconds("e").alias("period_end"))


def assign_to_periods(alerts: DataFrame, periods: DataFrame, closed_end: bool = True, bucket_seconds: int = 3600) -> DataFrame:
    """Range join: alerts with period_start <= alert_timestamp <= period_end (or < end).

    Periods are expanded to the hour buckets they cover and equi-joined on
    the alert's bucket, then the exact range predicate is applied. A period
    spanning an outage expands to one row per covered hour.
    """
    b = bucket_seconds
    expanded = periods.withColumn(
        "_bucket",
        F.explode(F.sequence(F.floor(F.unix_seconds("period_start") / b), F.floor(F.unix_seconds("period_end") / b))),
    )
    keyed = alerts.withColumn("_bucket", F.floor(F.unix_seconds("alert_timestamp") / b))
    ts = F.col("alert_timestamp")
    upper = ts <= F.col("period_end") if closed_end else ts < F.col("period_end")
    return keyed.join(expanded, "_bucket").filter((ts >= F.col("period_start")) & upper).drop("_bucket")
