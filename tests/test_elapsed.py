"""Elapsed periods from a scheduler clock, checked against a sequential scan."""

import random
from datetime import datetime, timezone

from pyspark.sql import functions as F

from alertscope.operators.elapsed import assign_to_periods, elapsed_periods


def scan(ticks, p):
    """The scheduler loop, one tick at a time."""
    cursor = ticks[0] - p
    out = []
    for t in ticks:
        if t - cursor >= p:
            out.append((cursor, t))
            cursor = t
    return out


def made_up_ticks(seed, n, outages):
    """A clock ticking about every 60 s with jitter, and gaps (invented for the test)."""
    rnd = random.Random(seed)
    t, ticks = 1_700_000_000, []
    for i in range(n):
        t += 60 + rnd.randint(-5, 9)
        if i in outages:
            t += outages[i]
        ticks.append(t)
    return ticks


def periods_of(spark, ticks, p, cursor=None):
    df = spark.createDataFrame([(datetime.fromtimestamp(t, timezone.utc),) for t in ticks], "tick_at timestamp")
    rows = elapsed_periods(df, p, cursor=cursor).select(
        F.unix_seconds("period_start").alias("s"), F.unix_seconds("period_end").alias("e")
    ).collect()
    return sorted((r["s"], r["e"]) for r in rows)


def test_matches_sequential_scan(spark):
    ticks = made_up_ticks(7, 3000, {500: 2 * 3600, 1500: 9 * 3600, 2500: 88200})
    assert periods_of(spark, ticks, 3600) == scan(ticks, 3600)


def test_short_period_and_two_second_clock(spark):
    # period 2 s, ticks 0.5, 2.5 and 3.0 s after the cursor (whole seconds here: 1, 3, 4 after start)
    base = 1_700_000_000
    ticks = [base + 2, base + 3, base + 4, base + 5, base + 9]
    assert periods_of(spark, ticks, 2) == scan(ticks, 2)


def test_resume_from_cursor(spark):
    ticks = made_up_ticks(3, 1200, {700: 5 * 3600})
    full = scan(ticks, 3600)
    cut = full[5][1]
    later = [t for t in ticks if t > cut]
    assert periods_of(spark, later, 3600, cursor=cut) == [p for p in full if p[0] >= cut]


def test_range_join_boundaries(spark):
    periods = spark.createDataFrame(
        [(datetime(2025, 11, 1, 10, tzinfo=timezone.utc), datetime(2025, 11, 1, 11, tzinfo=timezone.utc)),
         (datetime(2025, 11, 1, 11, tzinfo=timezone.utc), datetime(2025, 11, 2, 12, tzinfo=timezone.utc))],
        "period_start timestamp, period_end timestamp",
    )
    alerts = spark.createDataFrame(
        [("edge", datetime(2025, 11, 1, 11, tzinfo=timezone.utc)), ("late", datetime(2025, 11, 2, 3, tzinfo=timezone.utc))],
        "file_name string, alert_timestamp timestamp",
    )
    closed = assign_to_periods(alerts, periods, closed_end=True)
    assert sorted((r["file_name"], r["period_start"].hour) for r in closed.collect()) == [("edge", 10), ("edge", 11), ("late", 11)]
    half_open = assign_to_periods(alerts, periods, closed_end=False)
    assert sorted(r["file_name"] for r in half_open.collect()) == ["edge", "late"]
