import pytest
from pyspark.sql import functions as F

from alertscope.functions import periods
from tests.helpers import aware, utc


def test_period_parsing():
    assert periods.period_seconds("1h") == 3600
    assert periods.period_seconds(" 30M ") == 1800
    assert periods.period_seconds("2d") == 172800
    assert periods.period_seconds("abc") == 3 * 3600
    assert periods.period_seconds("h") == 3 * 3600
    with pytest.raises(ValueError):
        periods.period_seconds("0h")
    with pytest.raises(ValueError):
        periods.period_seconds("-2h")


def test_configured_label():
    assert periods.configured_label("1h") == "1 hour"
    assert periods.configured_label("30m") == "30 minutes"
    assert periods.configured_label("1d") == "1 day"
    assert periods.configured_label("2D") == "2 days"
    assert periods.configured_label("weekly") == "1 hour"


def _labels(spark, start, end):
    df = spark.createDataFrame([(aware(start), aware(end))], "s timestamp, e timestamp")
    row = df.select(
        periods.actual_label(F.col("s"), F.col("e")).alias("a"), periods.zone_lines(F.col("s"), F.col("e")).alias("z")
    ).first()
    return row["a"], row["z"]


def test_actual_labels(spark):
    assert _labels(spark, "2026-03-11 10:00", "2026-03-11 15:00")[0] == "5 hours"
    assert _labels(spark, "2026-03-11 10:00", "2026-03-11 14:58")[0] == "4h 58m"
    assert _labels(spark, "2026-03-11 10:00", "2026-03-11 10:00")[0] == "under 1 minute"
    assert _labels(spark, "2026-03-11 10:00", "2026-03-11 10:01")[0] == "1 minute"
    assert _labels(spark, "2026-03-11 10:00", "2026-03-11 11:00")[0] == "1 hour"
    assert _labels(spark, "2026-03-11 10:00", "2026-03-12 11:00")[0] == "25 hours"


def test_zone_lines(spark):
    _, lines = _labels(spark, "2026-03-11 14:00", "2026-03-11 19:00")
    assert lines == ["EST: 10:00 am to 3:00 pm", "CST: 9:00 am to 2:00 pm", "UTC: 2:00 pm to 7:00 pm"]
    _, lines = _labels(spark, "2026-03-10 22:00", "2026-03-11 14:00")
    assert lines[0] == "EST: Mar 10 6:00 pm to Mar 11 10:00 am"
    _, lines = _labels(spark, "2026-01-05 00:00", "2026-01-05 12:00")
    assert lines[2] == "UTC: 12:00 am to 12:00 pm"


def test_zone_lines_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        _, lines = _labels(spark, "2026-03-11 14:00", "2026-03-11 19:00")
        assert lines[0] == "EST: 10:00 am to 3:00 pm"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_calendar_periods_not_dividing_a_day(spark):
    df = spark.createDataFrame([(aware("2024-01-02 01:00"),), (aware("2024-01-02 23:00"),)], "ts timestamp")
    rows = df.select(
        periods.calendar_start(F.col("ts"), 5 * 3600).alias("s")
    ).withColumn("e", periods.calendar_end(F.col("s"), 5 * 3600)).collect()
    assert (rows[0]["s"], rows[0]["e"]) == (utc("2024-01-02 00:00"), utc("2024-01-02 05:00"))
    assert (rows[1]["s"], rows[1]["e"]) == (utc("2024-01-02 20:00"), utc("2024-01-03 01:00"))
