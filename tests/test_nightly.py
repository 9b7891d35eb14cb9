"""The nightly job: each run goes on from the tables that the last one left."""

import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from alertscope.plans.nightly import alerts_with_text, daily_alert_runs, merge_counts


def test_mail_later_the_same_day_is_not_lost(spark, data_dir):
    """A call during a day leaves its mail to the next call, which then finds all of it."""
    source = f"{data_dir}/sf0.001"
    folder = tempfile.mkdtemp(prefix="noon-", dir=spark.conf.get("spark.checkpoint.dir"))
    mails = spark.read.parquet(f"{source}/alert_files.parquet")
    first = mails.select(F.to_date("ingested_at").alias("d")).orderBy("d").first()["d"]
    noon = datetime(first.year, first.month, first.day, 12)
    that_day = mails.where(F.to_date("ingested_at") == F.lit(first))
    that_day.where(F.col("ingested_at") < F.lit(noon)).write.parquet(f"{folder}/noon/alert_files.parquet")
    that_day.write.parquet(f"{folder}/night/alert_files.parquet")
    for name in ("stored_alerts", "known_operations", "period_history"):
        for part in ("noon", "night"):
            spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{part}/{name}.parquet")
    early = daily_alert_runs(spark, f"{folder}/noon", f"{folder}/kept", now=noon.replace(tzinfo=timezone.utc))
    assert early.count() == 0
    late = daily_alert_runs(spark, f"{folder}/night", f"{folder}/kept").first()
    inbox = that_day.where(F.col("path").rlike(r"^/landing/alerts/[^/]*\.txt$")).dropDuplicates(["path", "ingested_at"])
    assert late["accepted"] + late["quarantined"] == inbox.count() > 0


def test_merge_counts(spark):
    def rows(*named):
        return spark.createDataFrame([(n, datetime(2025, 11, d)) for n, d in named], "file_name string, alert_timestamp timestamp")

    before = rows(("old", 1), ("edge", 3), ("again", 1), ("later", 12))
    arrived = rows(("again", 9), ("again", 10), ("later", 10), ("new", 10))
    counts = merge_counts(before, arrived, F.lit(datetime(2025, 11, 3))).first()
    # "later" keeps the row it had, which is newer; "edge" is exactly at the cutoff and stays
    assert counts.asDict() == {"inserted": 1, "replaced": 1, "expired": 1, "stored": 4}
