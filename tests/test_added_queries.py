"""Queries beyond the report flow, checked against plain Python over the same rows."""

import os
from collections import Counter

from pyspark.sql import functions as F

from alertscope.plans import ingest


def test_quarantine_report_counts_invalid_utf8(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    listing = spark.read.parquet(f"{base}/alert_files.parquet").filter(F.col("path").rlike(r"^/landing/alerts/[^/]*\.txt$"))
    seen, want_files, want_bytes = set(), Counter(), Counter()
    for r in listing.collect():
        key = (r["path"], r["ingested_at"])
        if key in seen:
            continue
        seen.add(key)
        try:
            bytes(r["content"]).decode("utf-8")
        except UnicodeDecodeError:
            day = r["ingested_at"].date()
            want_files[day] += 1
            want_bytes[day] += len(r["content"])
    got = {r["ingest_date"]: (r["files"], r["bytes"], r["reason"]) for r in ingest.quarantine_report(spark, base).collect()}
    assert got == {d: (want_files[d], want_bytes[d], "invalid utf-8") for d in want_files}


def test_ingest_rerun_writes_the_same_table(spark, data_dir):
    import tempfile

    from alertscope.plans.catalog import AlertInputs
    from alertscope.sources.stored import ALERT_COLUMNS

    inputs = AlertInputs(spark, os.path.join(data_dir, "sf0.001"))
    root = tempfile.mkdtemp(prefix="alerts-", dir=spark.conf.get("spark.checkpoint.dir"))
    first = ingest.run_ingest(inputs, f"{root}/alerts", f"{root}/quarantine")
    first_rows = sorted(map(str, first.select(*ALERT_COLUMNS).collect()))
    second = ingest.run_ingest(inputs, f"{root}/alerts", f"{root}/quarantine")
    assert sorted(map(str, second.select(*ALERT_COLUMNS).collect())) == first_rows
    assert len(os.listdir(f"{root}/alerts")) == 2
    assert len(first_rows) == first.select("file_name").distinct().count()


def test_severity_breakdown_rank_matches_sort(spark, data_dir):
    from alertscope.plans import audits

    base = os.path.join(data_dir, "odd")
    rows = audits.severity_breakdown(spark, base).collect()

    def key(r):
        return (-r["count"], r["operation"] is not None, r["operation"] or "", r["service"] is not None,
                r["service"] or "", r["severity"] is not None, r["severity"] or "")

    ordered = sorted(rows, key=key)
    assert [r["rank"] for r in ordered] == list(range(1, len(rows) + 1))
