"""Ingest and extraction jobs: alert files to the alerts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertscope import workspace
from alertscope.functions import extract, periods
from alertscope.operators.alerts import upsert_alerts
from alertscope.plans.catalog import AlertInputs
from alertscope.sources import alert_files as files
from alertscope.sources.stored import ALERT_COLUMNS

KEY = ("path", "ingested_at")

# The two simplest extractors stated as SQL (DuckDB dialect), over the
# alert_files table: the inbox rows, decoded, with the rule applied.
_INBOX_TEXT_SQL = """
    SELECT DISTINCT path, ingested_at, try(decode(content)) AS text
    FROM alert_files
    WHERE regexp_matches(path, '^/landing/alerts/[^/]*\\.txt$')
"""
SEVERITY_SQL = f"""
WITH inbox AS ({_INBOX_TEXT_SQL})
SELECT path, ingested_at,
       coalesce(nullif(regexp_extract(text, '\\[(P[1-4]|Critical|High|Medium|Low|Warn)\\]', 1), ''), 'P3') AS severity
FROM inbox WHERE text IS NOT NULL
"""
ALERT_TYPE_SQL = f"""
WITH inbox AS ({_INBOX_TEXT_SQL})
SELECT path, ingested_at,
       CASE WHEN contains(lower(text), 'duration') THEN 'High Duration'
            WHEN contains(lower(text), 'error') THEN 'Error Rate'
            WHEN contains(lower(text), 'latency') THEN 'High Latency'
            ELSE 'Unknown Alert' END AS alert_type
FROM inbox WHERE text IS NOT NULL
"""


def _scanned(spark: SparkSession, base_dir: str) -> DataFrame:
    return files.scan_alert_files(AlertInputs(spark, base_dir).table("alert_files"))


def scan_alert_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inbox files with their decoded, newline-normalised mail text."""
    return _scanned(spark, base_dir)


def quarantine_unreadable(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted and quarantined inbox files; failures are also written to the quarantine folder."""
    result = files.quarantine_unreadable(AlertInputs(spark, base_dir).table("alert_files"))
    files.write_quarantine(result, workspace.job_dir(spark, "quarantine"))
    return result


def parse_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every readable inbox mail as a structured alert row."""
    parsed = AlertInputs(spark, base_dir).parsed_inbox()
    return parsed.select(*KEY, "file_name", "alert_timestamp", *ALERT_COLUMNS[2:])


def _field(column_fn, name: str):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        scanned = _scanned(spark, base_dir).filter(F.col("text").isNotNull())
        return scanned.select(*KEY, column_fn(F.col("text")).alias(name))

    run.__doc__ = f"Inbox mails with their extracted ``{name}``."
    return run


extract_service = _field(extract.service, "service")
extract_severity = _field(extract.severity, "severity")
classify_alert_type = _field(extract.alert_type, "alert_type")
detect_recovery = _field(extract.status, "status")
extract_threshold = _field(extract.threshold, "condition")
extract_time_window = _field(extract.time_window, "time_window")
extract_count = _field(extract.occurrence_count, "occurrence_count")
def extract_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inbox mails with their extracted ``affected_pages``."""
    scanned = _scanned(spark, base_dir).filter(F.col("text").isNotNull())
    return extract.with_pages(scanned, "text", "affected_pages").select(*KEY, "affected_pages")
extract_subject = _field(extract.subject, "subject")
extract_logs_url = _field(extract.logs_url, "related_logs_url")


def extract_operation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inbox mails with the operation named by the cascade of name rules."""
    inputs = AlertInputs(spark, base_dir)
    scanned = files.scan_alert_files(inputs.table("alert_files")).filter(F.col("text").isNotNull())
    return extract.with_operation(scanned, "text", inputs.known_names).select(*KEY, "operation")


def read_evolved_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored alerts of old and new layouts as one table with today's columns."""
    return AlertInputs(spark, base_dir).stored_alerts().select(*ALERT_COLUMNS)


def upsert_alerts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alerts table after merging parsed inbox mails into the stored alerts."""
    return AlertInputs(spark, base_dir).alerts().select(*ALERT_COLUMNS)


def run_ingest(inputs: AlertInputs, table_root: str, quarantine_location: str, parsed: DataFrame | None = None) -> DataFrame:
    """The batch ingest job: quarantine unreadable files, parse, upsert, write.

    The alerts table is kept as successive snapshots under ``table_root``.
    A run merges the newly parsed rows into the latest snapshot (the stored
    alerts on the first run) and writes the next snapshot, partitioned by
    ingest date, so it never overwrites what it reads. The upsert keeps the
    latest row per file name, so rerunning with the same input writes the
    same table.
    """
    spark = inputs.spark
    listing = inputs.table("alert_files")
    files.write_quarantine(files.quarantine_unreadable(listing), quarantine_location)
    parsed = inputs.parsed_inbox() if parsed is None else parsed
    previous = workspace.snapshots(spark, table_root)
    base = spark.read.parquet(previous[-1]).drop("alert_date") if previous else inputs.stored_alerts()
    merged = upsert_alerts(base, parsed)
    target = workspace.next_snapshot(spark, table_root)
    workspace.write_by_date(merged.withColumn("alert_date", periods.utc_date(F.col("alert_timestamp"))), "alert_date", target)
    return spark.read.parquet(target)


def ingest_alert_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch ingest of the alert folder into a freshly written alerts table."""
    run = workspace.job_dir(spark, "ingest")
    table = run_ingest(AlertInputs(spark, base_dir), f"{run}/alerts", f"{run}/quarantine")
    return table.select(*ALERT_COLUMNS)


def union_alert_folders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first thirty names of the inbox, archive and failed folders, tagged by origin."""
    return files.union_alert_folders(AlertInputs(spark, base_dir).table("alert_files"))


def quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined inbox files per ingest day and reason, with their byte total."""
    decided = files.quarantine_unreadable(AlertInputs(spark, base_dir).table("alert_files"))
    failed = decided.filter(F.col("disposition") == "failed")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86400).cast("int"))
    return failed.groupBy(day.alias("ingest_date"), "reason").agg(
        F.count(F.lit(1)).alias("files"), F.sum("bytes").cast("bigint").alias("bytes")
    )
