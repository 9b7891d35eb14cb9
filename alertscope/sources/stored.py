"""Stored state: the alerts table of an earlier parser version, saved report
periods and the delivery ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertscope import config
from alertscope.functions import extract
from alertscope.functions.text import normalise_line_ends

ALERT_COLUMNS = (
    "file_name",
    "alert_timestamp",
    "operation",
    "service",
    "alert_type",
    "severity",
    "condition",
    "occurrence_count",
    "time_window",
    "affected_pages",
    "status",
    "related_logs_url",
    "subject",
)

#: The stored table as its newest writer lays it out; files of earlier versions lack some of these columns.
STORED_SCHEMA = (
    "alert_id bigint, operation string, service string, alert_type string, severity string, condition string, "
    "occurrence_count bigint, time_window string, affected_pages string, status string, related_logs_url string, "
    "alert_timestamp timestamp, file_name string, raw_content string"
)


def load_stored_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The stored table at ``path``, whose files may come from several versions.

    Left to itself Spark takes the columns of one file for all of them, so
    what only newer files hold could vanish. With the columns stated, a file
    that lacks one gives null there.
    """
    return spark.read.schema(STORED_SCHEMA).parquet(path)


def split_pages(stored: Column, empty: Column | None = None) -> Column:
    """Comma-joined page text to a sorted distinct array; empty or null gives ``empty``."""
    pieces = F.filter(F.transform(F.split(stored, ",", -1), lambda p: F.btrim(p, F.lit(" "))), lambda p: p != "")
    found = F.array_sort(F.array_distinct(pieces))
    if empty is None:
        empty = F.array(F.lit(config.UNKNOWN_PAGE))
    return F.when(stored.isNull() | (F.size(found) == 0), empty).otherwise(found)


def read_evolved_alerts(stored_alerts: DataFrame) -> DataFrame:
    """Stored alerts with today's columns and types.

    Rows written before the logs-URL column existed read it as null; it
    becomes ''. Pages are stored comma-joined and become an array. The
    subject is not stored; it is recomputed from the raw text. ``raw_text``
    (line ends normalised) is kept for snippets and re-extraction.
    """
    if "related_logs_url" not in stored_alerts.columns:
        stored_alerts = stored_alerts.withColumn("related_logs_url", F.lit(None).cast("string"))
    raw = normalise_line_ends(F.col("raw_content"))
    return stored_alerts.select(
        "file_name",
        F.col("alert_timestamp"),
        "operation",
        "service",
        "alert_type",
        "severity",
        "condition",
        F.col("occurrence_count").cast("bigint"),
        "time_window",
        split_pages(F.col("affected_pages")).alias("affected_pages"),
        "status",
        F.coalesce(F.col("related_logs_url"), F.lit("")).alias("related_logs_url"),
        F.when(raw.isNull(), F.lit("")).otherwise(extract.subject(raw)).alias("subject"),
        raw.alias("raw_text"),
        F.col("raw_content").alias("raw_source"),
    )
