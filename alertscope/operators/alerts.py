"""The alerts table: parsed inbox mails merged with stored alerts, and the
row filters that reports and audits start from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertscope import config
from alertscope.functions import periods
from alertscope.operators.parse import parse_alerts
from alertscope.operators.ranking import global_rank
from alertscope.sources.alert_files import decode_inbox, inbox_rows, scan_alert_files
from alertscope.sources.stored import ALERT_COLUMNS
from alertscope.workspace import spread


def known_operation_names(known_operations: DataFrame) -> list[str]:
    """Names for the last-resort name rule, in rank order.

    This configuration table comes to the driver, which builds one pattern of
    all names.
    """
    rows = known_operations.orderBy("rank", "name").select("name").collect()
    return [r["name"] for r in rows if r["name"]]


def parse_inbox(listing: DataFrame, known_names: Sequence[str]) -> DataFrame:
    """Readable inbox mails parsed into alert rows keyed by (path, ingested_at)."""
    return parse_readable(scan_alert_files(listing), known_names)


def parse_deliveries(listing: DataFrame, known_names: Sequence[str]) -> DataFrame:
    """The rows of :func:`parse_inbox`, repeated deliveries included, which a merge by file name drops anyway.

    So mails are parsed where they are read, and no text is moved.
    """
    return parse_readable(decode_inbox(spread(inbox_rows(listing))), known_names)


def parse_readable(scanned: DataFrame, known_names: Sequence[str]) -> DataFrame:
    """Decoded mails parsed into alert rows, those without a text left out."""
    return parse_alerts(scanned.filter(F.col("text").isNotNull()), known_names).withColumnRenamed("text", "raw_text")


def upsert_alerts(old: DataFrame, new: DataFrame, within: Sequence[Column] = ()) -> DataFrame:
    """One current row per file name, and per value of ``within`` if given: the latest alert_timestamp wins.

    On a tie a new row beats an old one, and among new rows the later
    ``ingested_at`` wins. ``raw_text`` is the mail text with LF line ends;
    ``raw_source`` is the text as stored (stored rows keep their line ends). ``row_number() == 1`` lets Spark apply a per-key
    limit before the shuffle (WindowGroupLimit).
    """
    cols = [*ALERT_COLUMNS, "raw_text", "raw_source"]

    def with_source(df: DataFrame) -> DataFrame:
        return df if "raw_source" in df.columns else df.withColumn("raw_source", F.col("raw_text"))

    old_rows = with_source(old).select(*cols, F.lit(0).alias("_new"), F.lit(None).cast("timestamp").alias("_ingested"))
    new_rows = with_source(new).select(*cols, F.lit(1).alias("_new"), F.col("ingested_at").alias("_ingested"))
    w = Window.partitionBy("file_name", *within).orderBy(
        F.col("alert_timestamp").desc(), F.col("_new").desc(), F.col("_ingested").desc_nulls_last()
    )
    return (
        old_rows.unionByName(new_rows)
        .withColumn("_rank", F.row_number().over(w))
        .filter("_rank = 1")
        .select(*cols)
    )


def is_active(status: Column) -> Column:
    return ~F.coalesce(status == "RECOVERED", F.lit(False))


def active_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts that count for reports: all but RECOVERED, pages never empty."""
    pages = F.col("affected_pages")
    return alerts.filter(is_active(F.col("status"))).withColumn(
        "affected_pages",
        F.when(pages.isNull() | (F.size(pages) == 0), F.array(F.lit(config.UNKNOWN_PAGE))).otherwise(pages),
    )


def vague_flags(df: DataFrame) -> DataFrame:
    return df.withColumn("vague_operation", F.coalesce(F.col("operation").isin(*config.VAGUE_OPERATIONS), F.lit(False))).withColumn(
        "vague_service", F.coalesce(F.col("service").startswith(config.VAGUE_SERVICE_PREFIX), F.lit(False))
    )


def vague_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts whose operation or service name is too vague to act on."""
    return vague_flags(alerts).filter(F.col("vague_operation") | F.col("vague_service"))


def in_range(ts: Column, start, end) -> Column:
    return (ts >= start) & (ts <= end)


def alerts_in_period(alerts: DataFrame, start: Column, end: Column) -> DataFrame:
    """Alerts with start <= alert_timestamp <= end, ranked by operation, time and file name."""
    cond = in_range(F.col("alert_timestamp"), start, end)
    if "alert_date" in alerts.columns:
        cond = cond & (F.col("alert_date") >= periods.utc_date(start)) & (F.col("alert_date") <= periods.utc_date(end))
    hour = F.floor(F.unix_seconds("alert_timestamp") / 3600)
    return global_rank(
        alerts.filter(cond),
        buckets=[F.col("operation"), hour],
        order=[F.col("alert_timestamp"), F.col("file_name")],
    )


def with_calendar_period(df: DataFrame, period: str) -> DataFrame:
    """Add the calendar period (from UTC midnight in steps of ``period``) of each alert."""
    seconds = periods.period_seconds(period)
    start = periods.calendar_start(F.col("alert_timestamp"), seconds)
    return df.withColumn("period_start", start).withColumn("period_end", periods.calendar_end(F.col("period_start"), seconds))
