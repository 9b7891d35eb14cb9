"""Audit and inspection jobs over the alerts table and the folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertscope import config, workspace
from alertscope.functions.extract import with_operation
from alertscope.functions.text import normalise_line_ends, snippet
from alertscope.operators import history as hist
from alertscope.operators.alerts import active_alerts, is_active, vague_flags
from alertscope.operators.parse import parse_alerts
from alertscope.operators.ranking import global_rank
from alertscope.plans.catalog import AlertInputs
from alertscope.plans.reporting import utc
from alertscope.sources import alert_files as files

# The history listing stated as SQL (DuckDB dialect), to check the query against.
RECENT_PERIODS_SQL = """
SELECT period_start, period_end, operation, service, total_count, trend_direction, rank
FROM (
    SELECT *, row_number() OVER (
        ORDER BY period_start DESC, period_end DESC, operation, service) AS rank
    FROM period_history
) WHERE rank <= 100
"""

# Loose recovery keywords reviewed for false recovery matches.
RECOVERY_KEYWORDS = ("recovered", "resolved", "back to normal", "recovery complete", "issue resolved", "alert cleared")


def operation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingested alerts per operation, any status."""
    return AlertInputs(spark, base_dir).alerts().groupBy("operation").agg(F.count(F.lit(1)).alias("count"))


def status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingested alerts per status (null is its own group)."""
    return AlertInputs(spark, base_dir).alerts().groupBy("status").agg(F.count(F.lit(1)).alias("count"))


def severity_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts per operation, service and severity, largest first.

    The rank is numbered in parallel within groups of equal count (the
    coarse part of the order), then offset by the number of larger groups.
    """
    counts = AlertInputs(spark, base_dir).alerts().groupBy("operation", "service", "severity").agg(
        F.count(F.lit(1)).alias("count")
    )
    return global_rank(
        counts,
        buckets=[-F.col("count")],
        order=[F.col("operation").asc_nulls_first(), F.col("service").asc_nulls_first(), F.col("severity").asc_nulls_first()],
    ).select("operation", "service", "severity", "count", "rank")


def _correlations(inputs: AlertInputs) -> DataFrame:
    return hist.page_correlations(hist.correlation_contributions(inputs.history(), inputs.groups("1h")))


def pages_per_operation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct correlated pages per operation."""
    return _correlations(AlertInputs(spark, base_dir)).groupBy("operation").agg(
        F.count_distinct("page").alias("pages")
    )


def top_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlated pages of each operation and service ranked by frequency."""
    w = Window.partitionBy("operation", "service").orderBy(F.col("frequency").desc(), F.col("page"))
    return _correlations(AlertInputs(spark, base_dir)).withColumn("rank", F.row_number().over(w).cast("bigint")).select(
        "operation", "service", "page", "frequency", "rank"
    )


def table_counts(
    spark: SparkSession, base_dir: str, start: str = "2025-11-01 00:00:00", end: str = "2025-11-08 00:00:00"
) -> DataFrame:
    """Row counts of the alerts, history and correlation tables, and alerts in a window."""
    inputs = AlertInputs(spark, base_dir)
    alerts = inputs.alerts()
    ts = F.col("alert_timestamp")
    a = alerts.agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if((ts >= utc(start)) & (ts <= utc(end))).alias("alerts_in_window"),
    )
    h = inputs.history().agg(F.count(F.lit(1)).alias("alert_periods"))
    c = _correlations(inputs).agg(F.count(F.lit(1)).alias("page_correlations"))
    wide = a.crossJoin(h).crossJoin(c)  # three single-row aggregates
    return wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).cast("bigint").alias("rows"))
                      for n in ("alerts", "alert_periods", "page_correlations", "alerts_in_window")])
        ).alias("r")
    ).select("r.*")


def recent_periods(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """Saved history newest first; only the latest ``n`` rows (a top-k)."""
    order = [F.col("period_start").desc(), F.col("period_end").desc(), F.col("operation"), F.col("service")]
    top = AlertInputs(spark, base_dir).history().orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint")).select(
        "period_start", "period_end", "operation", "service", "total_count", "trend_direction", "rank"
    )


def unknown_alerts(spark: SparkSession, base_dir: str, limit: int = config.UNKNOWN_ALERT_LIMIT) -> DataFrame:
    """The newest alerts with operation 'Unknown', with a trimmed text snippet."""
    order = [F.col("alert_timestamp").desc(), F.col("file_name")]
    alerts = AlertInputs(spark, base_dir).alerts_with_text().filter(F.col("operation") == config.UNKNOWN_OPERATION)
    top = alerts.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint")).select(
        "rank", "file_name", "alert_timestamp", "service", snippet(F.col("raw_source"), config.SNIPPET_CHARS).alias("snippet")
    )


def alert_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ingested alerts numbered in ingest order."""
    alerts = AlertInputs(spark, base_dir).alerts()
    ranked = global_rank(
        alerts,
        buckets=[F.floor(F.unix_seconds("alert_timestamp") / 60)],
        order=[F.col("alert_timestamp"), F.col("file_name")],
        name="position",
    )
    return ranked.select("position", "file_name", "alert_timestamp", "operation", "status")


def recovery_keyword_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where loose recovery keywords occur in each alert's text, with 40 characters around."""
    alerts = AlertInputs(spark, base_dir).alerts_with_text().filter(F.col("raw_text").isNotNull())
    keywords = F.array(*[F.lit(k) for k in RECOVERY_KEYWORDS])
    hits = alerts.select("file_name", "raw_text", F.explode(keywords).alias("keyword")).withColumn(
        "position", F.instr(F.lower("raw_text"), F.col("keyword"))
    ).filter(F.col("position") > 0)
    start = F.greatest(F.col("position") - 40, F.lit(1))
    stop = F.col("position") + F.length("keyword") + 40  # exclusive
    return hits.select(
        "file_name", "keyword", F.col("position").cast("int"),
        F.expr("substring(raw_text, greatest(position - 40, 1), position + length(keyword) + 40 - greatest(position - 40, 1))").alias("context"),
    ).drop()


def _reparsed_unknown(inputs: AlertInputs) -> DataFrame:
    stored = workspace.spread(inputs.stored_rows().filter(F.col("operation") == config.UNKNOWN_OPERATION))
    text = stored.withColumn("_text", normalise_line_ends(F.col("raw_content")))
    out = with_operation(text, "_text", inputs.known_names, out_col="new_operation")
    out = out.withColumn(
        "new_operation",
        F.when(F.col("_text").isNull(), F.lit(config.PARSE_ERROR_ROW["operation"])).otherwise(F.col("new_operation")),
    )
    return out.withColumn("improved", F.col("new_operation") != config.UNKNOWN_OPERATION)


def reparse_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored Unknown operations re-extracted with the current rules; nothing is written back."""
    return _reparsed_unknown(AlertInputs(spark, base_dir)).select(
        "file_name", F.col("operation").alias("stored_operation"), "new_operation", "improved"
    )


def diagnose_unknown_alerts(spark: SparkSession, base_dir: str, limit: int = config.UNKNOWN_ALERT_LIMIT) -> DataFrame:
    """The newest stored Unknown alerts with snippets, re-extracted, and whether that helps."""
    order = [F.col("alert_timestamp").desc(), F.col("file_name")]
    top = _reparsed_unknown(AlertInputs(spark, base_dir)).orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint")).select(
        "rank", "file_name", "alert_timestamp", snippet(F.col("raw_content"), config.SNIPPET_CHARS).alias("snippet"),
        "new_operation", "improved",
    )


def _replayed(inputs: AlertInputs) -> DataFrame:
    folders = workspace.spread(files.union_alert_folders(inputs.table("alert_files")))
    return parse_alerts(folders, inputs.known_names)


def vague_name_figures(parsed: DataFrame) -> DataFrame:
    """One row over parsed mails: how many there are, how many got a vague name, and which vague names occur."""
    vague = F.col("vague_operation") | F.col("vague_service")
    return vague_flags(parsed).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(vague).alias("vague_files"),
        F.array_join(F.array_sort(F.collect_set(F.when(vague, F.col("operation")))), ", ").alias("vague_names"),
    )


def vague_name_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replayed files, how many got a vague name, and which vague names occur."""
    return vague_name_figures(_replayed(AlertInputs(spark, base_dir)))


def offline_folder_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grouped summary of the replayed folders' active alerts, ranked by count."""
    parsed = _replayed(AlertInputs(spark, base_dir)).filter(is_active(F.col("status")))
    parsed = parsed.withColumn(
        "affected_pages",
        F.when(F.size("affected_pages") == 0, F.array(F.lit(config.UNKNOWN_PAGE))).otherwise(F.col("affected_pages")),
    )
    groups = parsed.groupBy("operation", "service").agg(
        F.count(F.lit(1)).alias("total_count"),
        F.sum(F.coalesce("occurrence_count", F.lit(0))).cast("bigint").alias("total_occurrences"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("affected_pages")))).alias("affected_pages"),
    )
    w = Window.orderBy(F.col("total_count").desc(), F.col("operation"), F.col("service"))
    return groups.withColumn("rank", F.row_number().over(w).cast("bigint"))
