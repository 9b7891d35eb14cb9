"""Period, aggregate, trend and report jobs over the alerts table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertscope import config, workspace
from alertscope.functions import periods
from alertscope.operators import aggregate as agg
from alertscope.operators import history as hist
from alertscope.operators import reports
from alertscope.operators.alerts import active_alerts, alerts_in_period, vague_flags, with_calendar_period
from alertscope.operators.elapsed import assign_to_periods, elapsed_periods
from alertscope.operators.trend import lagged_trend, previous_from_history, with_trend
from alertscope.plans.catalog import AlertInputs

GROUP_KEY = ("period_start", "period_end", "operation", "service")


def utc(text: str):
    """A UTC timestamp literal from 'YYYY-MM-DD HH:MM:SS'."""
    dt = datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    return F.timestamp_seconds(F.lit(int(dt.timestamp())))


def calendar_periods(spark: SparkSession, base_dir: str, period: str = "1h") -> DataFrame:
    """Each ingested alert with its calendar report period."""
    alerts = AlertInputs(spark, base_dir).alerts()
    return with_calendar_period(alerts, period).select("file_name", "period_start", "period_end")


def alerts_in_period_query(
    spark: SparkSession, base_dir: str, start: str = "2025-11-01 00:00:00", end: str = "2025-11-02 00:00:00"
) -> DataFrame:
    """Ingested alerts in [start, end], ranked by operation, time and file name."""
    alerts = AlertInputs(spark, base_dir).alerts()
    return alerts_in_period(alerts, utc(start), utc(end)).select(
        "file_name", "alert_timestamp", "operation", "service", "status", "rank"
    )


def active_alerts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts that count for reports (not recovered), with a non-empty page list."""
    return active_alerts(AlertInputs(spark, base_dir).alerts()).select(
        "file_name", "alert_timestamp", "operation", "service", "status", "affected_pages"
    )


def vague_alerts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingested alerts with a vague operation or service name."""
    flagged = vague_flags(AlertInputs(spark, base_dir).alerts())
    return flagged.filter(F.col("vague_operation") | F.col("vague_service")).select(
        "file_name", "operation", "service", "vague_operation", "vague_service"
    )


def _elapsed(inputs: AlertInputs, period: str) -> DataFrame:
    seconds = periods.period_seconds(period)
    return workspace.derived_table(
        inputs.spark,
        f"elapsed_periods_{seconds}",
        inputs._signature("report_ticks"),
        lambda: elapsed_periods(inputs.table("report_ticks"), seconds),
    )


def assign_elapsed_periods(spark: SparkSession, base_dir: str, period: str = "1h") -> DataFrame:
    """Scheduler-clock periods with the ingested alerts that fall in them (both ends included)."""
    inputs = AlertInputs(spark, base_dir)
    assigned = assign_to_periods(inputs.alerts(), _elapsed(inputs, period), closed_end=True)
    return assigned.select("period_start", "period_end", "file_name")


AGG_COLUMNS = (
    "period_start", "period_end", "operation", "service", "total_count", "total_occurrences",
    "affected_pages", "conditions", "time_windows", "alert_type", "severity",
)


def period_aggregate(spark: SparkSession, base_dir: str, period: str = "1h") -> DataFrame:
    """Per calendar period, operation and service: the summary of active alerts."""
    return AlertInputs(spark, base_dir).groups(period).select(*AGG_COLUMNS)


def period_aggregate_by_page(spark: SparkSession, base_dir: str, period: str = "1h") -> DataFrame:
    """The period aggregate split by page; an alert counts under each of its pages."""
    return AlertInputs(spark, base_dir).groups(period, by_page=True).select(
        "period_start", "period_end", "operation", "service", "page", "total_count", "total_occurrences",
        "conditions", "time_windows", "alert_type", "severity",
    )


def previous_period_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each hourly group's count in the latest saved period of its key that ended by its start."""
    inputs = AlertInputs(spark, base_dir)
    probes = inputs.groups("1h").select(*GROUP_KEY)
    return previous_from_history(probes, inputs.history()).select(*GROUP_KEY, "previous_count", "previous_end")


def period_trend(spark: SparkSession, base_dir: str, period: str = "1d") -> DataFrame:
    """NEW / IMPROVING / STABLE / DEGRADING per group against the key's previous period."""
    groups = AlertInputs(spark, base_dir).groups(period)
    return lagged_trend(groups).select(
        *GROUP_KEY, "total_count", "previous_count", "trend_delta", "trend_direction"
    )


def daily_operation_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which operations alerted each day, and are they getting better or worse?"""
    groups = AlertInputs(spark, base_dir).groups("1d")
    return lagged_trend(groups).select(
        *GROUP_KEY, "total_count", "total_occurrences", "previous_count", "trend_delta", "trend_direction"
    )


def unposted_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly periods with active alerts that the delivery ledger does not hold."""
    inputs = AlertInputs(spark, base_dir)
    candidates = inputs.groups("1h").select("period_start", "period_end").distinct()
    ledger = inputs.table("posted_ledger").select("period_start", "period_end")
    return candidates.join(ledger, ["period_start", "period_end"], "left_anti")


def merge_page_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page groups rolled back up to operation and service."""
    pages = AlertInputs(spark, base_dir).groups("1h", by_page=True)
    return agg.merge_page_groups(pages).select(
        *GROUP_KEY, "total_count", "total_occurrences", "affected_pages", "alert_type", "severity", "conditions"
    )


def group_representatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """First non-blank subject and logs link per hourly group."""
    return agg.group_representatives(AlertInputs(spark, base_dir).active("1h"))


def page_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported periods per operation, service and page, with the last time seen."""
    inputs = AlertInputs(spark, base_dir)
    return hist.page_correlations(hist.correlation_contributions(inputs.history(), inputs.groups("1h")))


def report_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-group counts and the per-period total row."""
    return agg.report_totals(AlertInputs(spark, base_dir).groups("1h"))


def ranked_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report order of each period's groups: simple (by count) and full (by key)."""
    return agg.ranked_groups(AlertInputs(spark, base_dir).groups("1h")).select(
        *GROUP_KEY, "total_count", "simple_rank", "full_rank"
    )


def top_operations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty busiest operations of each period and the period total."""
    return agg.top_operations(AlertInputs(spark, base_dir).groups("1h"))


def field_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each hourly group's thresholds, windows, counts and pages were extracted."""
    return agg.field_completeness(AlertInputs(spark, base_dir).active("1h"))


def _report_periods(inputs: AlertInputs, period: str = "1h") -> DataFrame:
    return inputs.groups(period).select("period_start", "period_end").distinct()


def period_labels(spark: SparkSession, base_dir: str, period: str = "1h") -> DataFrame:
    """Actual and configured length labels of each report period."""
    p = _report_periods(AlertInputs(spark, base_dir), period)
    return p.select(
        "period_start", "period_end",
        periods.actual_label(F.col("period_start"), F.col("period_end")).alias("actual_label"),
        F.lit(periods.configured_label(period)).alias("configured_label"),
    )


def period_timezone_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eastern, Central and UTC header lines of each report period."""
    p = _report_periods(AlertInputs(spark, base_dir))
    lines = periods.zone_lines(F.col("period_start"), F.col("period_end"))
    return p.select("period_start", "period_end", F.posexplode(lines).alias("pos", "line")).select(
        "period_start", "period_end", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def _cells(inputs: AlertInputs, by_page: bool = False) -> DataFrame:
    key = [*GROUP_KEY, "page"] if by_page else list(GROUP_KEY)
    groups = inputs.groups("1h", by_page=by_page)
    reps = agg.group_representatives(inputs.active("1h"), by_page=by_page)
    return reports.simple_cells(groups.join(reps, key), page_col="page" if by_page else None)


def simple_report_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display cells of each group's line in the simple report table."""
    return _cells(AlertInputs(spark, base_dir)).select(
        *GROUP_KEY, "name_cell", "pages_cell", "subject_cell", "count_cell", "link_cell"
    )


def simple_report(spark: SparkSession, base_dir: str, include_related_logs: bool = True) -> DataFrame:
    """The simple Markdown report of each hourly period."""
    return reports.simple_report(_cells(AlertInputs(spark, base_dir)), include_related_logs)


def simple_report_by_page(spark: SparkSession, base_dir: str, include_related_logs: bool = True) -> DataFrame:
    """The simple report with one line per operation, service and page."""
    cells = _cells(AlertInputs(spark, base_dir), by_page=True)
    order = [F.col("total_count").desc(), F.col("operation"), F.col("service"), F.col("page")]
    return reports.simple_report(cells, include_related_logs, order_cols=order)


def groups_with_saved_trend(inputs: AlertInputs, period: str = "1h") -> DataFrame:
    """Period groups with their trend against saved history plus the other new groups."""
    groups = inputs.groups(period)
    old = hist.normalised_history(inputs.history()).join(groups.select(*hist.HISTORY_KEY), list(hist.HISTORY_KEY), "left_anti")
    lookup = old.select(*hist.HISTORY_KEY, "total_count").unionByName(groups.select(*hist.HISTORY_KEY, "total_count"))
    return with_trend(previous_from_history(groups, lookup), "previous_count")


def full_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full Markdown report of each hourly period, with trends."""
    return reports.full_report(groups_with_saved_trend(AlertInputs(spark, base_dir))).select(
        "period_start", "period_end", "markdown"
    )


def webhook_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each simple period report wrapped in the chat webhook's message card."""
    rep = simple_report(spark, base_dir)
    return rep.select("period_start", "period_end", reports.message_card(F.col("markdown")).alias("payload"))
