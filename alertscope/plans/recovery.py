"""Recovery of lost state from the mails that the landing folder still keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertscope import workspace
from alertscope.functions import periods
from alertscope.operators import aggregate as agg
from alertscope.operators import reports
from alertscope.operators.alerts import active_alerts, vague_flags
from alertscope.operators.parse import parse_alerts
from alertscope.plans.audits import vague_name_figures
from alertscope.plans.catalog import AlertInputs
from alertscope.sources import alert_files as files

REBUILT_COLUMNS = (
    "file_name", "origin", "alert_timestamp", "operation", "service", "severity", "status", "occurrence_count", "affected_pages", "vague",
)


def summary_report(alerts: DataFrame) -> DataFrame:
    """One simple Markdown report over all active ``alerts``, from the first one's hour to the end of the last one's.

    No active alert gives no report.
    """
    active = active_alerts(alerts)
    hour = periods.period_seconds("1h")
    start = periods.calendar_start(F.col("alert_timestamp"), hour)
    first, last = active.agg(F.min(F.unix_seconds(start)), F.max(F.unix_seconds(start))).first()
    active = active.withColumn("period_start", F.timestamp_seconds(F.lit(first))).withColumn(
        "period_end", F.timestamp_seconds(F.lit(None if last is None else last + hour))
    )
    key = ["period_start", "period_end", "operation", "service"]
    return reports.simple_report(reports.simple_cells(agg.period_aggregate(active).join(agg.group_representatives(active), key)))


def rebuild_alerts(listing: DataFrame, known_names: list[str], out: str) -> DataFrame:
    """Rebuild the alerts table under ``out`` from every kept mail, with no earlier table.

    Beside ``alerts`` (by date) it writes ``name_audit``, how many mails got a
    vague name, and ``report``, a summary of all active alerts. Mails with
    invalid bytes count too; those bytes are dropped.
    """
    mails = workspace.spread_if_small(files.latest_kept_mails(listing), listing)
    parsed = vague_flags(parse_alerts(mails, known_names)).withColumn("vague", F.col("vague_operation") | F.col("vague_service"))
    dated = parsed.drop("text").withColumn("alert_date", periods.utc_date(F.col("alert_timestamp")))
    dated.hint("rebalance", "alert_date").write.mode("overwrite").partitionBy("alert_date").parquet(f"{out}/alerts")
    alerts = listing.sparkSession.read.schema(dated.schema).parquet(f"{out}/alerts")
    vague_name_figures(alerts).write.mode("overwrite").parquet(f"{out}/name_audit")
    summary_report(alerts).write.mode("overwrite").parquet(f"{out}/report")
    return alerts


def rebuild_from_folders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alerts table rebuilt from the inbox, archive and failed folders after its loss."""
    inputs = AlertInputs(spark, base_dir)
    out = workspace.job_dir(spark, "rebuild")
    return rebuild_alerts(inputs.table("alert_files"), inputs.known_names, out).select(*REBUILT_COLUMNS)
