"""The nightly job: tables kept from run to run, one run per day of arriving mail."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertscope import config, workspace
from alertscope.functions import periods
from alertscope.operators import aggregate as agg
from alertscope.operators import history as hist
from alertscope.operators.alerts import active_alerts, parse_deliveries, upsert_alerts, with_calendar_period
from alertscope.plans.catalog import AlertInputs
from alertscope.sources import alert_files as files
from alertscope.sources.kept_tables import KeptTables, days_with_keys
from alertscope.sources.stored import ALERT_COLUMNS

#: One row per finished run.
RUN_LOG = (
    "run_date date, accepted bigint, quarantined bigint, inserted bigint, replaced bigint, expired bigint, "
    "stored bigint, page_reports bigint"
)


def day_of(column: str):
    """The UTC day by which the alerts (``alert_timestamp``) and the history (``period_end``) are kept."""
    return periods.utc_date(F.col(column))


def midnight(day: date):
    """The first moment of a UTC day, whatever the session's time zone."""
    return F.timestamp_seconds(F.lit((day - date(1970, 1, 1)).days * 86400))


def merge_counts(before: DataFrame, arrived: DataFrame, cutoff) -> DataFrame:
    """What merging ``arrived`` and deleting rows older than ``cutoff`` does to the table ``before``."""
    held = before.select("file_name", F.col("alert_timestamp").alias("held_at"), F.lit(True).alias("held"))
    new = arrived.groupBy("file_name").agg(F.max("alert_timestamp").alias("new_at"))
    is_new, was_held = F.col("new_at").isNotNull(), F.col("held").isNotNull()
    old = F.coalesce(F.greatest("held_at", "new_at") < cutoff, F.lit(False))
    return held.join(new, "file_name", "full").agg(
        F.count_if(is_new & ~was_held).alias("inserted"),
        F.count_if(is_new & was_held & F.coalesce(F.col("new_at") >= F.col("held_at"), F.lit(True))).alias("replaced"),
        F.count_if(old).alias("expired"),
        F.count_if(~old).alias("stored"),
    )


def merged(alerts: DataFrame, arrived: DataFrame) -> DataFrame:
    """The alerts table after merging ``arrived``, without the mails' texts."""
    no_text = F.lit(None).cast("string").alias("raw_text")
    return upsert_alerts(alerts.select("*", no_text), arrived.drop("raw_text").select("*", no_text)).select(*ALERT_COLUMNS)


def alerts_with_text(tables: KeptTables) -> DataFrame:
    """The kept alerts with ``raw_text`` and ``raw_source``, looked up in the mails they came from."""
    return upsert_alerts(tables.read("stored_mails"), tables.read("mails"))


def run_day(tables: KeptTables, arrived: DataFrame, day: date, days_kept: int, work: str) -> dict[str, int]:
    """Add one day's parsed mails to the kept tables, leave out what is too old, and count the changes.

    Only the days that hold one of the mails' names are rewritten, and never the mails' texts.
    """
    first_kept = day + timedelta(days=1 - days_kept)
    alerts = tables.read("alerts")
    counts = merge_counts(alerts, arrived, midnight(first_kept)).first().asDict()
    changed = {day, *days_with_keys(alerts, day_of("alert_timestamp"), arrived, "file_name")}
    tables.replace("alerts", merged(tables.read("alerts", changed), arrived), day_of("alert_timestamp"), changed)

    today = with_calendar_period(active_alerts(tables.read("alerts", [day])), "1h")
    groups = workspace.materialize(agg.period_aggregate(today), f"{work}/groups-{day}")
    saved = hist.save_period_history(groups, tables.read("alert_periods")).withColumn("affected_pages", F.array_join("affected_pages", ","))
    ends = [day, day + timedelta(days=1)]  # the last period ends at midnight
    tables.replace("alert_periods", saved.where(day_of("period_end").isin(ends)), day_of("period_end"), ends)
    pages = hist.fold_correlations(tables.read("page_correlations"), hist.correlation_contributions(None, groups))
    tables.replace("page_correlations", pages)
    for name in ("alerts", "alert_periods", "mails", "stored_mails"):
        tables.drop_days_before(name, first_kept)
    return counts | {"page_reports": tables.read("page_correlations").agg(F.coalesce(F.sum("frequency"), F.lit(0))).first()[0]}


def daily_alert_runs(
    spark: SparkSession,
    base_dir: str,
    tables: str | None = None,
    days_kept: int = config.DEFAULT_RETENTION_DAYS,
    now: datetime | None = None,
) -> DataFrame:
    """One row per finished nightly run: what the day brought and what retention took.

    All new mails are parsed at once and written by day, with their texts. Each
    run takes the mails that arrived on one UTC day, merges them into the
    alerts table that the last run left, saves the day's hourly groups in the
    period history, adds them to the page correlations, and deletes alerts and
    saved periods older than ``days_kept`` days. Page correlations never lose
    anything. A day is run once it is over at ``now``, by default the time of
    the call, so mail that still arrives today waits for the next call.

    ``tables`` is the folder of the kept tables (:class:`KeptTables`); by
    default the job starts anew. A run counts once it is committed there, so a
    call after a crash, or with new mail, goes on after the last finished run.
    """
    inputs = AlertInputs(spark, base_dir)
    kept = KeptTables(spark, tables or workspace.job_dir(spark, "nightly"))
    if "alerts" not in kept:
        history = inputs.history()
        kept.replace("stored_mails", inputs.stored_alerts(), day_of("alert_timestamp"))
        kept.replace("alerts", kept.read("stored_mails").select(*ALERT_COLUMNS), day_of("alert_timestamp"))
        kept.replace("alert_periods", history, day_of("period_end"))
        kept.replace("page_correlations", hist.page_correlations(hist.correlation_contributions(history)))
        kept.notes["runs"] = []
        kept.commit()
    runs = kept.notes["runs"]
    work = workspace.job_dir(spark, "arrivals")
    today = (now or datetime.now(timezone.utc)).astimezone(timezone.utc).date()
    listing = inputs.table("alert_files").where(F.col("ingested_at") < midnight(today))
    if runs:
        listing = listing.where(F.col("ingested_at") >= midnight(date.fromisoformat(runs[-1]["run_date"]) + timedelta(days=1)))

    day = day_of("ingested_at")
    decided = workspace.materialize(files.quarantine_unreadable(listing).drop("lenient_text").withColumn("day", day), f"{work}/files")
    mails = kept.write("mails", parse_deliveries(listing, inputs.known_names), day)
    failed = F.col("disposition") == "failed"
    arrivals = decided.groupBy("day").agg(F.count_if(~failed).alias("accepted"), F.count_if(failed).alias("quarantined"))
    unreadable = kept.write("quarantine", decided.where(failed), F.col("day"))
    for run_date, accepted, quarantined in arrivals.orderBy("day").collect():  # one row per day
        kept.put("quarantine", unreadable, run_date)
        kept.put("mails", mails, run_date)
        changes = run_day(kept, kept.read("mails", [run_date]), run_date, days_kept, work)
        runs.append({"run_date": str(run_date), "accepted": accepted, "quarantined": quarantined, **changes})
        kept.commit()
    rows = [{**run, "run_date": date.fromisoformat(run["run_date"])} for run in runs]
    return spark.createDataFrame(rows, RUN_LOG)
