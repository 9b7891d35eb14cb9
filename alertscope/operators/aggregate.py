"""Per-period group aggregates and the summaries derived from them.

Groups keep distinct-value sets (pages, conditions, windows), never member
rows, so a hot operation costs one aggregation buffer per partition: the
partial (map-side) aggregation collapses it before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertscope import config
from alertscope.functions.text import strip_ws

PERIOD = ("period_start", "period_end")
KEY = ("operation", "service")


def _sorted_set(col: Column) -> Column:
    return F.array_sort(F.collect_set(col))


def _earliest(value: Column) -> Column:
    return F.min_by(value, F.struct(F.col("alert_timestamp"), F.col("file_name")))


def period_aggregate(active: DataFrame, by_page: bool = False) -> DataFrame:
    """Summarise active alerts per period, operation, service (and page).

    total_count counts alerts, total_occurrences sums counts (null as 0);
    pages, conditions and windows are sorted distinct values; alert_type and
    severity are those of the earliest alert (time, then file name). With
    ``by_page`` an alert counts fully under each of its pages.
    """
    keys = [*PERIOD, *KEY]
    aggs = [
        F.count(F.lit(1)).alias("total_count"),
        F.coalesce(F.sum(F.coalesce(F.col("occurrence_count"), F.lit(0))), F.lit(0)).cast("bigint").alias("total_occurrences"),
    ]
    if by_page:
        active = active.withColumn("page", F.explode("affected_pages"))
        keys.append("page")
    else:
        aggs.append(F.array_sort(F.array_distinct(F.flatten(F.collect_set("affected_pages")))).alias("affected_pages"))
    aggs += [
        _sorted_set("condition").alias("conditions"),
        _sorted_set("time_window").alias("time_windows"),
        _earliest(F.struct("alert_type", "severity")).alias("_first"),
        F.min(F.struct("alert_timestamp", "file_name")).alias("first_alert"),
    ]
    out = active.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[c for c in out.columns if c not in keys and c != "_first"], "_first.alert_type", "_first.severity")


def merge_page_groups(page_groups: DataFrame) -> DataFrame:
    """Roll page groups up to (period, operation, service).

    Counts are summed, so an alert with two pages counts twice. Type,
    severity and conditions come from the page group holding the earliest
    alert, ties broken by the smaller page.
    """
    first = F.min_by(
        F.struct("alert_type", "severity", "conditions"),
        F.struct(F.col("first_alert"), F.col("page")),
    )
    out = page_groups.groupBy(*PERIOD, *KEY).agg(
        F.sum("total_count").cast("bigint").alias("total_count"),
        F.sum("total_occurrences").cast("bigint").alias("total_occurrences"),
        F.array_sort(F.collect_set("page")).alias("affected_pages"),
        first.alias("_first"),
        F.min("first_alert").alias("first_alert"),
    )
    return out.select(
        *PERIOD, *KEY, "total_count", "total_occurrences", "affected_pages",
        "_first.alert_type", "_first.severity", "_first.conditions", "first_alert",
    )


def _first_non_blank(col: str) -> Column:
    v = strip_ws(F.col(col))
    order = F.when(F.coalesce(v, F.lit("")) != "", F.struct(F.col("alert_timestamp"), F.col("file_name")))
    return F.coalesce(F.min_by(v, order), F.lit(""))


def group_representatives(active: DataFrame, by_page: bool = False) -> DataFrame:
    """First non-blank subject and, independently, first non-blank logs link per group."""
    keys = [*PERIOD, *KEY]
    if by_page:
        active = active.withColumn("page", F.explode("affected_pages"))
        keys.append("page")
    return active.groupBy(*keys).agg(
        _first_non_blank("subject").alias("subject"),
        _first_non_blank("related_logs_url").alias("related_logs_url"),
    )


def report_totals(groups: DataFrame) -> DataFrame:
    """Per-group counts plus one 'total' row per period, as the report's last line."""
    rows = groups.select(*PERIOD, F.lit("group").alias("level"), *KEY, "total_count")
    totals = groups.groupBy(*PERIOD).agg(F.sum("total_count").cast("bigint").alias("total_count")).select(
        *PERIOD, F.lit("total").alias("level"), F.lit(None).cast("string").alias("operation"),
        F.lit(None).cast("string").alias("service"), "total_count",
    )
    return rows.unionByName(totals)


def ranked_groups(groups: DataFrame) -> DataFrame:
    """simple_rank: count descending then key; full_rank: key only; both per period."""
    period = Window.partitionBy(*PERIOD)
    return groups.withColumn(
        "simple_rank",
        F.row_number().over(period.orderBy(F.col("total_count").desc(), F.col("operation"), F.col("service"))).cast("bigint"),
    ).withColumn("full_rank", F.row_number().over(period.orderBy("operation", "service")).cast("bigint"))


def top_operations(groups: DataFrame, top: int = config.TOP_OPERATIONS) -> DataFrame:
    """Per period the ``top`` operations by active alerts, with the period's total over all."""
    per_op = groups.groupBy(*PERIOD, "operation").agg(F.sum("total_count").cast("bigint").alias("count"))
    period = Window.partitionBy(*PERIOD)
    return (
        per_op.withColumn("period_total", F.sum("count").over(period).cast("bigint"))
        .withColumn("rank", F.row_number().over(period.orderBy(F.col("count").desc(), F.col("operation"))).cast("bigint"))
        .filter(F.col("rank") <= top)
        .select(*PERIOD, "operation", "count", "rank", "period_total")
    )


def field_completeness(active: DataFrame) -> DataFrame:
    """Per group: thresholds found, windows known, counts valid, pages known."""
    return active.groupBy(*PERIOD, *KEY).agg(
        F.bool_or(F.coalesce(F.col("condition") != "Unknown Threshold", F.lit(False))).alias("any_threshold"),
        F.bool_and(F.coalesce(F.col("time_window") != "Unknown", F.lit(False))).alias("all_windows"),
        F.bool_and(F.coalesce(F.col("occurrence_count") >= 0, F.lit(False))).alias("counts_ok"),
        F.bool_and(~F.array_contains("affected_pages", config.UNKNOWN_PAGE)).alias("pages_known"),
    )
