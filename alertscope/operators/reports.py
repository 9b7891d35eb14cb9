"""Markdown reports per period, assembled with column expressions.

Each group's line (simple table) or block (full report) is built in
parallel; a period's report is then one ``collect_list`` of its lines,
sorted by rank and joined. Report size grows with the number of distinct
groups in a period, not with alert volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertscope import config
from alertscope.functions import periods
from alertscope.functions.text import strip_ws

DASH = "—"
ELLIPSIS = "…"
PERIOD = ("period_start", "period_end")


def _escape_pipes(c: Column) -> Column:
    return F.replace(c, F.lit("|"), F.lit("\\|"))


def _cut(c: Column, n: int) -> Column:
    return F.when(F.length(c) > n, F.concat(F.substring(c, 1, n), F.lit(ELLIPSIS))).otherwise(c)


def report_header(start: Column, end: Column) -> Column:
    """'**Summary for last <length>**', the zone lines and a blank line, as an array."""
    title = F.concat(F.lit("**Summary for last "), periods.actual_label(start, end), F.lit("**"))
    return F.concat(F.array(title), periods.zone_lines(start, end), F.array(F.lit("")))


def simple_cells(groups: DataFrame, page_col: str | None = None) -> DataFrame:
    """Display cells of each group's table line.

    ``groups`` has the group key, total_count, affected_pages (or a single
    ``page_col``), subject and related_logs_url.
    """
    pages = F.array(F.col(page_col)) if page_col else F.col("affected_pages")
    shown = F.filter(pages, lambda p: p.isNotNull() & (p != "") & (p != config.UNKNOWN_PAGE))
    pages_cell = F.when(F.size(shown) > 0, F.array_join(shown, ", ")).otherwise(F.lit(DASH))
    subj = F.coalesce(F.col("subject"), F.lit(""))
    subject_cell = F.replace(_escape_pipes(F.when(subj != "", _cut(subj, config.SUBJECT_CELL_CHARS)).otherwise(F.lit(DASH))), F.lit("\n"), F.lit(" "))
    op = F.col("operation")
    svc = F.coalesce(F.col("service"), F.lit(""))
    vague = F.coalesce(strip_ws(op), F.lit("")).isin("", config.UNKNOWN_OPERATION)
    has_pages = (F.size(pages) > 0) & ~((F.size(pages) == 1) & (F.element_at(pages, 1) == config.UNKNOWN_PAGE))
    short_svc = _cut(F.when(svc == "", F.lit("unknown")).otherwise(svc), config.SERVICE_CELL_CHARS)
    name = (
        F.when(vague & has_pages, F.concat(F.lit("Unknown (path: "), F.element_at(pages, 1), F.lit(")")))
        .when(vague, F.concat(F.lit("Unknown ("), short_svc, F.lit(")")))
        .otherwise(op)
    )
    url = F.coalesce(F.col("related_logs_url"), F.lit(""))
    return groups.withColumn("name_cell", _escape_pipes(name)).withColumn(
        "pages_cell", _escape_pipes(pages_cell)
    ).withColumn("subject_cell", subject_cell).withColumn("count_cell", F.col("total_count").cast("string")).withColumn(
        "link_cell", F.when(url != "", F.concat(F.lit("[Link]("), url, F.lit(")"))).otherwise(F.lit(DASH))
    )


def _assemble(lines: DataFrame, rank_col: str, line_col: str, extra_aggs: list[Column]) -> DataFrame:
    """Per period: the ranked lines as one ordered array, plus aggregates."""
    return lines.groupBy(*PERIOD).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col(rank_col).alias("r"), F.col(line_col).alias("l")))),
            lambda x: x["l"],
        ).alias("_lines"),
        *extra_aggs,
    )


def simple_report(cells: DataFrame, include_related_logs: bool = True, order_cols: list[Column] | None = None) -> DataFrame:
    """One Markdown table report per period from the groups' display cells."""
    order = order_cols or [F.col("total_count").desc(), F.col("operation"), F.col("service")]
    ranked = cells.withColumn("_rank", F.row_number().over(Window.partitionBy(*PERIOD).orderBy(*order)))
    parts = ["name_cell", "pages_cell", "subject_cell", "count_cell"]
    if include_related_logs:
        parts.append("link_cell")
    line = F.concat(F.lit("| "), F.concat_ws(" | ", *[F.col(p) for p in parts]), F.lit(" |"))
    per_period = _assemble(
        ranked.withColumn("_line", line),
        "_rank",
        "_line",
        [F.count(F.lit(1)).alias("groups"), F.sum("total_count").cast("bigint").alias("total")],
    )
    if include_related_logs:
        head = "| Alert name | Page(s) | Subject | Number of alerts | Related logs |"
        sep = "| --- | --- | --- | --- | --- |"
        total = F.concat(F.lit(f"| **Total** | {DASH} | {DASH} | **"), F.col("total").cast("string"), F.lit(f"** | {DASH} |"))
    else:
        head = "| Alert name | Page(s) | Subject | Number of alerts |"
        sep = "| --- | --- | --- | --- |"
        total = F.concat(F.lit(f"| **Total** | {DASH} | {DASH} | **"), F.col("total").cast("string"), F.lit("** |"))
    start, end = F.col("period_start"), F.col("period_end")
    all_lines = F.concat(report_header(start, end), F.array(F.lit(head), F.lit(sep)), F.col("_lines"), F.array(total))
    return per_period.select(*PERIOD, F.col("groups").cast("bigint"), "total", F.array_join(all_lines, "\n").alias("markdown"))


def full_blocks(groups: DataFrame) -> DataFrame:
    """Each group's report block (a list of lines) with its trend.

    ``groups`` carries the period aggregate columns plus trend_delta and
    trend_direction.
    """
    icons = F.create_map(*[x for k, v in config.TREND_ICONS.items() for x in (F.lit(k), F.lit(v))])
    direction = F.col("trend_direction")
    delta = F.col("trend_delta")
    signed = F.when(delta >= 0, F.concat(F.lit("+"), delta.cast("string"))).otherwise(delta.cast("string"))
    trend_text = F.when(direction == "NEW", F.lit("First detected")).otherwise(signed)
    conditions = F.coalesce(F.col("conditions"), F.array().cast("array<string>"))
    windows = F.coalesce(F.col("time_windows"), F.array().cast("array<string>"))
    show_windows = (F.size(windows) > 0) & ~((F.size(windows) == 1) & (F.element_at(windows, 1) == "Unknown"))
    op = F.col("operation")
    block = F.concat(
        F.array(
            F.concat(F.lit("\U0001f6a8 **"), F.coalesce(F.col("severity"), F.lit("None")), F.lit(" - "), op, F.lit("** "), icons[direction]),
            F.concat(F.lit("* **In this period:** "), F.col("total_count").cast("string"), F.lit(" "), op,
                     F.lit(" alerts occurred ("), trend_text, F.lit(")")),
            F.concat(F.lit("* **Service:** `"), F.col("service"), F.lit("`")),
            F.concat(F.lit("* **Total slow requests reported:** "), F.col("total_occurrences").cast("string")),
            F.concat(F.lit("* **Affected Pages:** "), F.array_join("affected_pages", ", ")),
        ),
        F.when(F.size(conditions) > 0, F.array(F.concat(F.lit("* **Threshold:** "), F.array_join(conditions, ", "))))
        .otherwise(F.array().cast("array<string>")),
        F.when(show_windows, F.array(F.concat(F.lit("* **Monitor window (per alert):** "), F.array_join(windows, ", "))))
        .otherwise(F.array().cast("array<string>")),
        F.array(
            F.concat(F.lit("* **Trend:** "), F.initcap(F.lower(direction))),
            F.lit(""),
        ),
    )
    return groups.withColumn("_block", F.array_join(block, "\n"))


def full_report(groups_with_trend: DataFrame) -> DataFrame:
    """One full Markdown report per period: header, note, a block per group by key, '---'."""
    blocks = full_blocks(groups_with_trend)
    per_period = _assemble(
        blocks.withColumn("_key", F.struct("operation", "service")),
        "_key",
        "_block",
        [F.count(F.lit(1)).alias("groups"), F.sum("total_count").cast("bigint").alias("active_alerts")],
    )
    start, end = F.col("period_start"), F.col("period_end")
    note = F.array(F.lit("*Only triggered (non-recovered) alerts are included.*"), F.lit(""))
    all_lines = F.concat(report_header(start, end), note, F.col("_lines"), F.array(F.lit("---")))
    return per_period.select(*PERIOD, F.col("groups").cast("bigint"), "active_alerts", F.array_join(all_lines, "\n").alias("markdown"))


def message_card(markdown: Column, theme: str = config.CARD_THEME_COLOR, summary: str = config.CARD_SUMMARY) -> Column:
    """The chat webhook's MessageCard JSON wrapping one Markdown text."""
    return F.to_json(
        F.struct(
            F.lit("MessageCard").alias("@type"),
            F.lit(config.CARD_CONTEXT).alias("@context"),
            F.lit(theme).alias("themeColor"),
            F.lit(summary).alias("summary"),
            F.array(F.struct(markdown.alias("text"))).alias("sections"),
        )
    )
