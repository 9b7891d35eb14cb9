"""Mail text to structured alert rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertscope import config
from alertscope.functions import extract

PARSED_FIELDS = (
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


def parse_alerts(df: DataFrame, known_names: Sequence[str], text_col: str = "text") -> DataFrame:
    """Add every extracted field to ``df``; keeps all input columns.

    A row whose text is null, or whose count does not fit a signed 64-bit
    integer, becomes the fixed parse-error row.
    """
    text = F.col(text_col)
    df = df.select(
        "*",
        extract.service(text).alias("_service"),
        extract.alert_type(text).alias("_alert_type"),
        extract.severity(text).alias("_severity"),
        extract.threshold(text).alias("_condition"),
        extract.count_parts(text).alias("_counted"),
        extract.time_window(text).alias("_time_window"),
        extract.status(text).alias("_status"),
        extract.logs_url(text).alias("_url"),
        extract.subject(text).alias("_subject"),
    )
    df = extract.with_pages(df, text_col, "_pages")
    df = extract.with_operation(df, text_col, known_names, out_col="_operation")
    failed = text.isNull() | F.coalesce(F.col("_counted.overflow"), F.lit(False))
    err = config.PARSE_ERROR_ROW

    def pick(name: str, value, ok_col: str):
        if isinstance(value, list):
            bad = F.array().cast("array<string>")
        else:
            bad = F.lit(value)
        return F.when(failed, bad).otherwise(F.col(ok_col)).alias(name)

    sources = {
        "operation": "_operation",
        "service": "_service",
        "alert_type": "_alert_type",
        "severity": "_severity",
        "condition": "_condition",
        "occurrence_count": "_counted.count",
        "time_window": "_time_window",
        "affected_pages": "_pages",
        "status": "_status",
        "related_logs_url": "_url",
        "subject": "_subject",
    }
    kept = [c for c in df.columns if not c.startswith("_") and c not in sources]
    out = df.select(*kept, *[pick(name, err[name], src) for name, src in sources.items()])
    return out.withColumn("occurrence_count", F.col("occurrence_count").cast("bigint"))
