"""alertscope: monitoring-alert analytics on Spark.

Alert mails (files, tables or a message feed) are parsed into structured
alert rows with column expressions, grouped into calendar or elapsed report
periods, compared with saved history, rendered as Markdown reports and
delivered to a chat webhook. Every job is a DataFrame transformation, so the
same code serves a historical backfill and a Structured Streaming feed.
"""

__all__ = ["config"]
