"""Inputs of the alert jobs and the derived tables shared between them.

Parsing every mail is the expensive step; its result (``parsed_inbox``) and
the merged alerts table (``alerts``, partitioned by ingest date) are written
once per input version to the work folder and read by later jobs, the way a
pipeline keeps its silver tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertscope.functions import periods
from alertscope import workspace
from alertscope.operators import aggregate as agg
from alertscope.operators.alerts import active_alerts, known_operation_names, parse_deliveries, parse_inbox, upsert_alerts, with_calendar_period
from alertscope.sources.stored import ALERT_COLUMNS, load_stored_alerts, read_evolved_alerts


class AlertInputs:
    """Tables of one data folder (``<base_dir>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return workspace.read_table(self.spark, self.base_dir, name)

    @cached_property
    def known_names(self) -> list[str]:
        return known_operation_names(self.table("known_operations"))

    def _signature(self, *names: str) -> str:
        return workspace.input_signature(self.spark, self.base_dir, names)

    def parsed_inbox(self) -> DataFrame:
        """Every readable inbox mail parsed, keyed by (path, ingested_at)."""
        return workspace.derived_table(
            self.spark,
            "parsed_inbox",
            self._signature("alert_files", "known_operations"),
            lambda: parse_inbox(self.table("alert_files"), self.known_names),
        )

    def stored_rows(self) -> DataFrame:
        """The stored alerts as written, by whichever version wrote them."""
        return load_stored_alerts(self.spark, workspace.table_path(self.base_dir, "stored_alerts"))

    def stored_alerts(self) -> DataFrame:
        return read_evolved_alerts(workspace.spread(self.stored_rows()))

    def alerts(self) -> DataFrame:
        """The current alerts table: one row per file name (stored rows merged with parsed ones), without the mails' texts."""
        return workspace.derived_table(
            self.spark,
            "alerts",
            self._signature("alert_files", "known_operations", "stored_alerts"),
            lambda: upsert_alerts(self.stored_alerts(), self._parsed_deliveries()).select(
                *ALERT_COLUMNS, periods.utc_date(F.col("alert_timestamp")).alias("alert_date")
            ),
            date_col="alert_date",
        )

    def _parsed_deliveries(self) -> DataFrame:
        """The rows of :meth:`parsed_inbox` if it was written already, else the inbox parsed as it is read."""
        written = workspace.find_derived(self.spark, "parsed_inbox", self._signature("alert_files", "known_operations"))
        return parse_deliveries(self.table("alert_files"), self.known_names) if written is None else written

    def alerts_with_text(self) -> DataFrame:
        """The rows of :meth:`alerts` with ``raw_text`` and ``raw_source``.

        Texts are most of the data and few jobs read them, so they are looked up
        where needed rather than moved and kept with every alert.
        """
        return upsert_alerts(self.stored_alerts(), self.parsed_inbox())

    def active(self, period: str | None = None) -> DataFrame:
        df = active_alerts(self.alerts())
        return with_calendar_period(df, period) if period else df

    def groups(self, period: str = "1h", by_page: bool = False) -> DataFrame:
        return agg.period_aggregate(self.active(period), by_page=by_page)

    def history(self) -> DataFrame:
        return self.table("period_history")
