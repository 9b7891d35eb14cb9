"""Streaming jobs: batch parity, restart from a checkpoint, and replays."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from alertscope import workspace
from alertscope.operators import aggregate as agg
from alertscope.operators.alerts import  upsert_alerts
from alertscope.plans.catalog import AlertInputs
from alertscope.sources.stored import ALERT_COLUMNS, STORED_SCHEMA, load_stored_alerts, read_evolved_alerts
from tests.helpers import utc


def rows(df, cols):
    def norm(v):
        return tuple(v) if isinstance(v, list) else v

    return sorted((tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def hour_of(moment):
    return moment.replace(minute=0, second=0, microsecond=0)


TABLES = (
    "alert_files", "alert_messages", "known_operations", "stored_alerts", "period_history", "posted_ledger", "report_ticks", "webhook_responses",
)


def mail(name, at, subject):
    """A made-up alert mail as a listing row."""
    content = f"Subject: {subject}\n\nOperation: {subject}\nStatus: ACTIVE\n".encode()
    moment = utc(at)
    return f"/landing/alerts/{name}.txt", moment, len(content), content, moment


def test_old_and_new_stored_files_in_one_folder_keep_all_links(spark, tmp_path):
    row = {"file_name": "new.txt", "operation": "Search", "related_logs_url": "https://logs.example/1"}
    new = spark.createDataFrame([tuple(row.get(f.name) for f in StructType.fromDDL(STORED_SCHEMA))], STORED_SCHEMA)
    old = new.drop("related_logs_url").withColumn("file_name", F.lit("a_old.txt")).withColumn("occurrence_count", F.lit(3))
    for part in (old, new):
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "stored"))
    got = read_evolved_alerts(load_stored_alerts(spark, str(tmp_path / "stored")))
    assert rows(got, ["file_name", "related_logs_url", "occurrence_count"]) == [("a_old.txt", "", 3), ("new.txt", "https://logs.example/1", None)]


def test_the_alerts_table_is_kept_without_texts(spark, small):
    inputs = AlertInputs(spark, small)
    assert set(inputs.alerts().columns) == {*ALERT_COLUMNS, "alert_date"}
    assert rows(inputs.alerts_with_text(), ALERT_COLUMNS) == rows(inputs.alerts(), ALERT_COLUMNS)


def copy_of(spark, small, names, folder):
    """The tables in several files each, under a path that no other test has read."""
    for name in names:
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_the_alerts_table_is_built_without_moving_or_keeping_mail_texts(spark, small, tmp_path):
    inputs = AlertInputs(spark, copy_of(spark, small, ("alert_files", "known_operations", "stored_alerts"), tmp_path))
    alerts = rows(inputs.alerts(), ALERT_COLUMNS)
    kept = workspace.child_names(spark, f"{workspace.work_dir(spark)}/derived")
    assert f"parsed_inbox-{inputs._signature('alert_files', 'known_operations')}" not in kept
    assert rows(upsert_alerts(inputs.stored_alerts(), inputs.parsed_inbox()), ALERT_COLUMNS) == alerts
