"""A folder of real alert mails, watched as a stream.

Each mail is parsed on arrival, its name repaired where it says little, and its
alert stored under the file's name; then the file moves on to ``archive/`` or,
where its bytes are no text, to ``failed/``.

A restarted stream reads the files of its last unfinished batch again. So a
mail stays in place until its batch is finished for good: the next batch, or
the end of the run, files it away.

Spark's file stream leaves out empty files, and files under a name that it has
seen before. They are what still lies in the folder when the stream has caught
up, and are taken in then. Mails must appear there complete, so a program that
writes them slowly should write elsewhere and move them in.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertscope import workspace
from alertscope.functions import periods
from alertscope.functions.text import decode_strict, normalise_line_ends
from alertscope.operators.enrich import repair_operations
from alertscope.operators.parse import PARSED_FIELDS, parse_alerts
from alertscope.sources.kept_tables import KeptTables, days_of, days_with_keys

MAIL_FILE = "path string, modificationTime timestamp, length bigint, content binary"
ARCHIVE, FAILED = "archive", "failed"
#: Mails taken in one batch. Each batch lists the folder and rewrites the days it adds to, so a backlog needs few of them.
MAILS_PER_BATCH = 100_000
#: Spark forgets files, and then ignores them, once they are so much older than the newest; late mails must not go that way.
MAX_FILE_AGE = "3650d"
LOOKUP_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
#: Spark counts a file as 4 MB at least when it deals files out to tasks, which gives a task only a few small mails.
FILE_COST = "spark.sql.files.openCostInBytes"
MAIL_COST = "4k"


def mail_name(path: Column) -> Column:
    """The name of the file at ``path``.

    Spark does not list names that begin with '_' or '.', so a landing folder
    may percent-encode names, which is undone here.
    """
    name = F.substring_index(path, "/", -1)
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


def local_path(path: str) -> str:
    """``path`` as pyarrow takes it: Spark writes local ones as ``file:/...``."""
    return "/" + path.removeprefix("file:").lstrip("/") if path.startswith("file:") else path


def parse_mails(batch: DataFrame, known_names: Sequence[str]) -> DataFrame:
    """One row per mail file with its ``disposition`` and the alert it holds; null fields for files that are no text."""
    mails = workspace.spread(batch).select(
        "path", F.col("modificationTime").alias("modified_at"), mail_name(F.col("path")).alias("file_name"),
        F.timestamp_seconds(F.unix_seconds("modificationTime")).alias("alert_timestamp"),
        normalise_line_ends(decode_strict(F.col("content"))).alias("text"),
    )
    parsed = parse_alerts(mails, known_names).withColumnRenamed("text", "raw_text")
    readable = F.col("raw_text").isNotNull()
    return parsed.select(
        "path", "modified_at", "file_name", "alert_timestamp", "raw_text",
        F.when(readable, ARCHIVE).otherwise(FAILED).alias("disposition"),
        *(F.when(readable, F.col(name)).alias(name) for name in PARSED_FIELDS),
    )


def repaired_mails(parsed: DataFrame, backend) -> DataFrame:
    """Parsed mails with vague operation names repaired; ``repaired`` is null for files that are no text."""
    readable = F.col("disposition") == ARCHIVE
    return repair_operations(parsed, backend).withColumn("repaired", F.when(readable, F.col("repaired")))


def store_mails(tables: KeptTables, mails: DataFrame, batch_id: int | None = None) -> None:
    """Put the mails in the ``alerts`` table, where the latest of each file name stays. A repeated batch changes nothing."""
    if batch_id is not None and tables.notes.get("batch", -1) >= batch_id:
        return
    day = periods.utc_date(F.col("alert_timestamp"))
    changed = set(days_of(mails, day))
    rows = mails.withColumn("_new", F.lit(1))
    if "alerts" in tables:
        before = tables.read("alerts")
        changed |= set(days_with_keys(before, day, mails, "file_name"))
        rows = rows.unionByName(tables.read("alerts", changed).withColumn("_new", F.lit(0)))
    latest = Window.partitionBy("file_name").orderBy(F.desc("modified_at"), F.desc("_new"), "path")
    rows = rows.withColumn("_nth", F.row_number().over(latest)).where("_nth = 1").drop("_nth", "_new")
    tables.replace("alerts", rows, day, changed)
    if batch_id is not None:
        tables.notes["batch"] = batch_id
    tables.commit()


def file_away(mails: DataFrame, folder: str) -> None:
    """Move each mail file to ``folder``'s subfolder for its disposition.

    A file that is gone was moved before, and one that has changed since it was
    read is new mail; both are left alone.
    """
    base = local_path(folder.rstrip("/"))

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(base)
        for name in (ARCHIVE, FAILED):
            store.create_dir(f"{root}/{name}")
        for batch in batches:
            names = [path.rpartition("/")[2] for path in batch.column(0).to_pylist()]
            moved = 0
            for name, kept_in, modified in zip(names, batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                found = store.get_file_info(f"{root}/{name}")
                if found.type == fs.FileType.File and found.mtime_ns // 1_000_000 == modified:
                    store.move(f"{root}/{name}", f"{root}/{kept_in}/{name}")
                    moved += 1
            yield pa.RecordBatch.from_arrays([pa.array([moved], pa.int64())], ["moved"])

    workspace.spread(mails.select("path", "disposition", F.unix_millis("modified_at"))).mapInArrow(move, "moved bigint").agg(F.sum("moved")).collect()


def mails_left(spark: SparkSession, folder: str) -> DataFrame | None:
    """The mails that lie in ``folder``, empty ones too; None if there are none."""
    store, root = fs.FileSystem.from_uri(local_path(folder.rstrip("/")))
    found = [f for f in store.get_file_info(fs.FileSelector(root)) if f.type == fs.FileType.File and f.base_name.endswith(".txt")]
    found = [f for f in found if f.base_name[0] not in "_."]
    if not found:
        return None
    empty = [(f"{folder.rstrip('/')}/{f.base_name}", f.mtime, 0, bytearray()) for f in found if not f.size]
    mails = spark.createDataFrame(empty, MAIL_FILE)
    if len(empty) < len(found):
        mails = mails.unionByName(spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(folder))
    return mails


def watch_mail_folder(
    spark: SparkSession, folder: str, tables: str, known_names: Sequence[str], backend, mails_per_batch: int = MAILS_PER_BATCH
) -> DataFrame:
    """Take in all mails that lie in ``folder`` (its ``.txt`` files, not those of subfolders) and return the stored alerts.

    ``tables`` keeps the alerts and how far the stream has come: the next call
    with it goes on from there, after a crash too. ``backend`` names operations
    for mails that do so vaguely, see :mod:`alertscope.operators.enrich`.
    """
    def batch_rows(batch_id: int) -> str:
        return f"{tables}/batches/{batch_id:08d}"

    def read_mails(batch: DataFrame, path: str) -> DataFrame:
        # each step is written before the next, so that a mail is parsed, and the model asked, once
        if not workspace.is_committed(spark, path):
            parsed = workspace.materialize(parse_mails(batch, known_names), f"{path}-parsed")
            workspace.materialize(repaired_mails(parsed, backend), path)
        return spark.read.parquet(path)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        if batch_id and workspace.is_committed(spark, batch_rows(batch_id - 1)):
            file_away(spark.read.parquet(batch_rows(batch_id - 1)), folder)
        store_mails(KeptTables(spark, tables), read_mails(batch, batch_rows(batch_id)), batch_id)

    mails = (
        spark.readStream.format("binaryFile").schema(MAIL_FILE)
        .option("pathGlobFilter", "*.txt").option("maxFilesPerTrigger", mails_per_batch).option("maxFileAge", MAX_FILE_AGE)
        .load(folder)
    )
    writer = mails.writeStream.foreachBatch(take_in).option("checkpointLocation", f"{tables}/checkpoint").trigger(availableNow=True)
    # Spark looks up and reads files in thousands of tasks a batch unless told otherwise; the source of a
    # running query goes by the settings of this session, so they hold until it ends
    settings = {LOOKUP_TASKS: str(4 * spark.sparkContext.defaultParallelism), FILE_COST: MAIL_COST}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        writer.start().awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    kept = KeptTables(spark, tables)
    if "batch" in kept.notes:
        file_away(spark.read.parquet(batch_rows(kept.notes["batch"])), folder)
    left = mails_left(spark, folder)
    if left is not None:
        mails = read_mails(left, f"{tables}/batches/left-{uuid.uuid4().hex[:12]}")
        store_mails(kept, mails)
        file_away(mails, folder)
    if "alerts" not in kept:  # no mail yet
        return parse_mails(spark.createDataFrame([], MAIL_FILE), known_names).withColumn("repaired", F.lit(None).cast("boolean"))
    return kept.read("alerts")
