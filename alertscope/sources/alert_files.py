"""Alert files: the landing folder as a file listing.

A listing row has ``path``, ``modification_time``, ``length``, ``content``
(bytes) and ``ingested_at`` (arrival time stamped by the landing system). The
same layout comes from a table of listings or, for a real folder, from
Spark's ``binaryFile`` reader (see :func:`read_folder`).

Inbox files are the top-level ``.txt`` files of the landing folder; the
``archive/`` and ``failed/`` subfolders hold processed and unreadable files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertscope.workspace import spread, spread_if_small
from alertscope.functions import periods
from alertscope.functions.text import decode_lenient, decode_strict, normalise_line_ends

DEFAULT_LANDING_ROOT = "/landing/alerts/"
FOLDERS = (("inbox", ""), ("archive", "archive/"), ("failed", "failed/"))
INVALID_UTF8 = "invalid utf-8"


def folder_pattern(root: str, sub: str = "") -> str:
    """Regex for ``.txt`` files directly inside ``root + sub`` (no deeper folder)."""
    folder = root + sub
    if "\\E" in folder:
        raise ValueError(f"unsupported folder name: {folder!r}")
    return rf"^\Q{folder}\E[^/]*\.txt$"


def read_folder(spark: SparkSession, folder: str, ingested_at_col: str = "modificationTime") -> DataFrame:
    """Read a real folder tree of ``.txt`` files as a listing.

    Spark's file listing skips names starting with '_' or '.', and it stamps
    no arrival time, so the file's modification time stands in for it.
    """
    df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.txt")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return df.select(
        F.col("path"),
        F.col("modificationTime").alias("modification_time"),
        F.col("length"),
        F.col("content"),
        F.col(ingested_at_col).alias("ingested_at"),
    )


def inbox_rows(listing: DataFrame, root: str = DEFAULT_LANDING_ROOT) -> DataFrame:
    """Top-level ``.txt`` files of the landing folder, repeats not removed.

    For a stream whose repeats were already dropped by a stateful dedup.
    """
    return listing.filter(F.col("path").rlike(folder_pattern(root, "")))


def inbox_files(listing: DataFrame, root: str = DEFAULT_LANDING_ROOT) -> DataFrame:
    """Top-level ``.txt`` files, one row per distinct (path, ingested_at)."""
    inbox = listing.filter(F.col("path").rlike(folder_pattern(root, "")))
    # Exact copies share (path, ingested_at). The dedup aggregates map-side
    # first, so even a group of copies holding much of the table collapses
    # before the shuffle; a small input is then spread over all cores for the
    # regex-heavy parsing that follows.
    return spread_if_small(inbox.dropDuplicates(["path", "ingested_at"]), listing)


def with_file_fields(df: DataFrame) -> DataFrame:
    """Add ``file_name`` (last path segment) and ``alert_timestamp`` (whole seconds)."""
    return df.withColumn("file_name", F.substring_index("path", "/", -1)).withColumn(
        "alert_timestamp", F.timestamp_seconds(F.unix_seconds("ingested_at"))
    )


def decode_inbox(inbox: DataFrame) -> DataFrame:
    """Deduplicated inbox rows decoded to mail text (null for invalid UTF-8), LF line ends."""
    return with_file_fields(inbox).select(
        "path",
        "ingested_at",
        "file_name",
        "alert_timestamp",
        normalise_line_ends(decode_strict(F.col("content"))).alias("text"),
    )


def dispositions(inbox: DataFrame) -> DataFrame:
    """Deduplicated inbox rows with disposition 'accepted' (valid UTF-8) or 'failed'."""
    valid = F.is_valid_utf8(F.col("content").cast("string"))
    return inbox.select(
        "path",
        "ingested_at",
        F.when(valid, F.lit("accepted")).otherwise(F.lit("failed")).alias("disposition"),
        F.when(valid, F.lit(None).cast("string")).otherwise(F.lit(INVALID_UTF8)).alias("reason"),
        F.length("content").cast("bigint").alias("bytes"),
        normalise_line_ends(decode_lenient(F.col("content"))).alias("lenient_text"),
    )


def scan_alert_files(listing: DataFrame, root: str = DEFAULT_LANDING_ROOT) -> DataFrame:
    """Inbox files decoded to mail text with LF line ends; text is null for invalid UTF-8."""
    return decode_inbox(inbox_files(listing, root))


def quarantine_unreadable(listing: DataFrame, root: str = DEFAULT_LANDING_ROOT) -> DataFrame:
    """Every inbox file with its disposition: 'accepted' (valid UTF-8) or 'failed'.

    Files are judged where they are read; only then are exact copies dropped,
    so a caller that leaves out ``lenient_text`` moves no texts.
    """
    return dispositions(spread(inbox_rows(listing, root))).dropDuplicates(["path", "ingested_at"])


def write_quarantine(dispositions: DataFrame, location: str) -> None:
    """Record failed files with their reason under ``location`` (append)."""
    (
        dispositions.filter(F.col("disposition") == "failed")
        .withColumn("quarantined_date", periods.utc_date(F.col("ingested_at")))
        .write.mode("append")
        .partitionBy("quarantined_date")
        .parquet(location)
    )


def latest_kept_mails(listing: DataFrame, root: str = DEFAULT_LANDING_ROOT) -> DataFrame:
    """The latest version of every mail in the inbox, archive and failed folders, one row per file name.

    On equal arrival times the inbox goes before the archive and the archive
    before the failed folder. ``text`` is decoded leniently, with LF line ends.
    """
    folder = F.lit(None).cast("int")
    for k, (_, sub) in enumerate(FOLDERS):
        folder = F.when(F.col("path").rlike(folder_pattern(root, sub)), k).otherwise(folder)
    kept = with_file_fields(listing.withColumn("_folder", folder).filter(F.col("_folder").isNotNull()))
    latest = Window.partitionBy("file_name").orderBy(F.col("ingested_at").desc(), F.col("_folder"))
    names = F.array(*[F.lit(name) for name, _ in FOLDERS])
    return kept.withColumn("_n", F.row_number().over(latest)).filter("_n = 1").select(
        "file_name",
        F.element_at(names, F.col("_folder") + 1).alias("origin"),
        "alert_timestamp",
        normalise_line_ends(decode_lenient(F.col("content"))).alias("text"),
    )


def union_alert_folders(listing: DataFrame, root: str = DEFAULT_LANDING_ROOT, per_folder: int = 30) -> DataFrame:
    """Inbox, archive and failed folders as one tagged list: the first names of each folder.

    Per folder the distinct names are sorted by code point and the first
    ``per_folder`` kept; each name's text is its latest version, decoded
    leniently. The cut per folder is a top-k per group (``row_number``).
    """
    tagged = None
    for origin, sub in FOLDERS:
        part = listing.filter(F.col("path").rlike(folder_pattern(root, sub))).withColumn("origin", F.lit(origin))
        tagged = part if tagged is None else tagged.unionByName(part)
    tagged = tagged.withColumn("file_name", F.substring_index("path", "/", -1))
    # First names per folder: a top-k per group over distinct names, which
    # Spark limits per partition before the shuffle.
    by_name = Window.partitionBy("origin").orderBy(F.col("file_name").cast("binary"))
    chosen = (
        tagged.select("origin", "file_name")
        .distinct()
        .withColumn("rank", F.row_number().over(by_name))
        .filter(F.col("rank") <= per_folder)
    )
    latest = Window.partitionBy("origin", "file_name").orderBy(F.col("ingested_at").desc())
    versions = tagged.join(chosen, ["origin", "file_name"], "inner")
    return (
        versions.withColumn("_n", F.row_number().over(latest))
        .filter("_n = 1")
        .select(
            "origin",
            F.col("rank").cast("int"),
            "file_name",
            normalise_line_ends(decode_lenient(F.col("content"))).alias("text"),
        )
    )
