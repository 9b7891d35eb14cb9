"""Where jobs keep their outputs and derived tables.

Job outputs (alerts table, history, ledger, outbox, stream checkpoints) live
under the session's ``spark.checkpoint.dir``, which a cluster points at
shared storage. Only a local session without that setting gets a private
temporary folder, so tests and single-machine runs work unconfigured.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir``, set for local sessions when missing."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running alertscope jobs")
    folder = tempfile.mkdtemp(prefix="alertscope-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{work_dir(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def input_signature(spark: SparkSession, base_dir: str, names: tuple[str, ...]) -> str:
    """Fingerprint of input tables (file paths, sizes, modification times) for derived-table reuse."""
    h = hashlib.sha256()
    for name in names:
        path = table_path(base_dir, name)
        h.update(path.encode())
        fs, hpath = _fs(spark, path)
        if not fs.exists(hpath):
            continue
        files = fs.listFiles(hpath, True)
        entries = []
        while files.hasNext():
            status = files.next()
            entries.append(f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}")
        for entry in sorted(entries):
            h.update(entry.encode())
    return h.hexdigest()[:20]


def folder_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has finished."""
    fs, hpath = _fs(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(hpath))


def derived_path(spark: SparkSession, name: str, signature: str) -> str:
    return f"{work_dir(spark)}/derived/{name}-{signature}"


def find_derived(spark: SparkSession, name: str, signature: str) -> DataFrame | None:
    """A derived table if it was written for this input signature, else None."""
    path = derived_path(spark, name, signature)
    return spark.read.parquet(path) if is_committed(spark, path) else None


def derived_table(spark: SparkSession, name: str, signature: str, build, date_col: str | None = None) -> DataFrame:
    """Read a derived table, building and writing it once per input signature, partitioned by ``date_col`` if given."""
    path = derived_path(spark, name, signature)
    if not is_committed(spark, path):
        if date_col:
            write_by_date(build(), date_col, path)
        else:
            build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a thinly split input over the cluster before CPU-heavy work.

    A small file is one split, so parsing it would run in one task. Inputs
    that already have at least one partition per core are left as they are
    (no extra shuffle at scale).
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def shuffle_width(df: DataFrame) -> int:
    """The session's shuffle partition count, for explicit hash partitioning."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def write_by_date(df: DataFrame, date_col: str, path: str) -> None:
    """Write ``df`` partitioned by ``date_col`` with few files per date.

    A rebalance brings each date together and splits large ones over several
    tasks. Unlike ranges it needs no sample, for which ``df`` would be computed twice.
    """
    df.hint("rebalance", date_col).write.mode("overwrite").partitionBy(date_col).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def most_files(spark: SparkSession, folder: str) -> int:
    """How many data files the fullest subfolder of ``folder`` holds, at least 1."""
    counts = [sum(name[0] not in "_." for name in child_names(spark, f"{folder}/{sub}")) for sub in child_names(spark, folder)]
    return max(counts, default=1) or 1


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in ``folder``, none if it does not exist."""
    fs, hpath = _fs(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """A small file's content."""
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small new file, which appears under its name only when it is complete."""
    fs, hpath = _fs(spark, path)
    _, partial = _fs(spark, f"{path}.{uuid.uuid4().hex[:8]}.partial")
    if fs.exists(hpath):
        raise FileExistsError(f"another job has written {path}")
    fs.mkdirs(hpath.getParent())
    stream = fs.create(partial, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if not fs.rename(partial, hpath):
        raise OSError(f"cannot write {path}")


def snapshots(spark: SparkSession, root: str) -> list[str]:
    """Committed snapshot folders (``snapshot-NNNNN`` holding ``_SUCCESS``) under ``root``, oldest first."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    found = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("snapshot-"):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(name)
    return [f"{root.rstrip('/')}/{n}" for n in sorted(found)]


def next_snapshot(spark: SparkSession, root: str) -> str:
    """Folder for the next snapshot of a table kept as successive snapshots."""
    existing = snapshots(spark, root)
    number = int(existing[-1].rsplit("-", 1)[1]) + 1 if existing else 1
    return f"{root.rstrip('/')}/snapshot-{number:05d}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: one job, and the lineage is cut."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def input_bytes(df: DataFrame) -> int | None:
    """Total size of the files ``df`` reads, or None when it cannot be listed."""
    try:
        paths = df.inputFiles()
    except Exception:  # not a file-based plan (for example a stream's micro-batch)
        return None
    if not paths:
        return None
    total = 0
    try:
        for path in paths:
            fs, hpath = _fs(df.sparkSession, path)
            total += fs.getFileStatus(hpath).getLen()
    except Exception:  # a listed name that does not resolve (for example URL-encoded) leaves the size unknown
        return None
    return total


def spread_if_small(df: DataFrame, source: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cores when its input is small.

    After a shuffle, adaptive execution merges small partitions, so a small
    input ends up in a few tasks before CPU-heavy parsing. When the input is
    below one advisory partition per core, one more (cheap) round-robin
    shuffle restores parallelism; larger inputs keep their many partitions
    and pay nothing. A source whose size cannot be listed is spread too.
    """
    size = input_bytes(source)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    advisory = df.sparkSession.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64MB")
    advisory_bytes = _parse_bytes(advisory)
    # A stream's micro-batch cannot be sized up front; it is bounded by the
    # trigger, so spreading it is cheap.
    if size is None or size < advisory_bytes * parallelism:
        return df.repartition(parallelism)
    return df


def _parse_bytes(text: str) -> int:
    units = {"b": 1, "k": 1024, "kb": 1024, "m": 1024**2, "mb": 1024**2, "g": 1024**3, "gb": 1024**3}
    t = text.strip().lower()
    number = "".join(ch for ch in t if ch.isdigit() or ch == ".")
    unit = t[len(number):].strip() or "b"
    return int(float(number) * units.get(unit, 1))
