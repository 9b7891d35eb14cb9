"""Remove every long byte string that occurs earlier in the corpus.

A string of 100 bytes is repeated if the same bytes start anywhere earlier:
in a document with a smaller id, or earlier in the same one. Suffix arrays
find such strings, but no machine can sort all suffixes, so the work is dealt
to shards that never miss a pair of equal strings:

1. Every 100-byte window is filed under its smallest hashed 24-byte piece.
   Equal windows have equal pieces, so they meet. Neighbouring windows with
   the same piece form one segment; of identical segments all but the first
   are repeated, and a segment whose piece occurs nowhere else is new.
2. The few remaining segments are fetched as text and dealt to shards by
   their piece. A shard sorts their suffixes by Larsson-Sadakane refinement.
3. Segments of a very common piece are spread over several shards. Each shard
   reports the first of its windows, and the sorted reports are merged by
   binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertscope.llm.shingles import byte_sums, mix
from alertscope.workspace import job_dir, materialize, read_table, shuffle_width

LENGTH = 100
PIECE = 24
#: Bytes of text hashed at once, and bytes whose segments a task sends together.
PORTION_BYTES = 1_000_000
UNIT_BYTES = 8_000_000
MOST_BUCKETS = 4_096
#: Segments of one piece that a shard takes; more are spread over several shards.
SHARD_SEGMENTS = 2_000
#: Bits for the place of a piece below the bits of its hash.
PLACE_BITS = 24

RUN_FIELDS = ("doc_id", "start", "count", "piece", "print", "inner")


def window_runs(texts: list[bytes], length: int, piece: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows with the same smallest piece.

    ``text``, ``start`` and ``count`` say which windows, ``piece`` is the
    piece's hash, ``print`` a fingerprint of all bytes the windows cover, and
    ``inner`` whether the piece occurs in them more than once.
    """
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    empty = {k: np.zeros(0, dtype=np.int64) for k in ("text", "start", "count", "piece", "print", "inner")}
    if len(data) < length:
        return empty
    sums, down = byte_sums(data)
    hashed = mix((sums[piece:] - sums[:-piece]) * down[: len(data) - piece + 1])
    low = np.uint64((1 << PLACE_BITS) - 1)
    least = hashed & ~low | np.arange(len(hashed), dtype=np.uint64) & low
    width, reach = length - piece + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[: len(least) - (width - reach)], least[width - reach :])
    value, place = least >> np.uint64(PLACE_BITS), least & low
    begins = ends - [len(t) for t in texts]
    inside = np.zeros(len(value) + 1, dtype=np.int32)  # windows that do not cross documents
    for a, b in zip(begins.tolist(), (ends - length + 1).tolist()):
        if b > a:
            inside[a] += 1
            inside[b] -= 1
    inside = np.cumsum(inside[:-1]) > 0
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | ~inside[:-1]
    new[begins[begins < len(value)]] = True
    first = np.flatnonzero(new & inside)
    if not len(first):
        return empty
    stop = np.flatnonzero(np.concatenate([(new | ~inside)[1:], [True]]) & inside) + 1
    count = stop - first
    moved = np.concatenate([[0], np.cumsum(place[1:] != place[:-1])])
    text = np.searchsorted(ends, first, side="right")
    covered = (sums[first + count + length - 1] - sums[first]) * down[first]
    return {
        "text": text,
        "start": first - begins[text],
        "count": count,
        "piece": value[first].astype(np.int64),
        "print": mix(covered + count.astype(np.uint64)).view(np.int64),
        "inner": (moved[stop - 1] > moved[first]).astype(np.int64),
    }


def _packed(columns: list[np.ndarray]) -> bytes:
    """Columns of 64-bit numbers byte plane by byte plane, which compresses well."""
    return np.ascontiguousarray(np.stack(columns).astype(np.int64).view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpacked(data: bytes, columns: int) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view(np.int64).reshape(columns, -1)


def _firsts(order: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Where, in rows sorted by ``order``, a new combination of ``keys`` begins."""
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for key in keys:
        sorted_key = key[order]
        new[1:] |= sorted_key[1:] != sorted_key[:-1]
    return new


def repeated_and_open_runs(docs: DataFrame, length: int, piece: int) -> DataFrame:
    """(doc_id, start, count, piece, repeated): repeated runs, and open ones that need their text compared."""
    buckets = min(MOST_BUCKETS, 4 * shuffle_width(docs))

    def pack(runs: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
        rows = np.stack([np.concatenate([r[name] for r in runs]) for name in RUN_FIELDS])
        doc_id, start, _, value, fingerprint, _ = rows
        order = np.lexsort((start, doc_id, fingerprint, value))
        first = _firsts(order, value, fingerprint)
        sent, copies = rows[:, order[first]], rows[:, order[~first]]
        bucket = sent[3] % buckets
        by_bucket = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[by_bucket], np.arange(buckets + 1))
        packed = [_packed(list(sent[:, by_bucket[i:j]])) for i, j in zip(cuts[:-1], cuts[1:])]
        local = [_packed(list(copies[:4]))] + [None] * (buckets - 1)
        return pa.RecordBatch.from_arrays([pa.array(range(buckets), pa.int32()), pa.array(packed, pa.binary()), pa.array(local, pa.binary())], ["bucket", "runs", "copies"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, gathered = [], 0
        for ids, texts in _portions(batches):
            found = window_runs(texts, length, piece)
            runs.append(found | {"doc_id": np.array(ids, dtype=np.int64)[found["text"]]})
            gathered += sum(map(len, texts))
            if gathered >= UNIT_BYTES:
                yield pack(runs)
                runs, gathered = [], 0
        if runs:
            yield pack(runs)

    def compare(bucket: pd.DataFrame) -> pd.DataFrame:
        doc_id, start, count, value, fingerprint, inner = np.concatenate([_unpacked(x, 6) for x in bucket["runs"]], axis=1)
        order = np.lexsort((start, doc_id, fingerprint, value))
        first = _firsts(order, value, fingerprint)
        copies, unlike = order[~first], order[first]
        # of the different segments only those whose piece occurs again need their text
        group = np.cumsum(_firsts(unlike, value)) - 1
        is_open = (np.bincount(group, minlength=1)[group] > 1) | (inner[unlike] > 0)
        unlike = unlike[is_open]
        rows = [np.stack([doc_id, start, count, value])[:, np.concatenate([copies, unlike])]]
        repeated = [np.arange(len(copies) + len(unlike)) < len(copies)]
        for x in bucket["copies"].dropna():
            rows.append(_unpacked(x, 4))
            repeated.append(np.ones(rows[-1].shape[1], dtype=bool))
        columns = dict(zip(("doc_id", "start", "count", "piece"), np.concatenate(rows, axis=1)))
        return pd.DataFrame(columns | {"repeated": np.concatenate(repeated)})

    sent = docs.mapInArrow(send, "bucket int, runs binary, copies binary")
    return sent.groupBy("bucket").applyInPandas(compare, "doc_id bigint, start bigint, count bigint, piece bigint, repeated boolean")


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[bytes]]]:
    ids, texts, gathered = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc_id)
            texts.append(text.as_py())
            gathered += len(texts[-1])
            if gathered >= PORTION_BYTES or len(ids) == 10_000:
                yield ids, texts
                ids, texts, gathered = [], [], 0
    if ids:
        yield ids, texts


def suffix_ranks(data: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of all suffixes by their first ``depth`` bytes, a power of two from 8 on.

    Larsson-Sadakane refinement: suffixes ranked by h bytes are ranked by 2h
    with the ranks h further on, and only those that still share a rank are
    sorted again. Positions near the end count as followed by zeros.
    """
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    words = np.ndarray(len(data), dtype=">u8", buffer=padded, strides=(1,)).astype(np.uint64)
    order = np.argsort(words, kind="stable")
    new = _firsts(order, words)
    rank = np.empty(len(data), dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(data)), 0))
    known = 8
    while known < depth:
        same = np.bincount(rank, minlength=len(data))[rank] > 1
        tied = np.flatnonzero(same)
        next_rank = np.where(tied + known < len(data), rank[np.minimum(tied + known, len(data) - 1)] + 1, 0)
        order = np.lexsort((next_rank, rank[tied]))
        group, further = rank[tied][order], next_rank[order]
        at = np.arange(len(order))
        group_start = np.maximum.accumulate(np.where(np.diff(group, prepend=-1) != 0, at, 0))
        run_start = np.maximum.accumulate(np.where((np.diff(group, prepend=-1) != 0) | (np.diff(further, prepend=-1) != 0), at, 0))
        refined = group + run_start - group_start
        rank = rank.copy()
        rank[tied[order]] = refined
        known *= 2
    return rank


def shard_windows(group: pd.DataFrame, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All windows of a shard's segments: doc_id, start, whether an equal one is earlier, position and the shard's bytes."""
    texts = list(group["text"])
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    counts = group["count"].to_numpy()
    begins = np.cumsum([0, *map(len, texts)])[:-1]
    step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at, start, doc_id = np.repeat(begins, counts) + step, np.repeat(group["start"].to_numpy(), counts) + step, np.repeat(group["doc_id"].to_numpy(), counts)
    depth = 1 << (length.bit_length() - 1)
    rank = suffix_ranks(data, depth)
    # two overlapping stretches of `depth` bytes cover a window: equal ranks of both mean a common prefix of its length
    head, tail = rank[at], rank[at + length - depth]
    order = np.lexsort((start, doc_id, tail, head))
    repeated = np.empty(len(order), dtype=bool)
    repeated[order] = ~_firsts(order, head, tail)
    return doc_id, start, repeated, at, data


def removed_runs(docs: DataFrame, length: int = LENGTH, piece: int = PIECE, shard_segments: int = SHARD_SEGMENTS) -> DataFrame:
    """(doc_id, start, count): windows of (doc_id, text as bytes) that repeat earlier text, as runs that may overlap."""
    work = job_dir(docs.sparkSession, "repeated-text")
    runs = materialize(repeated_and_open_runs(docs, length, piece), f"{work}/runs")
    wanted = runs.where("not repeated")
    asked = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count", "piece")).alias("asked"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc_id, r["start"], r["count"], r["piece"], text[r["start"] : r["start"] + r["count"] + length - 1])
                for doc_id, text, asked in zip(*(batch.column(k).to_pylist() for k in range(3)))
                for r in asked
            ]
            types = (*[pa.int64()] * 4, pa.binary())
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "start", "count", "piece", "text"])

    shards = 4 * shuffle_width(docs)
    segments = docs.join(asked, "doc_id").mapInArrow(fetch, "doc_id bigint, start bigint, count bigint, piece bigint, text binary")
    common = wanted.groupBy("piece").agg(F.count("*").alias("n")).where(F.col("n") > shard_segments)
    parts = F.ceil(F.col("n") / shard_segments).cast("int")
    dealt = segments.join(common, "piece", "left").select(
        "doc_id", "start", "count", "text", F.col("n").isNotNull().alias("spread"),
        F.when(F.col("n").isNull(), F.pmod(F.xxhash64("piece"), F.lit(shards))).otherwise(F.xxhash64("piece", F.pmod(F.xxhash64("doc_id", "start"), parts))).alias("shard"),
    )

    def search(group: pd.DataFrame) -> pd.DataFrame:
        doc_id, start, repeated, at, data = shard_windows(group, length)
        found = [pd.DataFrame({"doc_id": doc_id[repeated], "start": start[repeated], "count": 1, "part": -1, "report": None})]
        if group["spread"].iloc[0]:
            fresh = ~repeated
            sums, down = byte_sums(data)
            prints = mix((sums[at[fresh] + length] - sums[at[fresh]]) * down[at[fresh]]).view(np.int64)
            order = np.argsort(prints)
            rows, part = np.stack([prints, doc_id[fresh], start[fresh]])[:, order], (prints % shards)[order]
            for p in np.unique(part):
                found.append(pd.DataFrame({"doc_id": [0], "start": 0, "count": 0, "part": p, "report": [_packed(list(rows[:, part == p]))]}))
        return pd.concat(found)

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        """Windows that an earlier equal one in another shard's sorted report precedes."""
        reports = [_unpacked(x, 3) for x in group["report"]]
        prints, doc_id, start = np.concatenate(reports, axis=1)
        order = np.lexsort((start, doc_id, prints))
        at = np.searchsorted(prints[order], prints)  # the first window with the same bytes
        later = order[at] != np.arange(len(prints))
        return pd.DataFrame({"doc_id": doc_id[later], "start": start[later], "count": 1})

    searched = materialize(
        dealt.groupBy("spread", "shard").applyInPandas(search, "doc_id bigint, start bigint, count bigint, part bigint, report binary"), f"{work}/searched"
    )
    across = searched.where("part >= 0").groupBy("part").applyInPandas(merge, "doc_id bigint, start bigint, count bigint")
    fields = ("doc_id", "start", "count")
    return runs.where("repeated").select(*fields).union(searched.where("part < 0").select(*fields)).union(across)


def numbered_texts(docs: DataFrame) -> DataFrame:
    """(id, doc_id, text as bytes) with an ``id`` of its own for each row, in the order of ``doc_id``, which serves where it can."""
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    if texts.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return texts.select(F.col("doc_id").alias("id"), "doc_id", "text")
    in_order = texts.orderBy(F.asc_nulls_last("doc_id"), "text").select(F.monotonically_increasing_id().alias("id"), "doc_id", "text")
    return materialize(in_order, job_dir(docs.sparkSession, "numbered-texts"))


def remove_repeated_text(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each document without the strings of ``length`` bytes that also start earlier.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    ``kept``, the remaining bytes. Null text counts as empty. Rows that share
    an id are documents of their own, in the order of their texts, and rows
    without one come after all others; so of equal rows one keeps its text.
    """
    texts = numbered_texts(docs)
    runs = removed_runs(texts.select(F.col("id").alias("doc_id"), "text"), length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, runs in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                kept, spans = text, 0
                if runs.is_valid:
                    start, count = (runs.values.field(k).to_numpy() for k in (0, 1))
                    edge = np.zeros(len(text) + 1, dtype=np.int32)
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + count + length - 1, -1)
                    gone = np.cumsum(edge[:-1]) > 0
                    kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
                    spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                rows.append((doc_id, len(text), len(text) - len(kept), spans, kept))
            types = (*[pa.int64()] * 4, pa.binary())
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = texts.join(runs.withColumnRenamed("doc_id", "id"), "id", "left").select("doc_id", "text", "runs")
    return joined.mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What removing repeated strings of 100 bytes leaves of every document, as sizes and a digest."""
    cleaned = remove_repeated_text(read_table(spark, base_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
