"""Documents whose word shingles overlap: an exact Jaccard self-join, as groups of linked documents.

The join narrows the work in steps that lose no link.

1. A document can only link if enough of its shingles occur elsewhere. Tasks
   send the shingles of a fixed part of the hash space, packed and each once
   per task, to be counted; documents with too many unshared ones are done.
2. One text of each remaining distinct shingle set is fetched, and all shingles
   of these are counted in the same way. Linked sets share one of their rarest
   shingles, so connecting sets by those gives candidate groups that no link
   leaves.
3. Each candidate group is searched by T-occurrence (DivideSkip): the short
   inverted lists of a set's shingles are merged and counted, and what occurs
   often enough is looked up in the long ones by binary search. Sets that are
   already connected need no further comparison. Large groups are dealt to
   several tasks; what these leave apart meets again in shares of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from hashlib import md5
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertscope.llm.components import connected_components
from alertscope.llm.shingles import shingle_sets
from alertscope.workspace import job_dir, materialize, read_table, shuffle_width

#: Bytes of text that a task turns into shingles at once.
PORTION_BYTES = 1_000_000
#: Bytes of text, and documents, whose shingles a task sends together.
UNIT_BYTES = 8_000_000
UNIT_DOCUMENTS = 50_000
#: Parts of the hash space to count in; a unit sends one row to each.
MOST_BUCKETS = 4_096
#: One in so many shingles, by hash, is counted over the corpus.
COUNTED_SHARE = 4
#: Sets that one task searches at once; larger candidate groups are dealt to several tasks.
BLOCK_SETS = 1_000
#: Sets of a dealt group that all its tasks hold, to connect their results.
PIVOTS = 16
#: 64-bit words of the bitmap that tells which ids may be wanted; it bounds what is broadcast.
BITMAP_WORDS = 2**20

SENT = pa.schema([("bucket", pa.int32()), ("unit", pa.int64()), *((n, pa.binary()) for n in ("single", "owner", "shared", "docs"))])
#: Stands for a null id in packed rows.
NO_ID = -(2**63)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[bytes]]]:
    """Ids and texts in portions of about ``PORTION_BYTES`` and at most 10,000 rows; null text is empty."""
    ids, texts, gathered = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc_id)
            texts.append(text.as_py() or b"")
            gathered += len(texts[-1])
            if gathered >= PORTION_BYTES or len(ids) == 10_000:
                yield ids, texts
                ids, texts, gathered = [], [], 0
    if ids:
        yield ids, texts


def _counted(shingles: np.ndarray, share: int = COUNTED_SHARE) -> np.ndarray:
    """The shingles in the first of ``share`` equal parts of the hash space."""
    return shingles[shingles <= np.uint64(2**64 // share - 1)]


def shingle_counts(rows: DataFrame, as_sets: Callable[[list[bytes]], list[np.ndarray]], similarity: Fraction, share: int) -> DataFrame:
    """(doc_id, n_shingles, set_hash, may_link) for each row of (id, content), whose content ``as_sets`` turns into shingles.

    Equal sets have the same 128-bit ``set_hash``. A set may link if few enough of its shingles, of one in ``share`` by hash,
    occur in no other row.
    """
    buckets = min(MOST_BUCKETS, 4 * shuffle_width(rows))
    step = 2**64 // share // buckets + 1
    shift = np.uint64(max(0, step.bit_length() - 32))

    def pack(unit: int, ids: list[int | None], sizes: list[int], hashes: list[bytes], counted: list[np.ndarray]) -> pa.RecordBatch:
        owner = np.repeat(np.arange(len(ids), dtype=np.uint16), [len(s) for s in counted])
        found, first, times = np.unique(np.concatenate(counted), return_index=True, return_counts=True)
        bucket, within = found // np.uint64(step), (found % np.uint64(step) >> shift).astype(np.uint32)
        # a shingle of one document here still needs a look elsewhere; one of several only tells others
        single = times == 1
        columns = []
        for values, keep in ((within, single), (owner[first], single), (within, ~single)):
            cuts = np.searchsorted(bucket[keep], np.arange(buckets + 1, dtype=np.uint64))
            kept = values[keep]
            columns.append(pa.array([kept[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])], pa.binary()))
        known = np.array([NO_ID if i is None else i for i in ids], dtype=np.int64)
        listed = [known.tobytes() + np.array(sizes, dtype=np.int64).tobytes() + b"".join(hashes)] + [None] * (buckets - 1)
        return pa.RecordBatch.from_arrays([pa.array(range(buckets), pa.int32()), pa.array([unit] * buckets, pa.int64()), *columns, pa.array(listed, pa.binary())], schema=SENT)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, gathered = TaskContext.get().partitionId() << 32, 0
        ids, sizes, hashes, counted = [], [], [], []
        for some, texts in _portions(batches):
            sets = as_sets(texts)
            ids += some
            sizes += [len(s) for s in sets]
            hashes += [md5(s).digest() for s in sets]
            counted += [_counted(s, share).copy() for s in sets]
            gathered += sum(map(len, texts))
            if gathered >= UNIT_BYTES or len(ids) > UNIT_DOCUMENTS:
                yield pack(unit, ids, sizes, hashes, counted)
                unit, gathered = unit + 1, 0
                ids, sizes, hashes, counted = [], [], [], []
        if ids:
            yield pack(unit, ids, sizes, hashes, counted)

    def count(bucket: pd.DataFrame) -> pd.DataFrame:
        """Per unit: the owner of each single shingle that no other unit has."""
        single = [np.frombuffer(x, dtype=np.uint32) for x in bucket["single"]]
        shared = [np.frombuffer(x, dtype=np.uint32) for x in bucket["shared"]]
        values, times = np.unique(np.concatenate(single + shared), return_counts=True)
        alone = [
            np.frombuffer(owner, dtype=np.uint16)[times[np.searchsorted(values, mine)] == 1].tobytes() if len(mine) else b""
            for mine, owner in zip(single, bucket["owner"])
        ]
        return pd.DataFrame({"unit": bucket["unit"], "alone": alone, "docs": bucket["docs"]})

    def decide(unit: pd.DataFrame) -> pd.DataFrame:
        listed = next(x for x in unit["docs"] if x is not None)
        n = len(listed) // 32  # 8 bytes each of id and size, 16 of hash
        ids, sizes = np.frombuffer(listed, dtype=np.int64, count=2 * n).reshape(2, n)
        hashes = [listed[k : k + 16] for k in range(16 * n, 32 * n, 16)]
        alone = np.bincount(np.frombuffer(b"".join(unit["alone"]), dtype=np.uint16), minlength=len(ids))
        # of a linked set, at most the share 1 - similarity is outside the other one
        may_link = (alone * similarity.denominator <= sizes * (similarity.denominator - similarity.numerator)) & (sizes > 0)
        doc_id = pd.array(ids, dtype="Int64")
        doc_id[ids == NO_ID] = pd.NA
        return pd.DataFrame({"doc_id": doc_id, "n_shingles": sizes, "set_hash": hashes, "may_link": may_link})

    sent = rows.mapInArrow(
        send, "bucket int, unit bigint, single binary, owner binary, shared binary, docs binary"
    )
    counted = sent.groupBy("bucket").applyInPandas(count, "unit bigint, alone binary, docs binary")
    return counted.groupBy("unit").applyInPandas(decide, "doc_id bigint, n_shingles bigint, set_hash binary, may_link boolean")


def stored_sets(contents: list[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(c, dtype=np.uint64) for c in contents]


def rows_of(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The distinct ``rows`` whose ``doc_id`` is in ``ids``.

    A bitmap of hashed ids, of bounded size however many ids there are, drops
    most other rows before the join, so that their texts are not shuffled.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(64 * BITMAP_WORDS))
    placed = ids.select(F.shiftrightunsigned(place, 6).alias("word"), (place % 64).cast("int").alias("bit"))
    bitmap = placed.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    likely = rows.withColumn("word", F.shiftrightunsigned(place, 6)).join(F.broadcast(bitmap), "word")
    return likely.where(F.getbit("bits", (place % 64).cast("int")) == 1).select(rows.columns).join(ids, "doc_id").distinct()


def needed_overlap(size: int, other: int, similarity: Fraction) -> int:
    """Least common shingles of two linked sets of these sizes."""
    return ceil(similarity * (size + other) / (1 + similarity))


def search_links(sets: list[np.ndarray], similarity: Fraction, groups: list[int] | None = None) -> list[int]:
    """For each set the position of the first set that links connect it to.

    ``groups`` gives positions that are connected already.
    """
    root = list(groups or range(len(sets)))

    def top(k: int) -> int:
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return k

    values, inverse = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(inverse, kind="stable")
    lists, first = owner[order], np.searchsorted(inverse[order], np.arange(len(values) + 1))
    length = np.diff(first)
    for x in range(1, len(sets)):
        shingles = inverse[ends[x] - len(sets[x]) : ends[x]]
        least = ceil(similarity * len(shingles))
        by_length = shingles[np.argsort(length[shingles], kind="stable")]
        short, long = by_length[: len(shingles) - least + 1], by_length[len(shingles) - least + 1 :]
        merged = np.concatenate([lists[first[s] : first[s + 1]] for s in short])
        merged = merged[merged < x]
        if not len(merged):
            continue
        times = np.bincount(merged)
        candidates = np.flatnonzero(times)
        long_values = np.sort(values[long])
        for y in candidates[np.argsort(-times[candidates], kind="stable")].tolist():
            if top(x) == top(y):
                continue
            other = sets[y]
            needed = needed_overlap(len(shingles), len(other), similarity)
            if min(len(shingles), len(other)) < needed or times[y] + len(long) < needed:
                continue
            at = np.minimum(np.searchsorted(other, long_values), len(other) - 1)
            if times[y] + np.count_nonzero(other[at] == long_values) >= needed:
                a, b = sorted((top(x), top(y)))
                root[b] = a
    return [top(k) for k in range(len(sets))]


def _link_rows(group: pd.DataFrame, similarity: Fraction) -> pd.DataFrame:
    """Links (a, b) that connect the group's sets beyond what ``known`` says."""
    group = group.sort_values("node")
    nodes = group["node"].to_numpy()
    first = {k: at for at, k in reversed(list(enumerate(group["known"])))}
    before = [first[k] for k in group["known"]]
    roots = search_links([np.frombuffer(s, dtype=np.uint64) for s in group["shingles"]], similarity, before)
    new = [k for k in range(len(nodes)) if roots[k] != before[k]]
    return pd.DataFrame({"a": nodes[new], "b": nodes[[roots[k] for k in new]]})


def _shares(rarest: DataFrame) -> DataFrame:
    """(share, is_small, node, known): sets to compare with each other, from rows (node, shingle, known, is_other).

    Linked sets have one of their rarest shingles in common, so the sets of
    each such shingle meet. Those of a frequent one are cut into blocks of
    about ``BLOCK_SETS``, and each share holds two of these. Shingles with the
    same sets count once; ``known`` parts are connected already, and two
    blocks of the largest one (not ``is_other``) need not meet.
    """
    mixed = rarest.groupBy("shingle").agg(
        F.count_if(~F.col("is_other")).alias("n_largest"),
        F.count_if("is_other").alias("n_others"),
        F.bit_xor(F.xxhash64("node")).alias("sets"),
        F.bit_xor(F.xxhash64("node", F.lit(1))).alias("sets_again"),
        (F.min("known") != F.max("known")).alias("is_mixed"),
    )
    lists = mixed.where("is_mixed").groupBy("n_largest", "n_others", "sets", "sets_again").agg(F.min("shingle").alias("shingle"))
    is_small = (F.col("n_largest") + F.col("n_others") <= BLOCK_SETS // 8).alias("is_small")
    lists = lists.select("shingle", is_small, *(F.ceil(F.col(n) / BLOCK_SETS).cast("int").alias(b) for n, b in (("n_largest", "first"), ("n_others", "more"))))
    blocks = F.col("first") + F.col("more")
    within = F.xxhash64("node", F.lit(2))
    own = F.when(F.col("is_other"), F.col("first") + F.pmod(within, F.greatest("more", F.lit(1)))).otherwise(F.pmod(within, F.greatest("first", F.lit(1))))
    meets = F.sequence(F.when(F.col("is_other"), 0).otherwise(F.col("first")), blocks - 1)
    placed = rarest.join(lists, "shingle").withColumn("own", own.cast("int"))
    placed = placed.withColumn("other", F.explode(F.when(blocks == 1, F.array("own")).otherwise(F.array_remove(meets, F.col("own")))))
    return placed.select(F.xxhash64("shingle", F.least("own", "other"), F.greatest("own", "other")).alias("share"), "is_small", "node", "known")


def linked_documents(docs: DataFrame, words: int = 5, similarity: Fraction = Fraction(4, 5)) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of (doc_id, text).

    Two documents link when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``similarity``; ``component_id`` is the
    smallest id that links lead to. Null, empty and wordless texts have no
    shingles and link with nothing. Rows that share an id share its links.
    """
    spark, work = docs.sparkSession, job_dir(docs.sparkSession, "linked")
    contents = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    counts = materialize(shingle_counts(contents, lambda texts: shingle_sets(texts, words), similarity, COUNTED_SHARE), f"{work}/counts")

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _portions(batches):
            sets = shingle_sets(texts, words)
            first = [len(s) - ceil(similarity * len(s)) + 1 for s in sets]
            # the prefix comes from the counted part of the hash space, then from the rest in order
            prefix = [s[: max(len(_counted(s)), n)].view(np.int64) for s, n in zip(sets, first)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary()), pa.array(first, pa.int32()), pa.array(prefix, pa.list_(pa.int64()))],
                ["node", "shingles", "n_first", "prefix"],
            )

    able = counts.where("may_link and doc_id is not null").select("doc_id", "set_hash")
    same = able.groupBy("set_hash").agg(F.min("doc_id").alias("node"))
    members = able.join(same, "set_hash").select("doc_id", "node")
    texts = rows_of(contents, same.select(F.col("node").alias("doc_id")).distinct())
    different = materialize(texts.mapInArrow(to_sets, "node bigint, shingles binary, n_first int, prefix array<bigint>"), f"{work}/different")
    # now that unlike texts are gone, count all shingles of the sets that are left
    left = shingle_counts(different.select("node", "shingles"), stored_sets, similarity, 1).where("may_link").select(F.col("doc_id").alias("node")).distinct()
    distinct_sets = materialize(different.join(left, "node"), f"{work}/distinct")

    def search(parts: DataFrame, *by: str) -> DataFrame:
        rows = parts.select(*by, "node", "known", "shingles")
        return rows.groupBy(*by).applyInPandas(lambda g: _link_rows(g, similarity), "a bigint, b bigint")

    # connect each set to the smallest set with one of the same rarest shingles
    single = distinct_sets.select("node", "n_first", F.explode("prefix").alias("shingle"))
    lists = single.groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias("hub")).where("n > 1")
    counted = (F.col("shingle") >= 0) & (F.col("shingle") < 2**64 // COUNTED_SHARE)
    shared = single.join(lists, "shingle", "left")
    rarity = Window.partitionBy("node").orderBy(F.when(counted, F.coalesce("n", F.lit(1))).otherwise(2**62), "shingle")
    rarest = shared.withColumn("nth", F.row_number().over(rarity)).where("nth <= n_first and hub is not null")
    candidates = rarest.where("hub != node").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    groups = connected_components(candidates, "candidates")

    # large groups are dealt to several tasks, each of which also holds the group's pivots
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    dealt = (
        distinct_sets.select("node", "shingles")
        .join(groups, "node")
        .join(sizes, "component")
        .withColumn("parts", F.ceil(F.col("size") / BLOCK_SETS).cast("int"))
        .withColumn("is_pivot", F.pmod(F.xxhash64("node"), F.greatest(F.lit(1), F.floor(F.col("size") / PIVOTS))) == 0)
    )
    own = F.pmod(F.xxhash64("node", F.lit(1)), F.col("parts")).cast("int")
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    dealt = dealt.withColumn("own", own).withColumn(
        "part", F.explode(F.when(F.col("is_pivot") & (F.col("parts") > 1), everywhere).otherwise(F.array("own")))
    )
    found = search(dealt.withColumn("known", F.col("node")), "component", "part")
    links = materialize(found, f"{work}/links")
    linked = materialize(connected_components(links, "links"), f"{work}/linked")

    # a dealt group may hold links between its tasks, but none within a part that is connected already
    split = dealt.where("parts > 1 and part = own").select("component", "node", "parts", "own")
    split = split.join(linked.withColumnRenamed("component", "known"), "node", "left").withColumn("known", F.coalesce("known", "node"))
    connected = split.groupBy("component", "known").agg(F.count("*").alias("n"))
    largest = connected.groupBy("component").agg(F.max_by("known", F.struct("n", "known")).alias("largest"), (F.sum("n") - F.max("n")).alias("others"))
    split = materialize(split.join(largest, "component").withColumn("is_other", F.col("known") != F.col("largest")), f"{work}/split")
    across = None
    if not split.where("is_other").isEmpty():
        # few sets outside the largest part: every task's share meets them all
        few = split.where(F.col("others") <= BLOCK_SETS).withColumn("part", F.explode(F.when(F.col("is_other"), everywhere).otherwise(F.array("own"))))
        across = search(few.join(distinct_sets.select("node", "shingles"), "node"), "component", "part")
        many = split.where(F.col("others") > BLOCK_SETS).select("node", "known", "is_other")
        if not many.isEmpty():
            shares = materialize(_shares(rarest.select("node", "shingle").join(many, "node")), f"{work}/shares")
            together = 4 * shares.where("is_small").count() // BLOCK_SETS + 1  # tasks for all small shares
            part = F.when(F.col("is_small"), F.pmod("share", F.lit(together))).otherwise(F.col("share"))
            meeting = shares.select(part.alias("part"), "node", "known").distinct()
            across = across.union(search(meeting.join(distinct_sets.select("node", "shingles"), "node"), "part"))
        across = materialize(across, f"{work}/across")
    if across is not None and not across.isEmpty():
        linked = connected_components(links.union(across), "all-links")
    result = members.join(linked.withColumnRenamed("component", "component_id"), members.node == linked.node, "left").select(
        "doc_id", F.coalesce("component_id", members.node).alias("component_id")
    )
    return counts.join(result.groupBy("doc_id").agg(F.min("component_id").alias("component_id")), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    return linked_documents(read_table(spark, base_dir, "documents"), words=4, similarity=Fraction(85, 100))
