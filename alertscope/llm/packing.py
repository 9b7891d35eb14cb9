"""Best-fit packing of documents into training sequences of a fixed length.

Token lengths are small whole numbers, so the whole packing problem is a
histogram with one count per length, whatever the size of the corpus. The
driver plans on that histogram; documents take their places in parallel.

The plan follows the linear grouping scheme. Large lengths, longest first,
are cut into groups of equal cardinality and rounded up to the longest of
their group; configurations of these few sizes are chosen to fill a sequence
as far as possible and repeated while the groups last. The actual lengths
then replace the rounded ones, and the small documents go, longest first, to
the sequence with the least room that still holds them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertscope.llm.tokens import read_tokenizer, word_tokenizer
from alertscope.workspace import job_dir, materialize, read_table, shuffle_width

SEQUENCE_LENGTH = 2048
#: Lengths of at least this share of a sequence count as large.
LARGE_SHARE = 1 / 8
#: Groups of equal cardinality among the large lengths.
GROUPS = 256
#: The id that ends each document.
END_ID = 0

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PLACED = PIECES + ", sequence_id bigint, offset bigint"


def document_pieces(docs: DataFrame, tokenizer_json: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Each document's ids and end id, cut every ``length`` ids; null text counts as empty."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_json)
        end = END_ID.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokenizer.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


class PackingPlan:
    """Places for every document of a length histogram.

    A place is a row (length, first rank, per sequence, first sequence,
    offset): documents of that length, from that rank on, stand ``per
    sequence`` to a sequence in consecutive sequences from that offset.
    """

    def __init__(self, counts: dict[int, int], capacity: int, groups: int = GROUPS, large_share: float = LARGE_SHARE):
        self.capacity = capacity
        self.left = dict(counts)
        self.rank = dict.fromkeys(counts, 0)
        self.rows: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        #: Runs (first sequence, number of sequences) by the room left in each.
        self.room: dict[int, list[tuple[int, int]]] = {}
        large = sorted((n for n in counts if n >= large_share * capacity), reverse=True)
        self._pack_large(large, groups)
        for length in sorted(set(counts) - set(large), reverse=True):
            self._best_fit(length)

    def _place(self, length: int, count: int, per_sequence: int, first: int, offset: int) -> None:
        self.rows.append((length, self.rank[length], per_sequence, first, offset))
        self.rank[length] += count
        self.left[length] -= count

    def _open(self, count: int) -> int:
        first, self.sequences = self.sequences, self.sequences + count
        return first

    def _pack_large(self, lengths: list[int], groups: int) -> None:
        total = sum(self.left[n] for n in lengths)
        if not total:
            return
        share = -(-total // groups)
        # each group: its rounded length, and runs [length, count] of its documents, longest first
        members: list[list[list[int]]] = [[]]
        free = share
        for length in lengths:
            count = self.left[length]
            while count:
                if not free:
                    members.append([])
                    free = share
                take = min(count, free)
                members[-1].append([length, take])
                count, free = count - take, free - take
        sizes = [runs[0][0] for runs in members]
        amounts = [sum(n for _, n in runs) for runs in members]
        while any(amounts):
            chosen = self._configuration(sizes, amounts)
            repeats = min(amounts[g] // n for g, n in chosen.items())
            for g, n in chosen.items():
                amounts[g] -= n * repeats
            self._substitute([members[g] for g, n in chosen.items() for _ in range(n)], repeats)

    def _configuration(self, sizes: list[int], amounts: list[int]) -> dict[int, int]:
        """The longest group left, completed to the fullest sequence the rest allows (subset sums as bit sets)."""
        first = next(g for g, n in enumerate(amounts) if n)
        room = self.capacity - sizes[first]
        mask = (1 << (room + 1)) - 1
        sums, before = 1, []
        for g in range(len(sizes) - 1, first - 1, -1):
            before.append((g, sums))
            for n in range(1, min(amounts[g] - (g == first), room // sizes[g]) + 1):
                sums |= before[-1][1] << (n * sizes[g]) & mask
        chosen, fill = {first: 1}, sums.bit_length() - 1
        for g, earlier in reversed(before):
            n = 0
            while not earlier >> fill & 1:
                fill, n = fill - sizes[g], n + 1
            if n:
                chosen[g] = chosen.get(g, 0) + n
        return chosen

    def _substitute(self, slots: list[list[list[int]]], repeats: int) -> None:
        """Fill ``repeats`` sequences with actual documents, one of each slot's group, as runs of equal sequences."""
        taken = []
        for runs in slots:
            mine, need = [], repeats
            while need:
                length, count = runs[0]
                take = min(count, need)
                mine.append([length, take])
                need -= take
                if take == count:
                    runs.pop(0)
                else:
                    runs[0][1] -= take
            taken.append(mine)
        while repeats:
            same = min(mine[0][1] for mine in taken)
            first, offset = self._open(same), 0
            for mine in taken:
                length = mine[0][0]
                self._place(length, same, 1, first, offset)
                offset += length
                mine[0][1] -= same
                if not mine[0][1]:
                    mine.pop(0)
            self.room.setdefault(self.capacity - offset, []).append((first, same))
            repeats -= same

    def _best_fit(self, length: int) -> None:
        while self.left[length]:
            fitting = [r for r in self.room if r >= length]
            room = min(fitting, default=self.capacity)
            each = room // length
            wanted = max(1, self.left[length] // each)
            if fitting:
                first, there = self.room[room].pop()
                used = min(there, wanted)
                if used < there:
                    self.room[room].append((first + used, there - used))
                if not self.room[room]:
                    del self.room[room]
            else:
                used = wanted
                first = self._open(used)
            each = min(each, self.left[length])
            self._place(length, used * each, each, first, self.capacity - room)
            self.room.setdefault(room - each * length, []).append((first, used))

    def places(self) -> np.ndarray:
        """The rows, ordered by length and first rank."""
        return np.array(sorted(self.rows), dtype=np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_json: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Every piece of every document with its sequence and offset there.

    Only documents longer than a sequence are cut. Null and empty texts are
    one end id; an empty table gives no rows; repeated rows are packed each.
    """
    spark = docs.sparkSession
    pieces = materialize(document_pieces(docs, tokenizer_json, length), job_dir(spark, "pieces"))
    counts = {int(r[0]): int(r[1]) for r in pieces.groupBy("length").count().collect()}  # at most `length` rows
    places = PackingPlan(counts, length).places()

    # rank documents of equal length in parallel: inside salted parts, then add the sizes of earlier parts
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shuffle_width(pieces))))
    part = Window.partitionBy("length", "salt")
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    firsts = salted.groupBy("length", "salt").agg(F.count("*").alias("n")).select(
        "length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")
    )
    ranked = (
        salted.withColumn("rank", F.row_number().over(part.orderBy("doc_id", "piece")) - 1)
        .join(firsts, ["length", "salt"])
        .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("rank")).alias("rank"))
    )

    def seat(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        order = places[:, 0] << 48 | places[:, 1]
        for frame in frames:
            size, rank = frame["length"].to_numpy(), frame.pop("rank").to_numpy()
            row = places[np.searchsorted(order, size << 48 | rank, side="right") - 1]
            rank = rank - row[:, 1]
            yield frame.assign(sequence_id=row[:, 3] + rank // row[:, 2], offset=row[:, 4] + rank % row[:, 2] * size)

    return ranked.mapInPandas(seat, PLACED)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 ids."""
    return pack_documents(read_table(spark, base_dir, "documents"), read_tokenizer())
