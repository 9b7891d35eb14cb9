"""Token sequences ready for a trainer, packed where the documents are read.

Each task tokenizes its documents and packs them by best fit decreasing, so
no text or id is shuffled. A segment tree over the possible amounts of free
room finds the fullest open sequence that still holds a piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertscope.llm.tokens import read_tokenizer, word_tokenizer
from alertscope.workspace import job_dir, read_table

SEQUENCE_LENGTH = 2048
#: Ids that a task gathers before it packs them.
BLOCK_IDS = 4_000_000
END_ID = 0

SEQUENCE_FIELDS = pa.schema(
    [
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_starts", pa.list_(pa.int64())),
        ("cumulative_lengths", pa.list_(pa.int32())),
        ("position_resets", pa.list_(pa.int32())),
        ("input_ids", pa.binary()),
    ]
)
SEQUENCE_SCHEMA = (
    "doc_ids array<bigint>, doc_starts array<bigint>, cumulative_lengths array<int>, position_resets array<int>, input_ids binary"
)


class RoomTree:
    """Open sequences by free room, with a segment tree of counts above them."""

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.width)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.width
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of at least ``length``."""
        node = length + self.width
        while not self.count[node]:
            while node & 1:  # a right child: nothing further right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.width
        self._add(room, -1)
        return room, self.open[room].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Positions of ``lengths`` by sequence, each sequence at most ``capacity`` long."""
    tree, sequences = RoomTree(capacity), []
    for k in sorted(range(len(lengths)), key=lambda k: (-lengths[k], k)):
        room, at = tree.take(lengths[k]) or (capacity, len(sequences))
        if at == len(sequences):
            sequences.append([])
        sequences[at].append(k)
        tree.put(room - lengths[k], at)
    return sequences


def token_sequences(docs: DataFrame, tokenizer_json: str, length: int = SEQUENCE_LENGTH, block_ids: int = BLOCK_IDS) -> DataFrame:
    """One row per sequence of at most ``length`` ids.

    ``input_ids`` holds unsigned 32-bit ids; piece k of the row is
    ``cumulative_lengths[k]`` to ``[k + 1]``, comes from ``doc_ids[k]`` at id
    ``doc_starts[k]``, and positions restart at each of ``position_resets``.
    Longer documents are cut into pieces and can be put together again; null
    and empty texts are one end id.
    """

    def pack(pieces: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        rows = []
        for members in best_fit_decreasing([len(p[2]) // 4 for p in pieces], length):
            chosen = [pieces[k] for k in members]
            ends = np.cumsum([0, *(len(p[2]) // 4 for p in chosen)]).tolist()
            rows.append(([p[0] for p in chosen], [p[1] for p in chosen], ends, ends[:-1], b"".join(p[2] for p in chosen)))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), SEQUENCE_FIELDS)], schema=SEQUENCE_FIELDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_json)
        pieces, gathered = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokenizer.encode(text.as_py() or "") + END_ID.to_bytes(4, "little")
                pieces += [(doc_id, at // 4, ids[at : at + 4 * length]) for at in range(0, len(ids), 4 * length)]
                gathered += len(ids) // 4
                if gathered >= block_ids:
                    yield pack(pieces)
                    pieces, gathered = [], 0
        if pieces:
            yield pack(pieces)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SEQUENCE_SCHEMA)


def write_token_sequences(docs: DataFrame, tokenizer_json: str, path: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Write the sequences as Parquet to ``path`` and return the written table."""
    token_sequences(docs, tokenizer_json, length).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def training_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as packed sequences of 2,048 ids, written to the job's folder and read back."""
    return write_token_sequences(read_table(spark, base_dir, "documents"), read_tokenizer(), job_dir(spark, "sequences"))
