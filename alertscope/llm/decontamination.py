"""Benchmark items that stand in documents, whole or with a few edits.

Edit distance is costly to search by. The CGK random walk turns a string into
another whose Hamming distance to that of a near copy is small, and sampling
characters of the walk gives locality-sensitive hash keys. The search takes
item-sized windows of a document where short pieces of an item line up,
which no window within the allowed edits can avoid; windows that share a
sampled key with their item are then confirmed by their exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertscope.workspace import read_table

#: Edits allowed, as a share of the item's length; a piece of 8 bytes survives every such change.
EDIT_SHARE = 0.1
PIECE = 8
#: Items shorter than this after normalisation are searched as they are, without edits.
LEAST_BYTES = 48
#: Items of fewer words are common phrases: only a document that says nothing else holds them.
LEAST_WORDS = 3
#: Random walks, and for each the sampled keys and their characters.
WALKS, KEYS, SAMPLED = 4, 24, 3
#: Text normalised at once, and windows embedded at once.
PORTION_BYTES = 1_000_000
WINDOWS = 4_000
#: Bytes of items searched in one pass over the documents.
BLOCK_BYTES = 8_000_000

_PLAIN = np.full(256, ord(" "), dtype=np.uint8)
for _c in range(256):
    if chr(_c).isalnum() and _c < 128 or _c >= 128:
        _PLAIN[_c] = ord(chr(_c).lower()) if _c < 128 else _c


def normalised(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case words with single spaces, texts end to end with a zero byte after each, and their ends."""
    data = np.frombuffer(b"\0".join(texts) + b"\0", dtype=np.uint8)
    plain = _PLAIN[data]
    breaks = np.cumsum([len(t) + 1 for t in texts]) - 1
    plain[breaks] = 0
    keep = np.ones(len(plain), dtype=bool)
    keep[1:] = (plain[1:] != 32) | (plain[:-1] != 32)
    return plain[keep], np.cumsum(keep)[breaks]


def least_edits(item: bytes, text: bytes) -> int:
    """The smallest edit distance of ``item`` to any part of ``text``, one bit per item byte."""
    last = 1 << (len(item) - 1)
    mask = 2 * last - 1
    where: dict[int, int] = {}
    for k, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << k
    up, down, edits = mask, 0, len(item)
    best = edits
    for c in text:
        same = where.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up = down | (mask & ~(diagonal | up))
        right_down = up & diagonal
        edits += bool(right_up & last) - bool(right_down & last)
        best = min(best, edits)
        right_up, right_down = right_up << 1 & mask, right_down << 1 & mask
        up, down = right_down | (mask & ~(same | down | right_up)), right_up & (same | down)
    return best


class ItemIndex:
    """The pieces and sampled keys of a block of items."""

    def __init__(self, items: list[tuple[int, bytes]]):
        plain, ends = normalised([t for _, t in items]) if items else (np.zeros(0, np.uint8), [])
        texts = [plain[i : j - 1].tobytes().strip() for i, j in zip([0, *ends[:-1]], ends)]
        self.short = ahocorasick.Automaton()
        for (item, _), text in zip(items, texts):
            if 0 < len(text) < LEAST_BYTES:
                same = self.short.get(text.decode("latin-1"), (text, []))
                same[1].append(item)
                self.short.add_word(text.decode("latin-1"), same)
        self.short.make_automaton()
        kept = [(i, t) for (i, _), t in zip(items, texts) if len(t) >= LEAST_BYTES]
        self.ids, self.texts = [i for i, _ in kept], [t for _, t in kept]
        self.lengths = np.array([len(t) for t in self.texts], dtype=np.int64)
        self.allowed = (self.lengths * EDIT_SHARE).astype(np.int64)
        #: pieces that survive the allowed edits
        self.needed = np.maximum(1, self.lengths // PIECE - self.allowed)
        pieces = [(int.from_bytes(t[k : k + PIECE], "little"), n, k) for n, t in enumerate(self.texts) for k in range(0, len(t) - PIECE + 1, PIECE)]
        pieces.sort()
        self.piece = np.array([p[0] for p in pieces], dtype=np.uint64)
        self.item, self.offset = (np.array([p[k] for p in pieces], dtype=np.int64) for k in (1, 2))
        self.seen = np.zeros(1 << 20, dtype=bool)
        self.seen[self._slot(self.piece)] = True
        steps = 3 * int(self.lengths.max(initial=1))
        random = np.random.Generator(np.random.PCG64(7))
        self.moves = random.integers(0, 2, (WALKS, steps, 256), dtype=np.int64)
        self.sampled = random.random((WALKS, KEYS, SAMPLED))
        self.keys = self.embed([np.frombuffer(t, dtype=np.uint8) for t in self.texts], np.arange(len(self.texts)))

    @staticmethod
    def _slot(words: np.ndarray) -> np.ndarray:
        return (words * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)

    def embed(self, windows: list[np.ndarray], items: np.ndarray) -> np.ndarray:
        """Sampled keys (window, walk and key) of each window's random walks, three steps a byte of its item."""
        width = max((len(w) for w in windows), default=0) + 1
        laid = np.zeros((len(windows), width), dtype=np.uint8)
        for row, window in zip(laid, windows):
            row[: len(window)] = window
        rows, keys = np.arange(len(windows)), []
        for moves, sampled in zip(self.moves, self.sampled):
            at, walk = np.zeros(len(windows), dtype=np.int64), np.empty((len(moves), len(windows)), dtype=np.uint8)
            for step, move in enumerate(moves):
                walk[step] = c = laid[rows, at]
                at = np.minimum(at + move[c], width - 1)
            # the walk has used the whole window after about two steps a byte
            chosen = (sampled[:, :, None] * 2 * self.lengths[items]).astype(np.int64)
            picked = walk[chosen, rows].astype(np.int64)
            keys.append(picked[:, 0] << 16 | picked[:, 1] << 8 | picked[:, 2])
        return np.concatenate(keys).T if keys else np.zeros((0, 0))

    def short_items(self, data: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item id, place) where a short item stands as whole words."""
        if not len(self.short):
            return
        padded = "\0" + data.tobytes().decode("latin-1")
        for last, (text, items) in self.short.iter(padded):
            before, after = padded[: last - len(text) + 1][-2:], padded[last + 1 : last + 3]
            alone = before.strip(" ")[-1:] == "\0" and after.strip(" ")[:1] == "\0"
            if alone or before[-1] in " \0" and after[0] in " \0" and text.count(b" ") >= LEAST_WORDS - 1:
                for item in items:
                    yield item, last - 1

    def windows(self, data: np.ndarray) -> np.ndarray:
        """(item, start) where enough pieces of the item line up to within the allowed edits."""
        if len(data) < PIECE or not len(self.piece):
            return np.zeros((0, 2), dtype=np.int64)
        words = np.ndarray(len(data) - PIECE + 1, dtype="<u8", buffer=data, strides=(1,)).copy()
        at = np.flatnonzero(self.seen[self._slot(words)])
        low, high = (np.searchsorted(self.piece, words[at], side=s) for s in ("left", "right"))
        times = high - low
        entry = np.repeat(low - np.concatenate([[0], np.cumsum(times)[:-1]]), times) + np.arange(times.sum())
        item, start = self.item[entry], np.repeat(at, times) - self.offset[entry]
        key = np.sort(item << 40 | (start + (1 << 39)))
        item = key >> 40
        together = np.searchsorted(key, key + 2 * self.allowed[item], side="right") - np.arange(len(key))
        exactly = np.searchsorted(key, key, side="right") - np.searchsorted(key, key)
        enough = together >= self.needed[item]
        chosen, exactly = key[enough], exactly[enough]
        # one start stands for all within half the allowed edits; a longer run of starts, as
        # periodic text gives, is cut into stretches of that width, each with its best start
        item = chosen >> 40
        width = self.allowed[item] // 2 + 1
        fresh = np.ones(len(chosen), dtype=bool)
        fresh[1:] = (item[1:] != item[:-1]) | (np.diff(chosen) >= width[1:])
        run = np.maximum.accumulate(np.where(fresh, np.arange(len(chosen)), 0))
        stretch = (chosen - chosen[run]) // width
        order = np.lexsort((-exactly, stretch, run))
        best = np.ones(len(chosen), dtype=bool)
        best[1:] = (np.diff(run[order]) != 0) | (np.diff(stretch[order]) != 0)
        kept = chosen[order[best]]
        return np.stack([kept >> 40, (kept & ((1 << 40) - 1)) - (1 << 39)], axis=1)


def find_items(docs: DataFrame, items: list[tuple[int, bytes]]) -> DataFrame:
    """(doc_id, item_id, edits) for the items that stand in each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items)
        #: (document, item, portion, window, neighbourhood), windows of one pair in order
        waiting: list[tuple[int | None, int, np.ndarray, slice, slice]] = []

        whole: set[tuple[int | None, int]] = set()  # short items found

        def confirm() -> pa.RecordBatch:
            found: dict[tuple[int | None, int], int] = dict.fromkeys(whole, 0)
            nth = np.array([w[1] for w in waiting], dtype=np.int64)
            alike = (index.embed([w[2][w[3]] for w in waiting], nth) == index.keys[nth]).any(axis=1)
            stretches: list[list] = []  # neighbourhoods that overlap are searched as one
            for (doc_id, item, data, _, around), likely in zip(waiting, alike):
                if not likely:
                    continue
                before = stretches[-1] if stretches else [None] * 5
                if before[0] == doc_id and before[1] == item and before[2] is data and before[3] <= around.start <= before[4]:
                    before[4] = max(before[4], around.stop)
                else:
                    stretches.append([doc_id, item, data, around.start, around.stop])
            for doc_id, item, data, begin, end in stretches:
                pair = doc_id, index.ids[item]
                if found.get(pair, 1):
                    edits = least_edits(index.texts[item], data[begin:end].tobytes())
                    if edits <= index.allowed[item]:
                        found[pair] = min(edits, found.get(pair, edits))
            waiting.clear()
            whole.clear()
            rows = [(d, i, e) for (d, i), e in found.items()]
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(3)], ["doc_id", "item_id", "edits"])

        def search(ids: list[int], texts: list[bytes]) -> None:
            data, ends = normalised(texts)
            whole.update((ids[int(np.searchsorted(ends, at, side="right"))], item) for item, at in index.short_items(data))
            for item, start in index.windows(data).tolist():
                middle = start + len(index.texts[item]) // 2
                owner = int(np.searchsorted(ends, min(max(middle, 0), len(data) - 1), side="right"))
                first, last = int(ends[owner - 1]) if owner else 0, int(ends[owner]) - 1
                length, spare = int(index.lengths[item]), int(index.allowed[item])
                begin = max(first, start)
                window = slice(begin, min(last, begin + length))
                around = slice(max(first, start - 2 * spare), min(last, start + length + 3 * spare))
                waiting.append((ids[owner], item, data, window, around))

        ids, texts, gathered = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                texts.append(text.as_py() or b"")
                gathered += len(texts[-1]) + 1
                if gathered >= PORTION_BYTES:
                    search(ids, texts)
                    ids, texts, gathered = [], [], 0
                    if len(waiting) + len(whole) >= WINDOWS:
                        yield confirm()
        if ids:
            search(ids, texts)
        if waiting or whole:
            yield confirm()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    return rows.mapInArrow(run, "doc_id bigint, item_id bigint, edits bigint")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits): each item that a document holds with edits to at most a tenth of its length.

    Case, punctuation and white space do not count. Items shorter than 48
    bytes must stand as they are, as whole words, and those of one or two words
    must be all that a document says. Null and empty items match nothing.
    Repeated rows, and rows that share an id or have none, count as one
    document. The items come to the driver in blocks of bounded size; each
    block is one pass over the documents.
    """
    found, block, size = None, [], 0
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string").cast("binary")).distinct()
    for item_id, text in items.toLocalIterator():
        block.append((item_id, bytes(text)))
        size += len(text)
        if size >= BLOCK_BYTES:
            part = find_items(docs, block)
            found, block, size = (found.union(part) if found else part), [], 0
    if block or found is None:
        part = find_items(docs, block)
        found = found.union(part) if found else part
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the edits between them."""
    return contaminated_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
