"""Periodic runs: stretches of words that repeat with a period, such as looped output.

Repetitions are caught as squares, in dyadic steps. Every completed block of a
power of two words becomes a catcher: as words are appended after it, the last
words so far are compared with the block, and where they agree the block stands
twice, at a distance that may be a period. Blocks of 2^k words catch distances
from 2^k up to twice that, the smallest ones also shorter distances. Squares at
one distance that follow one another merge, and each is then extended to the
whole run. Comparisons are made for all words of many texts at once, on hashes;
a run itself is confirmed on its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least this many words, and this many periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3
#: The smallest catcher. Any run of 24 words holds a whole aligned block of 8 and, a period of up to 8 later, its repetition.
LEAST_BLOCK = 8
#: Words searched at once, unless one text has more.
PORTION_WORDS = 500_000

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of windows twice as long, from those of their halves."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ mixed >> np.uint64(32)


def caught_squares(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distance, first, last) of stretches where each aligned block stands again ``distance`` words later.

    ``words`` are hashes, ``longest`` the most words of one text. Ordered by distance.
    """
    found = [(np.zeros(0, dtype=np.int64),) * 3]
    hashes, block = words, 1
    while block < LEAST_BLOCK and len(hashes) > block:
        hashes, block = _joined(hashes[:-block], hashes[block:]), 2 * block
    while LEAST_PERIODS * block <= max(longest, LEAST_PERIODS * LEAST_BLOCK) and len(hashes) > block:
        rows = len(hashes) // block
        laid = hashes[: rows * block].reshape(rows, block)
        row, column = np.nonzero(laid[1:] == laid[:-1, :1])
        found.append((block + column, row * block, np.full(len(row), block)))
        rest = hashes[rows * block :]  # shorter than a block, after the last row
        column = np.flatnonzero(rest == laid[-1, 0])
        found.append((block + column, np.full(len(column), (rows - 1) * block), np.full(len(column), block)))
        if block == LEAST_BLOCK:
            row, column = np.nonzero(laid[:, 1:] == laid[:, :1])
            found.append((1 + column, row * block, np.full(len(row), block)))
        hashes, block = _joined(hashes[:-block], hashes[block:]), 2 * block
    distance, first, size = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((first, distance))
    distance, first, size = distance[order], first[order], size[order]
    apart = np.ones(len(first), dtype=bool)
    apart[1:] = (distance[1:] != distance[:-1]) | (first[1:] != first[:-1] + size[:-1])
    last = np.roll(apart, -1)
    return distance[apart], first[apart], (first + size + distance)[last]


def _extended(words: np.ndarray, first: int, last: int, distance: int) -> tuple[int, int]:
    """The longest stretch around [first, last) whose words are equal ``distance`` apart."""
    step = 64
    while last < len(words):
        same = words[last : last + step] == words[last - distance : last - distance + step][: len(words) - last]
        if not same.all():
            last += int(np.argmin(same))
            break
        last, step = last + len(same), 2 * step
    step = 64
    while first:
        low = max(0, first - step)
        same = (words[low:first] == words[low + distance : first + distance])[::-1]
        if not same.all():
            first -= int(np.argmin(same))
            break
        first, step = low, 2 * step
    return first, last


def find_runs(words: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every run, by start, then period.

    Several texts are searched together when a word that stands nowhere else parts them.
    """
    distance, first, last = caught_squares(words, len(words) if longest is None else longest)
    by_place = np.argsort(first, kind="stable")
    place = first[by_place]
    alive = np.ones(len(first), dtype=bool)
    runs = []
    for k in range(len(first)):  # shortest distance first, so a run is found by its smallest period
        if not alive[k]:
            continue
        period = int(distance[k])
        start, end = _extended(words, int(first[k]), int(last[k]), period)
        inside = by_place[np.searchsorted(place, start) : np.searchsorted(place, end)]
        if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
            runs.append((start, end - start, period))
            # squares inside it at a multiple of its period are no runs of their own
            alive[inside[(distance[inside] % period == 0) & (last[inside] <= end)]] = False
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, each run cut to its first period, joined by spaces."""
    kept, at = [], 0
    for start, end in sorted((s + q, s + n) for s, n, q in runs):
        if end > at:
            kept += words[at : max(at, start)]
            at = end
    return b" ".join(kept + words[at:])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` rows as (doc_id, runs, collapsed).

    Words are parted by ASCII white space and numbered from 0. A run is a
    stretch of at least 24 words and three periods that no neighbouring word
    extends; ``runs`` has each with its smallest period, by start, then period.
    ``collapsed`` is the text with only the first period of each run, its words
    joined by single spaces. Null and empty texts have no runs and collapse to
    an empty text; repeated rows give a row each. A task holds the words of one
    portion of texts, or of one longer text, at about 80 bytes a word.
    """

    def search(ids: list[int], texts: list[list[bytes]]) -> pa.RecordBatch:
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        hashes = np.empty(int(starts[-1]), dtype=np.int64)
        for at, text in zip(starts.tolist(), texts):
            hashes[at : at + len(text)] = np.fromiter(map(hash, text), np.int64, len(text))
        hashes = hashes.view(np.uint64)
        hashes[starts[1:] - 1] = _joined(np.arange(len(texts), dtype=np.uint64), np.uint64(len(texts)))  # parts the texts
        runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for start, length, period in find_runs(hashes, max(map(len, texts))):
            owner = int(np.searchsorted(starts, start, side="right")) - 1
            start -= int(starts[owner])
            text = texts[owner]
            if text[start : start + length - period] == text[start + period : start + length]:
                runs[owner].append((start, length, period))
        named = [[dict(zip(("start", "length", "period"), r)) for r in of_text] for of_text in runs]
        collapsed = [_without_repeats(t, r) for t, r in zip(texts, runs)]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(named, _RUN_TYPE), pa.array(collapsed, pa.binary())], ["doc_id", "runs", "collapsed"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, gathered = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                texts.append((text.as_py() or b"").split())
                gathered += len(texts[-1]) + 1
                if gathered >= PORTION_WORDS:
                    yield search(ids, texts)
                    ids, texts, gathered = [], [], 0
        if ids:
            yield search(ids, texts)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    found = rows.mapInArrow(run, f"doc_id bigint, runs {RUNS}, collapsed binary")
    return found.select("doc_id", "runs", F.col("collapsed").cast("string").alias("collapsed"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, its longest run by periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first counts, then the one with the
    smaller period. Documents without a run have null there.
    """

    def more_periods(a, b):
        exact = b["length"] * a["period"] - a["length"] * b["period"]
        earlier = F.when(F.struct(a["start"], a["period"]) < F.struct(b["start"], b["period"]), -1).otherwise(1)
        return F.when(exact != 0, F.signum(exact.cast("double")).cast("int")).otherwise(earlier)

    best = F.get(F.array_sort("runs", more_periods), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return periodic_runs(docs).select("doc_id", "runs", "collapsed", best.alias("best")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.floor(F.expr("1000 * best.length div best.period")).alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
