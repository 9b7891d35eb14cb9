"""Text quality by compression with dictionaries of good and of bad text.

A text compresses better with a dictionary trained on text like it. The bytes
that the good dictionary saves over the bad one, for each byte of text, are
calibrated to a probability with a logistic curve fitted on labelled texts
that neither dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertscope.llm.language import held_out
from alertscope.workspace import read_table

#: Labelled texts of each kind to learn from, and bytes used of each.
SAMPLE_TEXTS = 1_500
SAMPLE_BYTES = 20_000
DICTIONARY_BYTES = 110_000
LEVEL = 3
#: Texts are compressed in pieces of this size, so that a long text keeps drawing on the dictionary.
PIECE_BYTES = 1_000
#: Length at which a text says as much as its kind's share among the labels.
SHORT_BYTES = 200
#: From this score on a text counts as good.
GOOD_SCORE = 0.7


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the weights of (constant, saving, shortness)."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float]


def _pieces(text: bytes) -> list[bytes]:
    return [text[at : at + PIECE_BYTES] for at in range(0, len(text), PIECE_BYTES)]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_checksum=False, write_content_size=False, write_dict_id=False)


@lru_cache(maxsize=2)
def _compressors(good: bytes, bad: bytes) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
    """The worker's compressors, kept between tasks."""
    return _compressor(good), _compressor(bad)


def _features(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """(constant, saving, shortness) of each text."""
    by_good, by_bad = _compressors(good, bad)
    rows = np.ones((len(texts), 3))
    for row, text in zip(rows, texts):
        saved = sum(len(by_bad.compress(p)) - len(by_good.compress(p)) for p in _pieces(text))
        row[1:] = saved / (len(text) + SHORT_BYTES), SHORT_BYTES / (len(text) + SHORT_BYTES)
    return rows


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic weights by Newton's method, drawn slightly towards zero so that separable samples have an answer."""
    weights, pull = np.zeros(x.shape[1]), np.diag([1e-3, 1e-3, 1e-1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + pull, x.T @ (y - p) - pull @ weights)
        weights += step * min(1.0, 20 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return tuple(weights.tolist())


def fit_quality(good: list[bytes], bad: list[bytes]) -> QualityModel | None:
    """A model from labelled texts, or None where too few of a kind are there to train a dictionary.

    Two of three texts train the dictionaries, the others the curve.
    """
    dictionaries = []
    for texts in (good, bad):
        pieces = [p for k, t in enumerate(texts) if k % 3 for p in _pieces(t)]
        try:
            dictionaries.append(zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, pieces)) // 4), pieces).as_bytes())
        except (zstandard.ZstdError, ValueError):
            return None
    x = _features([*good[::3], *bad[::3]], *dictionaries)
    return QualityModel(*dictionaries, _fit_curve(x, np.repeat([1.0, 0.0], [len(good[::3]), len(bad[::3])])))


def labelled_texts(docs: DataFrame, labels: DataFrame, texts: int = SAMPLE_TEXTS) -> tuple[list[bytes], list[bytes]]:
    """(good, bad): up to ``texts`` texts of each kind, chosen by a hash of their id.

    Documents whose labels contradict each other or are null are left out, and so are
    null and empty texts.
    """
    agreed = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("most")).where("quality = most")
    candidates = docs.where("length(text) > 0").select("doc_id").distinct().join(agreed, "doc_id")
    order = F.xxhash64("doc_id"), "doc_id"
    good, bad = (candidates.where(F.col("quality") == q).orderBy(*order).limit(texts).select("doc_id", "quality") for q in (1, 0))
    chosen = F.broadcast(good.union(bad))  # at most twice `texts` ids
    text = F.substring(F.col("text").cast("binary"), 1, SAMPLE_BYTES)
    rows = docs.join(chosen, "doc_id").groupBy("doc_id", "quality").agg(F.min(text).alias("text")).orderBy(*order).collect()
    return tuple([bytes(r["text"]) for r in rows if r["quality"] == q] for q in (1, 0))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``docs`` rows as (doc_id, score): the probability that a text is good.

    Null texts count as empty, and empty ones get what their length alone
    tells. Repeated rows are scored each. Without a model every score is 0.5.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if model is None:
                scores = np.full(batch.num_rows, 0.5)
            else:
                texts = (t.as_py() or b"" for t in batch.column(1))
                margins = [float(_features([t], model.good, model.bad)[0] @ model.weights) for t in texts]
                scores = 1 / (1 + np.exp(-np.clip(margins, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(run, "doc_id bigint, score double")


def documents_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, base_dir, "documents")
    model = fit_quality(*labelled_texts(docs.where(~held_out()), read_table(spark, base_dir, "labels")))
    predicted = (F.col("score") >= GOOD_SCORE).cast("int")
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"))
