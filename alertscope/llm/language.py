"""Language identification by cross-parsing.

A suffix automaton of a language's sample text recognises every substring of
the sample. Reading a document with it splits the document into phrases, each
the longest match with the sample; text in the same language needs the fewest
phrases. The automata are flattened to transition tables, and all blocks of a
batch of documents advance through them together, one character at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertscope.workspace import read_table

UNDETERMINED = "und"
#: Sample taken per language: so many documents at most, and so many of their characters.
SAMPLE_DOCUMENTS = 64
SAMPLE_CHARACTERS = 20_000
#: Documents are parsed in blocks of so many characters; a phrase ends at the latest with its block.
BLOCK = 1024
#: Characters parsed at once.
BATCH_CHARACTERS = 4_000_000

#: Symbols before those of letters: block padding, and any run of other characters.
PADDING, GAP = 0, 1
#: Letters that fit one symbol each. Larger alphabets have so many last and leading symbols instead.
MOST_SINGLE, LAST, LEADING = 250, 150, 100


def language_sample(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, characters: int = SAMPLE_CHARACTERS) -> dict[str, str]:
    """Sample text by language, from rows with ``doc_id``, ``text`` and ``lang``.

    Each language gives at most ``documents`` rows, in the order of a hash of
    their ids, and ``characters`` characters in all.
    """
    usable = labelled.where("lang is not null and text is not null and text != ''")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("lang", "doc_id").withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= documents)
    rows = (
        usable.join(F.broadcast(chosen.select("doc_id", "nth").distinct()), "doc_id")  # at most `documents` ids per language
        .select("lang", "nth", F.substring("text", 1, characters).alias("text"))
        .collect()
    )
    texts: dict[str, str] = {}
    for lang, _, text in sorted(rows):
        texts[lang] = (texts.get(lang, "") + " " + text)[:characters]
    return texts


def suffix_automaton(symbols: list[int], alphabet: int) -> np.ndarray:
    """Transitions (state, symbol) of the automaton of all substrings; -1 where there is none."""
    after: list[dict[int, int]] = [{}]
    link, longest = [-1], [0]
    last = 0
    for c in symbols:
        state = len(after)
        after.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in after[p]:
            after[p][c] = state
            p = link[p]
        if p >= 0:
            q = after[p][c]
            if longest[q] == longest[p] + 1:
                link[state] = q
            else:
                copy = len(after)
                after.append(dict(after[q]))
                longest.append(longest[p] + 1)
                link.append(link[q])
                while p >= 0 and after[p].get(c) == q:
                    after[p][c] = copy
                    p = link[p]
                link[q] = link[state] = copy
        last = state
    table = np.full((len(after), alphabet), -1, dtype=np.int32)
    for state, row in enumerate(after):
        for c, target in row.items():
            table[state, c] = target
    return table


def letter_code(k: int) -> tuple[int, int, int]:
    """Two leading symbols, or padding where fewer are needed, and the last symbol of letter ``k`` of a large alphabet."""
    first = GAP + 1 + LAST
    if k < LAST:
        return PADDING, PADDING, GAP + 1 + k
    lead, last = divmod(k - LAST, LAST)
    if lead < LEADING:
        return PADDING, first + lead, GAP + 1 + last
    high, low = divmod(lead - LEADING, LEADING)
    return first + high, first + low, GAP + 1 + last


class LanguageParser:
    """Phrase counts of documents against each language's sample.

    Every letter of the samples is told from all others. Tables stay narrow
    with large alphabets, whose later letters are two or three symbols long.
    """

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [lang for lang, _ in samples]
        letters = sorted({c for _, text in samples for c in text.lower() if c.isalpha()})
        single = len(letters) <= MOST_SINGLE
        self.alphabet = (len(letters) if single else LAST + LEADING) + 3
        self.is_letter = np.fromiter((chr(k).isalpha() for k in range(0x110000)), dtype=bool, count=0x110000)
        self.symbol = np.full(0x110000, GAP, dtype=np.uint8)
        self.symbol[self.is_letter] = self.alphabet - 1  # letters that no sample has
        self.leading = None if single else np.full((0x110000, 2), PADDING, dtype=np.uint8)
        for k, c in enumerate(letters):
            *leading, last = (k + 2,) if single else letter_code(k)
            for form in {c, c.upper()}:
                if len(form) == 1:
                    self.symbol[ord(form)] = last
                    if leading:
                        self.leading[ord(form)] = leading
        self.tables = [self._steps(self.symbols(text)[0]) for _, text in samples]
        self.bits = np.array([math.log2(len(text) + 2) for _, text in samples])

    def symbols(self, text: str) -> tuple[np.ndarray, int]:
        """The text's symbols with runs of other characters as one gap, and its number of letters."""
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
        found = self.symbol[codes]
        keep = found != GAP
        letters = int(np.count_nonzero(keep))
        if letters < len(found):
            keep[1:] |= found[:-1] != GAP
            keep[:1] = True
            codes, found = codes[keep], found[keep]
        if self.leading is not None:
            found = np.column_stack([self.leading[codes], found]).ravel()
            found = found[found != PADDING]
        return found, letters

    def _steps(self, sample: np.ndarray) -> np.ndarray:
        """For (state, symbol): twice the next state's row start, plus one if a phrase ended."""
        table = suffix_automaton(sample.tolist(), self.alphabet)
        restart = np.where(table[0] >= 0, table[0], 0)
        steps = np.where(table >= 0, table * self.alphabet * 2, restart * self.alphabet * 2 + 1)
        steps[:, PADDING] = np.arange(len(table)) * self.alphabet * 2
        return steps.astype(np.int32).ravel()

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases (text, language)."""
        blocks = np.array([-(-len(t) // BLOCK) for t in texts], dtype=np.int64)
        first = np.concatenate([[0], np.cumsum(blocks)])
        laid = np.zeros(int(first[-1]) * BLOCK, dtype=np.uint8)
        for at, text in zip(first * BLOCK, texts):
            laid[at : at + len(text)] = text
        columns = np.ascontiguousarray(laid.reshape(-1, BLOCK).T)
        out = np.zeros((len(texts), len(self.tables)))
        owner = np.repeat(np.arange(len(texts)), blocks)
        for k, table in enumerate(self.tables):
            state = np.zeros(columns.shape[1], dtype=np.int32)
            count = np.ones(columns.shape[1], dtype=np.int32)  # the phrase that the block's end cuts
            for column in columns:
                state >>= 1
                state += column
                state = table.take(state)
                count += state & 1
            out[:, k] = np.bincount(owner, count, len(texts))
        return out

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        parsed = [self.symbols(t or "") for t in texts]
        costs = self.phrases([s for s, _ in parsed]) * self.bits
        langs, scores = [], []
        for (_, letters), cost in zip(parsed, costs):
            if not letters or not len(cost):
                langs.append(UNDETERMINED)
                scores.append(0.0)
                continue
            best = int(np.argmin(cost))
            others = np.delete(cost, best)
            langs.append(self.languages[best])
            scores.append(float(1 - cost[best] / others.min()) if len(others) else 1.0)
        return langs, scores


@lru_cache(maxsize=1)
def language_parser(samples: tuple[tuple[str, str], ...]) -> LanguageParser:
    """The worker's automata, kept between tasks."""
    return LanguageParser(samples)


def _predicted(batches: Iterator[pa.RecordBatch], samples: dict[str, str], text: str) -> Iterator[tuple[pa.RecordBatch, list[str], list[float]]]:
    """The rows in portions, each with its predictions."""
    parser = language_parser(tuple(sorted(samples.items())))
    for batch in batches:
        texts = batch.column(text)
        at = 0
        while at < batch.num_rows:
            end, characters = at, 0
            while end < batch.num_rows and characters < BATCH_CHARACTERS:
                characters += len(texts[end].as_py() or "") + BLOCK
                end += 1
            part = batch.slice(at, end - at)
            yield part, *parser.predict(part.column(text).to_pylist())
            at = end


def identify_language(docs: DataFrame, samples: dict[str, str]) -> DataFrame:
    """``docs`` rows as (doc_id, lang_pred, score).

    The score is the share of description length that the best language saves
    over the next. Texts without a letter, and all texts where no language was
    learned, are ``und`` with score 0; equal costs go to the first language by
    name.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, langs, scores in _predicted(batches, samples, "text"):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def documents_in_known_languages(docs: DataFrame, samples: dict[str, str]) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text has a language.

    Only ``und`` texts go: null ones and those without a letter. Where no
    language was learned nothing can be told, and all rows stay.
    """
    if not samples:
        return docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, langs, _ in _predicted(batches, samples, "text"):
            yield part.filter(pa.array([lang != UNDETERMINED for lang in langs], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str = "doc_id"):
    """The quarter of the documents that no sample may come from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def documents_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, base_dir, "documents")
    samples = language_sample(docs.where(~held_out()))
    return identify_language(docs, samples).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
