"""Token ids of whole texts with a tokenizer file, fast enough for a corpus.

A tokenizer that never merges across white space gives a text the ids of its
white-space separated words one after the other. Words repeat, so each worker
keeps the ids of recent words in a bounded cache. Any other tokenizer encodes
texts as a whole; a probe text tells which kind it is.
"""

from __future__ import annotations

import array
import os
import re
from functools import lru_cache

from tokenizers import Tokenizer

#: Words kept per worker; about 200 bytes each.
CACHED_WORDS = 400_000

#: A word of Latin-1 letters, then ASCII marks other than an apostrophe: two tokenizer pieces at most.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")

#: Tells tokenizers apart that do not treat a text word by word, or not by the rules above.
PROBE = "It's a Probe, of  CASE\nand über-long naïve words!! 12 3.5 (x) don't $$$ e\u0301 end."


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's JSON; by default the lower-case word tokenizer in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def _byte_characters() -> dict[int, str]:
    """Byte-level BPE's printable stand-in for each byte: itself if printable, else the next character from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return {b: chr(b) if b in printable else chr(next(spare)) for b in range(256)}


class _Cache(dict):
    """A dict that computes missing values. When full it drops what was not used since it last was."""

    def __init__(self, compute, limit: int):
        super().__init__()
        self.compute, self.half, self.older = compute, max(1, limit // 2), {}

    def __missing__(self, key: str) -> bytes:
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        self[key] = value
        return value


class WordTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, tokenizer_json: str, cached_words: int = CACHED_WORDS):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.byte_characters = _byte_characters()
        self.letters = _Cache(self._letters, cached_words)
        self.words = _Cache(self._word, cached_words)
        self.by_word = True
        self.by_word = self.encode(PROBE) == self._direct(PROBE)

    def _direct(self, text: str) -> bytes:
        return array.array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, letters: str) -> bytes:
        mapped = letters.encode().decode("latin-1").translate(self.byte_characters)
        return array.array("I", [t.id for t in self.tokenizer.model.tokenize(mapped)]).tobytes()

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        plain = PLAIN_WORD.fullmatch(text)
        if not plain:
            return self._direct(text)
        letters, marks = plain.groups()
        return self.letters[letters.lower()] + (self.words[marks.encode()] if marks else b"")

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return self._direct(text)
        # bytes part at ASCII white space only, and lower-case words come up again more often
        return b"".join(map(self.words.__getitem__, text.encode().lower().split()))


@lru_cache(maxsize=1)
def word_tokenizer(tokenizer_json: str) -> WordTokenizer:
    """The worker's tokenizer, kept between tasks."""
    return WordTokenizer(tokenizer_json)
