"""Periodic runs against a search of every period, on words made up for the tests."""

import hashlib
import random
import re

import numpy as np

from alertscope.llm import periodic_runs as pr

SCHEMA = "doc_id long, text string, runs int, best string"


def plain_runs(words):
    """(start, length, smallest period) of all runs, one period after the other."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for at, equal in enumerate(same):
            if not equal:
                length = at - start + period
                shorter = any(words[start : at + period - q] == words[start + q : at + period] for q in range(1, period))
                if length >= max(24, 3 * period) and not shorter:
                    found.append((start, length, period))
                start = at + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def random_words(rng, n):
    words = [f"w{rng.randrange(rng.choice([1, 2, 3, 2000]))}" for _ in range(n)]
    for _ in range(rng.randint(0, 3) if n else 0):
        start = rng.randrange(n)
        period, end = rng.randint(1, max(1, (n - start) // 3)), rng.randint(start, n)
        for at in range(start, end):
            words[at] = words[start + (at - start) % period]
    return words


def test_same_as_plain_search(spark):
    rng = random.Random(11)
    texts = {k: random_words(rng, rng.randint(0, 170)) for k in range(1200)}
    spaces = [" ", "  ", "\n", " \t", "\x0b"]
    rows = [(k, "".join(w + rng.choice(spaces) for w in words), 1, "x") for k, words in texts.items()]
    found = {r["doc_id"]: r for r in pr.periodic_runs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sum(len(r["runs"]) for r in found.values()) > 300
    for k, words in texts.items():
        runs = plain_runs(words)
        assert [tuple(r) for r in found[k]["runs"]] == runs
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert found[k]["collapsed"] == " ".join(w for at, w in enumerate(words) if at not in dropped)


def test_digests_of_odd_rows(spark):
    texts = [None, "", " ", "a b " * 30, "x " * 23, "x " * 24 + "y " * 24, "a b " * 13 + "c"]
    rows = [(k, t, 0, "") for k, t in enumerate(texts)] + [(3, texts[3], 0, "")]
    got = sorted(tuple(r) for r in pr.run_digests(spark.createDataFrame(rows, SCHEMA)).collect())

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    none = (None,) * 4
    looped = (3, 1, 0, 30, 1, 30_000, digest("0,30,1\n"), digest("a b"))
    assert sorted(got, key=lambda r: r[0]) == [
        *((k, 0, *none, digest(""), digest("")) for k in range(3)),
        looped, looped,
        (4, 0, *none, digest(""), digest(" ".join("x" * 23))),
        (5, 2, 0, 24, 1, 24_000, digest("0,24,1\n24,24,1\n"), digest("x y")),
        (6, 1, 0, 26, 2, 13_000, digest("0,26,2\n"), digest("a b c")),
    ]
    assert pr.run_digests(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_texts():
    """Loops over a long text take no more squares than one run each."""
    loop = np.tile(np.arange(11, dtype=np.uint64), 40_000)
    assert pr.find_runs(loop) == [(0, len(loop), 11)]
    assert len(pr.find_runs(np.repeat(np.arange(9_000, dtype=np.uint64) + 5, 30))) == 9_000


def test_words_part_at_ascii_space_only():
    text = "a b c\x1cd\x85e\tf"
    assert [w.decode() for w in text.encode().split()] == re.findall(r"[^\x20\x09-\x0D]+", text)
