"""Exact copies, near copies and repeated strings, against brute force on rows built here.

All texts, ids and extra columns are made up for the tests.
"""

import hashlib
import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from alertscope.llm import jaccard_join
from alertscope.llm.components import connected_components
from alertscope.llm.exact_dedup import exact_duplicates
from alertscope.llm.jaccard_join import linked_documents
from alertscope.llm.repeated_text import removed_runs, remove_repeated_text

SCHEMA = "doc_id long, text string, keep_id string, component_id string, hash int"


def corpus(seed=1, groups=12, members=5):
    """Random texts with copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghijk é", k=rng.randint(1, 8))).strip() or "x" for _ in range(400)]
    passage = " ".join(rng.choices(words, k=40))
    texts = [None, "", "   ", "one", "One  two", "a" * 500, "ab" * 300, "no repeats in this short line"]
    for _ in range(groups):
        base = rng.choices(words, k=rng.randint(20, 200))
        for _ in range(members):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 3, 10])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy) + (" " + passage if rng.random() < 0.5 else ""))
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "clash", "clash", 0) for i, t in rows], SCHEMA)


def test_exact_duplicates_also_with_colliding_hashes(spark):
    rows = corpus()
    by_text = {}
    for i, t in rows:
        by_text.setdefault(t or "", []).append(i)
    for keep, pick in (("smallest", min), ("largest", max)):
        for hash_of in (None, lambda text: F.lit(b"same")):
            found = exact_duplicates(frame(spark, rows), keep, *([hash_of] if hash_of else [])).collect()
            assert len(found) == len(rows)
            texts = dict(rows)
            for r in found:
                group = by_text[texts[r["doc_id"]] or ""]
                assert (r["keep_id"], r["group_size"], r["kept"]) == (pick(group), len(group), r["doc_id"] == pick(group))
                assert r["text_sha256"] == hashlib.sha256((texts[r["doc_id"]] or "").encode()).hexdigest()


def shingles(text, words):
    found = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(found[k : k + words]) for k in range(len(found) - words + 1)} or ({tuple(found)} if found else set())


@pytest.mark.parametrize("block", [1000, 3])
def test_linked_documents_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block)
    rows = corpus(seed=block, members=8)
    sets = {i: shingles(t, 4) for i, t in rows}
    root = {i: i for i, _ in rows}

    def top(i):
        return i if root[i] == i else top(root[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    found = linked_documents(frame(spark, rows), 4, Fraction(85, 100)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), top(i)) for i in sets}
    assert len(found) == len(rows)


def test_pages_of_recurring_passages_meet_in_bounded_tasks(spark, monkeypatch):
    rng = random.Random(3)
    passages = [" ".join(f"{rng.choice('abcdefgh')}{rng.randrange(10**6)}" for _ in range(40)) for _ in range(60)]
    pages = [rng.sample(passages, 5) for _ in range(400)]
    texts, first = [" ".join(p) for p in pages], {}
    expected = [first.setdefault(frozenset(p), k) for k, p in enumerate(pages)]  # the order of passages changes few shingles
    texts += [t + " one more" for t in texts[:40]]
    search, block = jaccard_join._link_rows, 20

    def bounded(group, similarity):
        assert len(group) <= 6 * block, f"{len(group)} sets in one task"
        return search(group, similarity)

    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block)
    monkeypatch.setattr(jaccard_join, "_link_rows", bounded)
    found = {r["doc_id"]: r["component_id"] for r in linked_documents(frame(spark, list(enumerate(texts))), 4, Fraction(85, 100)).collect()}
    assert found == dict(enumerate(expected + expected[:40]))


def test_repeated_text_matches_brute_force(spark):
    rows, length = corpus(seed=5, groups=6), 100
    seen, expected = set(), {}
    for i, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - length + 1):
            if data[k : k + length] in seen:
                gone[k : k + length] = [True] * length
            seen.add(data[k : k + length])
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        expected[i] = len(data), sum(gone), spans, bytes(c for c, g in zip(data, gone) if not g)
    found = remove_repeated_text(frame(spark, rows)).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found} == expected
    # the same when common pieces are spread over many small shards
    docs = frame(spark, rows).select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    covered = {}
    for r in removed_runs(docs, shard_segments=2).collect():
        covered.setdefault(r["doc_id"], set()).update(range(r["start"], r["start"] + r["count"] + length - 1))
    assert {i: len(c) for i, c in covered.items()} == {i: e[1] for i, e in expected.items() if e[1]}


def test_repeated_text_of_rows_that_share_an_id(spark):
    rng = random.Random(9)
    one, two = ("".join(rng.choices("abcdefgh", k=400)) for _ in range(2))
    rows = [(1, one), (1, one), (2, one + two), (2, "short"), (None, two), (None, None)]
    found = remove_repeated_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = sorted(((r["doc_id"] or 0, r["n_bytes"], r["n_bytes"] - r["n_removed"]) for r in found))
    assert left == [(0, 0, 0), (0, 400, 0), (1, 400, 0), (1, 400, 400), (2, 5, 5), (2, 800, 400)]


def test_components_of_paths_and_stars(spark):
    edges = [(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {k: 0 for k in range(51)} | {k: 100 for k in range(100, 130)}


def test_empty_tables(spark):
    empty = frame(spark, [])
    assert exact_duplicates(empty).count() == linked_documents(empty).count() == remove_repeated_text(empty).count() == 0
