"""The quality classifier on texts made up for the tests: plain sentences are good, shouting is bad."""

import random

from alertscope.llm.quality import documents_quality, fit_quality, labelled_texts, score_quality

DOCS = "doc_id long, text string, lang string, score double"


def made_up(rng, good):
    words = ["the", "river", "was", "quiet", "before", "winter", "and", "nobody", "crossed", "its", "bridge", "again", "stone", "under"]
    line = " ".join(rng.choice(words) for _ in range(rng.randint(20, 120)))
    return line + "." if good else line.upper().replace(" ", "!! ")


def table(spark, rng, first, count):
    rows = [(k, made_up(rng, k % 3 > 0), None, 0.5) for k in range(first, first + count)]
    return spark.createDataFrame(rows, DOCS), {r[0]: r[0] % 3 > 0 for r in rows}


def test_held_out_texts(spark):
    rng = random.Random(5)
    docs, marks = table(spark, rng, 0, 400)
    labels = spark.createDataFrame([(k, int(good)) for k, good in marks.items()], "doc_id long, quality int")
    model = fit_quality(*labelled_texts(docs, labels))
    unseen, marks = table(spark, rng, 1000, 300)
    scores = {r["doc_id"]: r["score"] for r in score_quality(unseen, model).collect()}
    assert len(scores) == 300 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[k] >= 0.7) == good for k, good in marks.items()) >= 294


def test_odd_rows(spark):
    rng = random.Random(6)
    docs, marks = table(spark, rng, 0, 200)
    labels = [(k, int(good)) for k, good in marks.items()] + [(0, None), (1, 0), (None, 1), (999, 1), (2, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    good, bad = labelled_texts(docs.union(docs.limit(3)), labels)
    assert (len(good), len(bad)) == (132, 67)  # text 1 has both labels
    model = fit_quality(good, bad)
    rows = [(1, None, "", 0.0), (1, "", "", 0.0), (None, "word " * 200_000, "", 0.0), (3, "é", "", 0.0), (3, "é", "", 0.0)]
    scored = [tuple(r) for r in score_quality(spark.createDataFrame(rows, DOCS), model).collect()]
    assert [r[0] for r in scored] == [1, 1, None, 3, 3] and scored[0] == scored[1] and scored[3] == scored[4]
    assert score_quality(spark.createDataFrame([], DOCS), model).count() == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "One text.", "", 0.0)], DOCS)
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = fit_quality(*labelled_texts(docs, none))
    assert model is None and score_quality(docs, model).first()["score"] == 0.5


def test_labelled_documents(spark, data_dir):
    found = documents_quality(spark, f"{data_dir}/sf0.01").join(spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet"), "doc_id")
    unseen = found.where("held_out").collect()
    assert sum(r["predicted"] == r["quality"] for r in unseen) >= 0.93 * len(unseen)
