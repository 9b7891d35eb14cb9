"""The corpus pipeline on a few made-up documents."""

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    text = {lang: " ".join(f"{word}{k}" for k in "abcdefghijklmnopqrstuvwxyz" for word in words) for lang, words in {"xx": ["lo", "mi"], "yy": ["ung", "sch"]}.items()}
    leak = "the benchmark asks how many apples are left when three of the seven in the basket have been eaten"
    rows = [
        (1, text["xx"], "xx"), (2, text["xx"], "xx"), (3, text["yy"], "yy"), (4, text["yy"] + " end", None),
        (5, "123 456", "xx"), (6, None, None), (7, "lo mi ung " + leak, "yy"), (8, "lo short", "xx"),
    ]
    spark.createDataFrame([(*r, None, 0) for r in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1, 3, 8}


def test_rows_are_judged_by_their_own_text(spark, tmp_path):
    leak = "the benchmark asks how many apples are left when three of the seven in the basket have been eaten"
    long = " ".join(f"word{k}" for k in range(100))
    rows = [(3, "a"), (5, "a"), (5, "b"), (None, "c"), (None, "a"), (None, "d"), (None, "d"), (7, long), (5, long + " end"), (None, long + " more"), (None, leak), (8, "e")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def kept(stage, docs):
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "source"]
        return docs, sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str)

    short = [(3, "a"), (5, "b"), (8, "e"), (None, "c"), (None, "d")]
    docs, found = kept(corpus_pipeline.drop_exact_copies, docs)
    assert found == sorted([*short, *rows[7:11]], key=str)
    docs, found = kept(corpus_pipeline.drop_near_copies, docs)
    assert found == sorted([*short, (5, long + " end"), (None, leak)], key=str)
    docs, found = kept(corpus_pipeline.drop_benchmark_leaks, docs)
    assert found == sorted([*short, (5, long + " end")], key=str)
