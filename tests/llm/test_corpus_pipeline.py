"""Stages of the corpus pipeline on small made-up rows."""

import random

import corpus_pipeline
from logsentry.session import scratch_path


def test_one_of_each_group_of_copies_stays(spark):
    rng = random.Random(4)
    a, b, c, d = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(4))
    # Two different texts lack an id; one row is there twice.
    rows = [(3, a, 1), (1, a, 2), (2, b, 3), (2, b, 3), (None, c, 4), (None, d, 5), (None, b, 6), (None, c, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, mark int")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[2]) == [(1, a, 2), (2, b, 3), (None, c, 4), (None, d, 5)]


def test_all_stages_keep_columns_whatever_their_names(spark):
    rng = random.Random(6)
    text = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passage, item = text(40), text(20)
    texts = {1: text(80) + " " + passage, 2: text(90) + " " + passage, 3: text(70), 5: text(60) + " " + item, 6: "too short", 7: None, 8: text(100)}
    texts[4] = texts[3]
    rows = [(i, t, "ab"[i % 2], len(t or ""), -i, -i, -i, -i) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, copy int, size int, n_words int, kept int")
    folder = scratch_path(spark, "made-up-corpus")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*docs.columns, "copy_"]
    found = {r["doc_id"]: r for r in out.collect()}
    # 4 copies 3, 5 holds a benchmark item, 6 and 7 are too short.
    assert set(found) <= {1, 2, 3, 8} and len(found) >= 3
    for i, row in found.items():
        assert row["text"] == (texts[i].replace(" " + passage, "") if i == 2 else texts[i])
        assert (row["n_chars"], row["copy"], row["size"], row["n_words"], row["kept"]) == (len(row["text"]), -i, -i, -i, -i)
