"""The corpus pipeline on made-up documents whose fate is known."""

import os
import random

import corpus_pipeline


def test_each_stage_takes_what_it_should(spark, tmp_path):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(3000)]
    prose = lambda n: " ".join(w + ("." if k % 12 == 11 else "") for k, w in enumerate(rng.choices(vocabulary, k=n)))
    question = " ".join(rng.choices(vocabulary, k=30))
    good = {i: prose(200) for i in range(40)}
    good = {i: t + "\nsubscribe to our letter now" for i, t in good.items()}
    texts = good | {100: good[3], 101: good[5].replace("subscribe", "written"), 102: "too short", 103: None, 104: "# $ % & * " * 40,
                    105: prose(100) + " " + question + " " + prose(100), 106: question}
    root = str(tmp_path)
    rows = [(i, t, "xx", "made-up", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([("q1", question), ("q2", None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")

    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = os.path.join(root, name)
        stage(spark, docs, root).write.parquet(path)
        after = spark.read.parquet(path)
        assert after.columns == docs.columns
        docs = after
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) == {*good, 105}
    assert not any("subscribe" in t for t in kept.values()) and question not in kept[105]
    packed = {r.doc_id for r in corpus_pipeline.run(spark, root).select("doc_id").distinct().collect()}
    assert packed == set(kept)
