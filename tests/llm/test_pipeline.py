"""The corpus pipeline on a few documents made for the test."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(8)
    words = "the house and that there with which this from have their about would other when people water".split()
    text = lambda: " ".join(rng.choice(words) for _ in range(80))
    clean, copied, item = text(), text(), text()
    rows = [(1, clean), (2, copied), (3, copied + " end"), (4, text() + " " + item), (5, clean[::-1] + " write to x@mail.example"), (6, None), (7, "123")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(got) == [1, 2, 5]
    assert got[1]["text"] == clean and got[5]["text"].endswith(" write to [EMAIL]") and len(got[5]["text"]) == got[5]["n_chars"]
    assert all(r["pieces"] for r in got.values())
