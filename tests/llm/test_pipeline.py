"""The whole corpus pipeline on made-up documents."""

import os
import random

import corpus_pipeline
import pytest


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="packing needs a vocabulary")
def test_each_stage_does_its_work(spark, scratch):
    rng = random.Random(1)
    english = "the cat sat on a mat and looked at other cats in our house with some interest while it was raining outside".split()
    prose = lambda n: " ".join(rng.choice(english) for _ in range(n))
    item = "If Anna buys 12 apples for 3 dollars each then how much does she pay when Anna gives away 12 apples"
    other = item.replace("Anna", "Maria").replace("12", "40").replace("3 dollars", "7 euros")
    rows = [(i, prose(80), "en") for i in range(300)]
    rows += [(400, rows[7][1], "en"), (401, f"{prose(40)}. {other}. {prose(40)}", "en"), (402, f"{prose(60)} mail x@y.example", "en")]
    rows += [(403, "xq zvw jxk qqz wvx " * 40, None), (404, None, None), (405, "", None)]
    docs = spark.createDataFrame([(*r, "web", len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept, seen = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns
        seen.append({r["doc_id"]: r["text"] for r in kept.collect()})
    assert seen[0].keys() == {r[0] for r in rows} - {403, 404, 405}
    assert seen[1].keys() == seen[0].keys() - {400} and seen[2].keys() == seen[1].keys() - {401}
    assert seen[3][402].endswith("mail <EMAIL>")
    packed = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == seen[3].keys()
