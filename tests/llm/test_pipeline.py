"""Each stage drops what it should, keeps clean documents, and all run on odd tables."""

import os

import corpus_pipeline
from test_toxicity import made_up
import random


def test_stages_on_made_up_documents(spark, odd_docs, tmp_path):
    texts, labels = made_up(random.Random(9), 400)
    secret = "token = \"" + "0123456789abcdef" * 2 + "\""  # made up
    clean = " ".join(f"plain{i}" for i in range(80))
    passage = " ".join(f"question{i}" for i in range(30))
    own = [(1000, clean), (1001, clean + " more"), (1002, f"some {passage} words"), (1003, f"here {secret} stands"), (1004, None), (1005, "")]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in [*enumerate(texts), *own]]
    spark.createDataFrame(rows, odd_docs.schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        if i < 4:
            assert docs.columns == odd_docs.columns
            seen[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    toxic = {i for i, y in enumerate(labels) if y}
    assert len(toxic & set(seen["toxicity"])) <= 0.05 * len(toxic)
    assert 1000 in seen["near duplicates"] and 1001 not in seen["near duplicates"]
    assert set(seen["near duplicates"]) - set(seen["benchmark leaks"]) == {1002}
    assert seen["secrets"][1003] == "here [SECRET]\" stands" and seen["secrets"][1000] == clean and seen["secrets"][1004] is None
    assert {r["doc_id"] for r in docs.collect()} == set(seen["secrets"])


def test_whole_run_on_nulls_and_repeated_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert corpus_pipeline.run(spark, folder).columns == ["doc_id", "n_tokens", "ids"]


def test_columns_named_like_results_stay(spark):
    docs = spark.createDataFrame([(1, "a", "mine", 5)], "doc_id long, text string, score string, hits int")
    out = corpus_pipeline._keeping_columns(docs, ["score", "hits"], lambda d: d.selectExpr("*", "0.5 score", "9 hits"))
    assert out.columns == docs.columns and out.collect() == docs.collect()
