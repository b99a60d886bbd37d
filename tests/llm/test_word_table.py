"""Encoding by distinct words equals the tokenizer's, and decoding gives the text back."""

import os

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from charloom.llm.word_table import decode_documents, encode_documents
from test_token_files import MORE


def test_encode_and_decode(spark, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = odd_texts + MORE
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(4)
    got = decode_documents(encode_documents(docs, path), path).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["ids"] == ids
        assert r["text"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_ids_that_are_not_whole_characters_and_nulls(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    half = tokenizer.encode("日", add_special_tokens=False).ids[:1]
    got = decode_documents(spark.createDataFrame([(1, half), (2, None), (3, [])], "k int, ids array<int>"), path).collect()
    assert [r["text"] for r in sorted(got)] == [tokenizer.decode(half, skip_special_tokens=False), "", ""]


def test_empty_table(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert encode_documents(odd_docs.limit(0), path).count() == 0
    assert encode_documents(odd_docs.where(F.col("text").isNull()), path, ["doc_id"]).select(F.size("ids")).first()[0] == 0
