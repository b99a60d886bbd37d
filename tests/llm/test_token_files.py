"""Token files give back the tokenizer's own ids, in document order."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from charloom.llm.pieces import PieceEncoder
from charloom.llm.token_files import decode_ranks, encode_ranks, read_token_files, write_token_files

MORE = [" lead", "trail ", "two  spaces", "a\n b\n\nc  <|endoftext|> d <|endoftext|>", "é ́x    y 　z\xa0 q", "I'll don't we've",
        "A  <b>", "<|startoftext|>x", "日本 語  テスト", "ΑΣ Σ ΑΣ.", "İI ǅ", "x" * 3000, "\x85 \x1c a", "  ", " \n", "tab\t tab \t x"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_encode_as_whole_texts(odd_texts, name):
    import pyarrow as pa

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer, encoder = Tokenizer.from_file(path), PieceEncoder(path, remember=50)
    for texts in (odd_texts + MORE, MORE, [None, ""]):
        ids, sizes = encoder(pa.array(texts, pa.string()))
        parts = np.split(ids, np.cumsum(sizes))
        for t, own in zip(texts, parts):
            assert own.tolist() == tokenizer.encode(t or "", add_special_tokens=False).ids


def test_ranks_round_trip():
    ranks = np.array([0, 1, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    for n in range(len(ranks) + 1):
        control, data = encode_ranks(ranks[:n])
        assert decode_ranks(control, data, n).tolist() == ranks[:n].tolist()


def test_files_hold_every_document_in_order(spark, odd_texts, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [(i * 7 % 101, t, i) for i, t in enumerate(odd_texts + MORE)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(4)
    write_token_files(docs, str(tmp_path), path, end_id=2)
    got = {r["doc_id"]: r for r in read_token_files(spark, str(tmp_path)).collect()}
    start = 0
    for i, t, _ in sorted(rows, key=lambda r: r[0]):
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4")
        assert (got[i]["start"], got[i]["n_tokens"]) == (start, len(ids))
        assert zlib.crc32(bytes(got[i]["ids"])) == zlib.crc32(ids.tobytes())
        start += len(ids)
    assert len(got) == len(rows)


def test_null_ids_repeats_and_an_empty_table(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(None, "a b"), (3, None), (3, None), (3, "c")], "doc_id long, text string")
    write_token_files(docs, str(tmp_path / "a"), path, end_id=2)
    assert sorted((r["doc_id"] or -1, r["n_tokens"]) for r in read_token_files(spark, str(tmp_path / "a")).collect()) == [(-1, 3), (3, 1), (3, 1), (3, 2)]
    write_token_files(docs.limit(0), str(tmp_path / "b"), path, end_id=2)
    assert read_token_files(spark, str(tmp_path / "b")).count() == 0
