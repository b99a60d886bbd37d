"""Plain-Python versions of corpus steps, used as brute-force checks on the
small table folders: current documents, the exact split, joined split bytes."""

from __future__ import annotations

import math
import os

import duckdb


def current_docs(folder: str) -> list[tuple[int, str]]:
    """(doc_id, text) of the current corpus in doc_id order: per doc_id the
    row with the greatest (updated_at, ingested_at); deletes and null text
    dropped."""
    con = duckdb.connect()
    path = os.path.join(folder, "corpus_docs.parquet")
    rows = con.execute(f"SELECT doc_id, op, text, updated_at, ingested_at FROM read_parquet('{path}')").fetchall()
    best: dict[int, tuple] = {}
    for doc_id, op, text, upd, ing in rows:
        cur = best.get(doc_id)
        if cur is None or (upd, ing) > (cur[2], cur[3]):
            best[doc_id] = (op, text, upd, ing)
    return sorted((d, v[1]) for d, v in best.items() if v[0] != "delete" and v[1] is not None)


def split_of(docs: list[tuple[int, str]], fraction: float = 0.9) -> dict[int, str]:
    k = math.floor(len(docs) * fraction)
    return {d: ("train" if i < k else "val") for i, (d, _) in enumerate(docs)}


def joined_bytes(folder: str) -> dict[str, bytes]:
    """Each split's texts joined as UTF-8 in doc_id order, no separator."""
    docs = current_docs(folder)
    split = split_of(docs)
    out = {"train": bytearray(), "val": bytearray()}
    for d, text in docs:
        out[split[d]] += text.encode("utf-8")
    return {k: bytes(v) for k, v in out.items()}
