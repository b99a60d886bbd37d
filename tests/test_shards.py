"""Shard listing, decompression, byte cleaning and the extraction job,
checked against the standard library's xz and UTF-8 codecs."""

from __future__ import annotations

import lzma
import math
import os

import duckdb
import pytest
from charloom.sources import shards as shard_src


def _current_files(folder: str) -> dict[str, bytes]:
    path = os.path.join(folder, "shard_files.parquet")
    rows = duckdb.connect().execute(
        f"SELECT path, content FROM read_parquet('{path}') QUALIFY row_number() OVER "
        f"(PARTITION BY path ORDER BY modification_time DESC) = 1").fetchall()
    return {p: bytes(c) for p, c in rows}


def _listed(path: str) -> bool:
    return path.startswith("landing/") and "/" not in path[len("landing/"):] and path.endswith(".xz")


def _decode(content: bytes):
    try:
        raw = lzma.decompress(content, format=lzma.FORMAT_XZ)
        return "ok", raw, raw.decode("utf-8").replace("\r\n", "\n").replace("\r", "\n")
    except (lzma.LZMAError, EOFError):
        return "bad_xz", None, None
    except UnicodeDecodeError:
        return "bad_utf8", raw, None


# Made-up byte strings: stray continuation bytes, a truncated sequence, an
# overlong form, an encoded surrogate, a real U+FFFD, a BOM and CRs.
ODD_BYTES = [
    b"plain\r\ntext\rend",
    b"\xef\xbb\xbfbom kept",
    b"bad \x80\xbf bytes \xc3",
    b"cut \xe2\x82 euro \xe2\x82\xac",
    b"overlong \xc0\xaf and surrogate \xed\xa0\x80 here",
    "real � stays".encode("utf-8"),
    b"",
    b"\xff\xfe\xfd",
    "emoji \U0001F600 and ­ soft".encode("utf-8") + b"\xf0\x9f\x98",
]


def test_clean_bytes_drops_invalid_sequences_and_every_cr(spark):
    df = spark.createDataFrame([(f"f{i}", bytearray(b)) for i, b in enumerate(ODD_BYTES)] + [("none", None)],
                               "path string, content binary")
    got = {r.path: r.text for r in shard_src.clean_bytes(df).collect()}
    want = {f"f{i}": b.decode("utf-8", errors="ignore").replace("\r", "") for i, b in enumerate(ODD_BYTES)}
    want["none"] = None
    assert got == want


def test_file_history_keeps_every_rewrite_once(spark):
    import datetime as dt

    # Made-up folder log: a good shard later rewritten truncated, a repeated
    # row, and files that are not listed shards.
    good = lzma.compress("old text\r\n".encode(), format=lzma.FORMAT_XZ)
    t0, t1 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    rows = [("landing/a.xz", t0, len(good), bytearray(good)), ("landing/a.xz", t0, len(good), bytearray(good)),
            ("landing/a.xz", t1, 5, bytearray(good[:5])), ("landing/b.XZ", t0, 1, bytearray(b"x")),
            ("landing/tmp/c.xz", t0, len(good), bytearray(good)), ("landing/_e.xz", t1, 0, bytearray())]
    log = spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")
    got = {(r.path, r.modification_time): (r.status, r.n_bytes, r.is_latest)
           for r in shard_src.file_history(log).collect()}
    assert got == {("landing/a.xz", t0): ("ok", 10, False), ("landing/a.xz", t1): ("bad_xz", None, True),
                   ("landing/_e.xz", t1): ("bad_xz", None, True)}


@pytest.mark.parametrize("copies", [0, 1])
@pytest.mark.parametrize("sent", [shard_src.SENT_VERSIONS, 0])
def test_newest_files_are_found_without_shuffling_replaced_ones(spark, monkeypatch, copies, sent):
    import datetime as dt

    # Made-up folder log: every third file was rewritten once, every sixth twice.
    monkeypatch.setattr(shard_src, "SENT_VERSIONS", sent)
    day = dt.datetime(2026, 3, 1)
    rows = [(f"landing/{i}.xz", day + dt.timedelta(v), f"{i} {v}") for i in range(60) for v in range(1 + (i % 3 == 0) + (i % 6 == 0))]
    log = spark.createDataFrame(rows + rows[:5] * copies, "path string, modification_time timestamp, content string")
    files = shard_src.current_files(log)
    assert sorted(r.content for r in files.collect()) == sorted({r[0]: r[2] for r in rows}.values())
    assert shard_src.current_files(log, all_versions=True).count() == len(rows)
    if sent and not copies:
        plan = files._jdf.queryExecution().optimizedPlan().toString()
        assert plan.splitlines()[0].startswith("Join LeftAnti")


def test_pieces_of_a_shard_decode_like_the_whole(monkeypatch):
    import io

    monkeypatch.setattr(shard_src, "PIECE_BYTES", 3)
    whole = "a\r\n\rü\r\r\n日本\U0001f600x\r".encode()
    packed = lzma.compress(whole)
    for content in (packed, packed + lzma.compress(b"\nmore"), packed[:-9], packed[:20], b"no xz", lzma.compress(b""),
                    lzma.compress(whole[:-4]), lzma.compress(b"abcd\xff" + whole), lzma.compress(b"\xff" * 99)[:-8]):
        status, raw, text = _decode(content)
        pieces = []
        found = shard_src.decode_stream(io.BytesIO(content), pieces.append)
        assert (found[0], found[2]) == (status, None if raw is None else len(raw))
        assert text is None or "".join(pieces) == text
        assert shard_src.decode_shard(content)[3] == text
    assert "at byte 4" in shard_src.decode_shard(lzma.compress(b"abcd\xff"))[1]


def test_a_large_shard_is_exported_in_little_memory(tmp_path):
    import tracemalloc

    from charloom.plans import folders

    (tmp_path / "big.xz").write_bytes(lzma.compress(b"tra la la\r\n" * 6_000_000, preset=0))
    tracemalloc.start()
    n_bytes, chars = folders._write_text(str(tmp_path / "big.xz"), str(tmp_path / "big.txt"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_bytes == os.path.getsize(tmp_path / "big.txt") == 60_000_000 and chars == set("tra l\n")
    assert peak < 20_000_000
