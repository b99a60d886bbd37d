"""Folder export and book windows on small made-up files, against the standard codecs."""

from __future__ import annotations

import lzma

from charloom.plans import folders


def test_folder_export_writes_one_text_per_split_with_vocabulary_and_quarantine(spark, tmp_path):
    landing, out = tmp_path / "landing", tmp_path / "out"
    (landing / "tmp").mkdir(parents=True)
    texts = {f"s{i:02d}.xz": f"shard {i}\r\nünd\rmore" for i in range(16)} | {"_first.xz": "﻿A", "s99.xz": ""}
    for name, text in texts.items():
        (landing / name).write_bytes(lzma.compress(text.encode()))
    for name, data in {"s03.xz": b"", "s15b.xz": lzma.compress(b"\xff"), "x.txt": b"no", "x.XZ": b"no", "tmp/y.xz": b"no"}.items():
        (landing / name).write_bytes(data)
    names = sorted(n for n in (f.name for f in landing.iterdir()) if n.endswith(".xz"))
    for _ in range(2):  # a second run replaces the first
        rows = {r.path: r for r in folders.export_folder_text(spark, str(landing), str(out)).collect()}
        bad = {r.path for r in spark.read.parquet(f"{out}/quarantine").collect()}
        assert bad == {"landing/s03.xz", "landing/s15b.xz"} and len(rows) == len(names) - 2
        files = spark.read.parquet(f"{out}/files").orderBy("file").collect()
        for split, own in (("train", names[:17]), ("val", names[17:])):
            whole = b"".join(open(f.file, "rb").read() for f in files if f.split == split)
            want = [(f"landing/{n}", texts[n].replace("\r\n", "\n").replace("\r", "\n")) for n in own if f"landing/{n}" not in bad]
            assert whole.decode() == "".join(t for _, t in want)
            for path, text in want:
                row = rows[path]
                assert (row.split, row.text) == (split, text)
                assert whole[row.byte_start:].startswith(text.encode())
    chars = b"".join(f.read_bytes() for f in sorted((out / "vocab").glob("part-*"))).decode()
    assert chars == "".join(c + "\n" for c in sorted(set("".join(r.text for r in rows.values()))))


def test_books_become_windows_within_each_book(spark, tmp_path):
    books = {f"landing/{i}.txt": (f"book {i} é\r\n" * (3 * i)).encode() + b"\xff" for i in range(10)}
    spark.createDataFrame(list(books.items()), "path string, content binary").write.parquet(f"{tmp_path}/text_files.parquet")
    got = folders.prepare_text_files(spark, str(tmp_path), str(tmp_path / "out"), block=16).collect()
    texts = {p: c.decode(errors="ignore").replace("\r", "") for p, c in books.items()}
    ids = {c: i for i, c in enumerate(sorted(set("".join(texts.values()))))}
    want = set()
    for i, (path, text) in enumerate(sorted(texts.items())):
        t = [ids[c] for c in text]
        want |= {("train" if i < 9 else "val", path, s, *t[s:s + 17]) for s in range(0, len(t) - 16, 16)}
    assert {(r.split, r.path, r.start, *r.x, r.y[-1]) for r in got} == want and len(got) == len(want)
    assert all(r.x[1:] == r.y[:-1] for r in got)
