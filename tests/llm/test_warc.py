"""Archives give back every page; the index finds each of them."""

import hashlib

from charloom.llm import warc


def make_pages(odd_texts):
    # Made-up pages; some addresses and payloads repeat.
    urls = ["https://www.Example.com/a?b=1#c", "http://example.com/a?b=1", None, "", "not a url", "http://ex ample/\n x", "https://ü.example/ñ\t1", "http://[bad", "http://h:99999/"]
    texts = [*odd_texts, "p" * 99, "p" * 99, "q" * 100, "q" * 100, "é" * 50, "é" * 50, "line\r\n\r\nline" * 20]
    return [(1000 - i, urls[i % len(urls)], t, "x") for i, t in enumerate(texts)] + [(5000 + i, f"http://site{i % 40}.example.net/{i}", f"page {i % 90} " * 30, "x") for i in range(500)]


def test_round_trip(spark, odd_texts, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_RECORDS", 7)
    rows = make_pages(odd_texts)
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3), str(tmp_path))
    groups = {}
    for i, _, t, _ in rows:
        groups.setdefault(t or "", []).append(i)
    got = {r["page_id"]: r for r in warc.read_archives(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for i, _, t, _ in rows:
        payload, first = (t or "").encode(), min(groups[t or ""])
        revisit = len(payload) >= 100 and first != i
        r = got[i]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", first) if revisit else ("response", None))
        assert r["payload"] == (None if revisit else payload)
    index = warc.CaptureIndex(spark, str(tmp_path))
    for i, url, _, _ in rows[::9]:
        ids = sorted(j for j, u, _, _ in rows if warc.capture_key(u) == warc.capture_key(url))
        assert [int(f["WARC-Record-ID"][10:-1]) for f, _ in index.find(url)] == ids
    assert index.find("http://nowhere.example/") == []


def test_repeats_null_ids_and_an_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "z" * 200), (1, "u", "z" * 200), (None, None, "z" * 200), (2, None, None)], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"))
    got = sorted((str(r["page_id"]), r["record_type"]) for r in warc.read_archives(spark, str(tmp_path / "a")).collect())
    assert got == [("1", "response"), ("1", "response"), ("2", "response"), ("None", "response")]
    warc.write_archives(pages.limit(0), str(tmp_path / "b"))
    assert warc.read_archives(spark, str(tmp_path / "b")).count() == 0
