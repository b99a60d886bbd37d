"""WARC archives of web pages with a two-level capture index.

Pages are written in the order of their reversed-host keys, one gzip member per
record. The index has the same order: lines of `key, page_id, file, offset,
length` in compressed blocks, and a sparse directory with the first key of each
block. A look-up searches the directory by halves, reads one block, searches that
and reads the one record. As archives and index share their order, a block's
records lie side by side, and reading everything back takes one range per block.

A folder holds `part-NNNNN.warc.gz`, `part-NNNNN.index` and `directory` (a table).
"""

from __future__ import annotations

import hashlib
import re
import zlib
from bisect import bisect_left, bisect_right
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charloom.llm.texts import slices
from charloom.session import new_scratch_dir
from charloom.sources.plain_files import new_file, read_range
from charloom.sources.tables import read_table

#: Smaller payloads are always stored.
REVISIT_BYTES = 100
#: An index block ends at so many records or archive bytes.
BLOCK_RECORDS, BLOCK_BYTES = 3000, 4 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def capture_key(url: str | None) -> str:
    """`com,example)/path?query` of https://www.Example.com/path?query#part: the host
    reversed without www, then port, path and query. An address without a host keeps its order."""
    url = re.sub(r"[\x00-\x20\x7f]+", "%20", (url or "").strip())
    try:
        parts = urlsplit(url)
        host, port = (parts.hostname or ""), parts.port
    except ValueError:
        return url
    if not host:
        return url
    host = ",".join(reversed(re.sub(r"^www\d*\.", "", host).split(".")))
    return f"{host}{f':{port}' if port else ''}){parts.path or '/'}{f'?{parts.query}' if parts.query else ''}"


def _record(page_id, url, digest: str, size: int, payload: bytes | None, refers_to, captured: str) -> bytes:
    """A gzip member: a response if there is a payload, else a revisit of another record."""
    name = lambda i: f"<urn:page:{'none' if i is None else i}>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    block = http + (payload or b"")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if payload is None else 'response'}", f"WARC-Record-ID: {name(page_id)}",
            f"WARC-Date: {captured}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(block)}"]
    if url:
        head.insert(3, "WARC-Target-URI: " + quote(url, safe="%/:=&?~#+!$,;'@()*[]"))
    if payload is None:
        head += [f"WARC-Refers-To: {name(refers_to)}", f"WARC-Profile: {PROFILE}"]
    return zlib_member("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def zlib_member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields, and the payload behind the HTTP headers (none for a revisit);
    `http-length` is the full payload's length."""
    data = zlib.decompress(member, 31)
    head, rest = data.split(b"\r\n\r\n", 1)
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, payload = rest[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    fields["http-length"] = re.search(rb"Content-Length: (\d+)", http)[1].decode()
    return fields, payload


def _responses(captured: str):
    """Compress first: what is shuffled from here on is the finished record."""
    def run(batches):
        for piece in (p for b in batches for p in slices(b, 2)):
            ids, urls, texts, digests = (c.to_pylist() for c in piece.columns)
            payloads = [t.encode() for t in texts]
            records = [_record(i, u, d, len(p), p, None, captured) for i, u, d, p in zip(ids, urls, digests, payloads)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([capture_key(u) for u in urls], pa.string()), *piece.select(["page_id", "url", "digest"]).columns,
                 pa.array([len(p) for p in payloads], pa.int64()), pa.array(records, pa.binary())],
                ["key", "page_id", "url", "digest", "size", "record"])

    return run


def _write(folder: str, captured: str):
    def run(batches):
        from pyspark import TaskContext

        rows = (r for b in batches for r in b.to_pylist())
        row = next(rows, None)
        if row is None:
            return
        name = f"part-{TaskContext.get().partitionId():05d}"
        directory, lines, at, index_at, block_at = [], [], 0, 0, 0
        with new_file(f"{folder}/{name}.warc.gz") as archive, new_file(f"{folder}/{name}.index") as index:
            while row is not None:
                record = row["record"] or _record(row["page_id"], row["url"], row["digest"], row["size"], None, row["refers_to"], captured)
                archive.write(record)
                lines.append(f"{row['key']}\t{'' if row['page_id'] is None else row['page_id']}\t{name}.warc.gz\t{at}\t{len(record)}")
                at += len(record)
                row = next(rows, None)
                if row is None or len(lines) >= BLOCK_RECORDS or at - block_at >= BLOCK_BYTES:
                    block = zlib_member("\n".join(lines).encode())
                    index.write(block)
                    directory.append({"first_key": lines[0].split("\t")[0], "file": f"{name}.index", "offset": index_at,
                                      "length": len(block), "records": len(lines)})
                    index_at, block_at, lines = index_at + len(block), at, []
        yield pa.RecordBatch.from_pylist(directory, pa.schema(
            [("first_key", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("records", pa.int64())]))

    return run


def write_archives(pages: DataFrame, folder: str, captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page (`page_id, url, html`) below `folder`; returns the directory.

    Of pages with equal payloads of at least REVISIT_BYTES, the one with the
    smallest page_id is a response and the others revisit it; pages that repeat
    that page_id, and pages without one, are responses too. Null html is an empty
    payload. Other columns are ignored."""
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    first = (pages.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    pages = pages.mapInArrow(_responses(captured), "key string, page_id long, url string, digest string, size long, record binary")
    pages = pages.join(first, "digest", "left").withColumn("refers_to", F.expr("if(first < page_id, first, null)")).select(
        "key", "page_id", "url", "digest", "size", F.expr("if(refers_to is null, record, null)").alias("record"), "refers_to")
    order = ["key", "page_id", "digest"]
    pages.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _write(folder, captured), "first_key string, file string, offset long, length long, records long").write.parquet(f"{folder}/directory")
    return pages.sparkSession.read.parquet(f"{folder}/directory")


def _block_lines(folder: str, block) -> list[list[str]]:
    data = zlib.decompress(read_range(f"{folder}/{block['file']}", block["offset"], block["length"]), 31)
    return [x.split("\t") for x in data.decode().split("\n")]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record, read through the index: `page_id, url, record_type, refers_to,
    payload_bytes, payload_digest` (of the full payload) and `payload` (null for a revisit)."""
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    schema = pa.schema(list(zip(names, [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()])))
    page = lambda x: None if not x or x.endswith(":none>") else int(x.rsplit(":", 1)[1][:-1])

    def run(batches):
        for block in (r for b in batches for r in b.to_pylist()):
            lines = _block_lines(folder, block)
            start, end = int(lines[0][3]), int(lines[-1][3]) + int(lines[-1][4])
            data = memoryview(read_range(f"{folder}/{lines[0][2]}", start, end - start))
            out, size = [], 0
            for _, _, _, offset, length in lines:
                fields, payload = parse_record(data[int(offset) - start:int(offset) - start + int(length)])
                stored = fields["WARC-Type"] == "response"
                digest = hashlib.sha256(payload).hexdigest() if stored else fields["WARC-Payload-Digest"].split(":")[1]
                out.append((page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"], page(fields.get("WARC-Refers-To")),
                            len(payload) if stored else int(fields["http-length"]), digest, payload if stored else None))
                size += len(payload)
                if size > BLOCK_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)
                    out, size = [], 0
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)

    blocks = spark.read.parquet(f"{folder}/directory")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return blocks.repartition(parts, "file", "offset").mapInArrow(
        run, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")


class CaptureIndex:
    """Look-ups of single addresses. Holds the directory: one row per index block."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.blocks = sorted(spark.read.parquet(f"{folder}/directory").collect(), key=lambda b: (b["first_key"].encode(), b["file"], b["offset"]))
        self.keys = [b["first_key"].encode() for b in self.blocks]

    def find(self, url: str) -> list[tuple[dict[str, str], bytes]]:
        """The records of an address, in the order of their page ids."""
        key = capture_key(url)
        found = []
        for block in self.blocks[max(0, bisect_left(self.keys, key.encode()) - 1):bisect_right(self.keys, key.encode())]:
            lines = _block_lines(self.folder, block)
            names = [x[0].encode() for x in lines]
            for _, _, file, offset, length in lines[bisect_left(names, key.encode()):bisect_right(names, key.encode())]:
                found.append(parse_record(read_range(f"{self.folder}/{file}", int(offset), int(length))))
        return found


def archive_round_trip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write `pages` as WARC archives and describe each record as read back."""
    out_dir = out_dir or new_scratch_dir(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), out_dir)
    return read_archives(spark, out_dir).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
