"""Byte-pair encoding by a table of distinct words, and decoding.

Tasks cut texts into words, number the distinct ones of a chunk of documents and
keep each chunk's text as word numbers. Words meet by hash range, where each is
encoded once however often it occurs; its ids go back to the chunks that have it
and are joined to the text by position. Only distinct words and small numbers are
shuffled, never texts, and a frequent word costs no more than a rare one.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from charloom.llm.pieces import Pieces, encode_pieces, join_ids, load_tokenizer, runs
from charloom.llm.texts import release_memory, released, slices, text_bytes
from charloom.sources.tables import read_table

#: Words that a task numbers at once. A larger chunk repeats fewer distinct words in
#: the shuffle, but takes more of a task's memory.
CHUNK_WORDS = 500_000


def _pack(values: np.ndarray) -> bytes:
    """Numbers below 2**32, compressed with bytes of one weight together."""
    planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel()


class _Chunk:
    """Some documents' words: either the distinct ones of each slice, or the text as hashes."""

    def __init__(self):
        self.kept, self.counts, self.hashes, self.firsts, self.words, self.size = [], [], [], [], [], 0

    def add(self, piece: pa.RecordBatch, distinct: bool) -> None:
        words = Pieces(piece.column(1))
        self.size += len(words.hash)
        if distinct:
            first, _ = words.distinct()
            self.firsts.append(words.hash[first])
            self.words.append(pa.array(words.strings(first), pa.string()))
        else:
            self.kept.append(piece.column(0))
            self.counts.append(words.counts())
            self.hashes.append(words.hash)

    def numbered(self) -> tuple[np.ndarray, np.ndarray]:
        """The number of each distinct word, in the order of their hashes (frequent words have small ones), and the text as numbers."""
        known, same, times = np.unique(np.concatenate(self.hashes), return_inverse=True, return_counts=True)
        number = np.empty(len(known), np.uint32)
        number[np.argsort(-times, kind="stable")] = np.arange(len(known))
        return number, number[same]


def _chunks(batches, distinct: bool):
    from pyspark import TaskContext

    number, chunk, empty = TaskContext.get().partitionId() << 32, _Chunk(), True
    for batch in batches:
        for piece in slices(batch, 1):
            chunk.add(piece, distinct)
            empty = False
            if chunk.size >= CHUNK_WORDS:
                yield number, chunk
                number, chunk, empty = number + 1, _Chunk(), True
    if not empty:
        yield number, chunk
    release_memory()


def _distinct_words(bits: int):
    """Each chunk's distinct words in the order of their hashes, a row for each hash range."""
    def run(batches):
        for name, chunk in _chunks(batches, True):
            hashes, at = np.unique(np.concatenate(chunk.firsts), return_index=True)
            data, offsets = text_bytes(pa.concat_arrays(chunk.words).take(pa.array(at)))
            data, lengths = data.tobytes(), np.diff(offsets)
            cut = np.searchsorted(hashes >> np.uint64(64 - bits), np.arange((1 << bits) + 1))
            full = np.flatnonzero(np.diff(cut))
            ranges = list(zip(cut[full], cut[full + 1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(full.astype(np.int32)), pa.array(np.full(len(full), name)),
                 pa.array([pa.compress(data[offsets[a]:offsets[b]], "zstd", asbytes=True) for a, b in ranges], pa.binary()),
                 pa.array([_pack(lengths[a:b]) for a, b in ranges], pa.binary())],
                ["bucket", "chunk", "words", "lengths"])

    return run


def _positions(batches):
    for name, chunk in _chunks(batches, False):
        number, text = chunk.numbered()
        yield pa.RecordBatch.from_arrays(
            [pa.array([name]), pa.ListArray.from_arrays([0, sum(map(len, chunk.kept))], pa.concat_arrays(chunk.kept)),
             pa.array([np.concatenate(chunk.counts)], pa.list_(pa.int64())), pa.array([_pack(number)], pa.binary()),
             pa.array([_pack(text)], pa.binary())],
            ["chunk", "kept", "counts", "numbers", "text"])


def _encode_words(tokenizer_file: str):
    def run(table: pa.Table) -> pa.Table:
        """Of one hash range: encode each distinct word once, and give every chunk the ids of its words."""
        lengths = [_unpack(x.as_py()) for x in table.column("lengths")]
        offsets = np.append(0, np.cumsum(np.concatenate(lengths), dtype=np.int64))
        ends = np.cumsum([0, *map(len, lengths)])
        data = b"".join(pa.decompress(x.as_py(), int(n.sum()), "zstd", asbytes=True) for x, n in zip(table.column("words"), lengths))
        words = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
        flat, sizes = encode_pieces(load_tokenizer(tokenizer_file), words.dictionary.to_pylist())
        at, same = np.append(0, np.cumsum(sizes)), np.asarray(words.indices)
        ids, sizes = zip(*(join_ids(flat, at, same[a:b]) for a, b in zip(ends[:-1], ends[1:])))
        return pa.table({"chunk": table.column("chunk"), "bucket": table.column("bucket"),
                         "ids": pa.array(map(_pack, ids), pa.binary()), "sizes": pa.array(map(_pack, sizes), pa.binary())})

    return run


def _join_positions(text: pa.Table, words: pa.Table) -> pa.Table:
    """Of one chunk: put each word's ids where the word stands."""
    words = words.sort_by("bucket")  # hash ranges in order: all words in the order of their hashes
    read = lambda c: np.concatenate([np.empty(0, np.uint32), *(_unpack(x.as_py()) for x in words.column(c))])
    kept = text.column("kept").combine_chunks().values
    counts = np.asarray(text.column("counts").combine_chunks().values)
    order, sizes = np.argsort(_unpack(text.column("numbers")[0].as_py())), read("sizes").astype(np.int64)
    begin = np.cumsum(sizes) - sizes
    at = _unpack(text.column("text")[0].as_py())
    ids, lengths = join_ids(read("ids")[runs(begin[order], sizes[order])], np.append(0, np.cumsum(sizes[order])), at)
    ends = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(counts))]
    return pa.table({"kept": kept, "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))})


def encode_documents(docs: DataFrame, tokenizer_file: str, keep: list[str] | None = None) -> DataFrame:
    """Add `ids` (array<int>), the tokenizer's ids of each whole text.

    `keep` names the columns to keep, all by default; one named ids is replaced.
    Null and empty texts have no ids; repeated rows are encoded row by row. `docs`
    should be a stored table: it is read twice, and both times its rows must come
    in the same order."""
    spark = docs.sparkSession
    kept = [c for c in (docs.columns if keep is None else keep) if c != "ids"]
    source = docs.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in kept]).alias("kept"), F.col("text").cast("string"))
    bits = max(6, (2 * int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())
    words = source.mapInArrow(
        _distinct_words(bits), "bucket int, chunk long, words binary, lengths binary")
    encode = _encode_words(tokenizer_file)
    encoded = words.groupBy("bucket").applyInArrow(lambda table: released(encode(table)), "chunk long, bucket int, ids binary, sizes binary")
    kind = source.schema["kept"].dataType
    text = source.mapInArrow(_positions, T.StructType().add("chunk", "long").add("kept", T.ArrayType(kind)).add(
        "counts", T.ArrayType(T.LongType())).add("numbers", "binary").add("text", "binary"))
    joined = text.groupBy("chunk").cogroup(encoded.groupBy("chunk")).applyInArrow(
        lambda text, words: released(_join_positions(text, words)), T.StructType().add("kept", kind).add("ids", T.ArrayType(T.IntegerType())))
    return joined.select(*[F.col(f"kept.`{c}`") for c in kept], "ids")


def piece_table(tokenizer_file: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of each id's piece, joined, and their offsets. Byte-level
    vocabularies write a byte as a character: printable ones as themselves, the
    rest as the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    vocabulary = load_tokenizer(tokenizer_file).get_vocab(with_added_tokens=True)
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for piece, i in vocabulary.items():
        pieces[i] = bytes(byte[c] for c in piece) if all(c in byte for c in piece) else piece.encode()
    return np.frombuffer(b"".join(pieces), np.uint8), np.cumsum([0, *map(len, pieces)])


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add `text` (in place of any such column), decoded from `ids` with special
    tokens kept. Null ids give an empty text; bytes that aren't UTF-8 become
    U+FFFD; an id outside the vocabulary fails."""
    kept = [c for c in encoded.columns if c != "text"]
    at = kept.index("ids")
    schema = T.StructType([encoded.schema[c] for c in kept]).add("text", "string")

    def run(batches):
        data, offsets = piece_table(tokenizer_file)
        for whole in batches:
            for a in range(0, whole.num_rows, 256):
                batch = whole.slice(a, 256)
                ids = batch.column(at)
                flat, sizes = np.asarray(ids.flatten()), np.asarray(ids.value_lengths().fill_null(0))
                joined, lengths = join_ids(data, offsets, flat)
                ends = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(sizes))].tolist()
                joined = joined.tobytes()
                texts = pa.array([joined[x:y].decode("utf-8", "replace") for x, y in zip(ends[:-1], ends[1:])], pa.string())
                yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*kept, "text"])
        release_memory()

    return encoded.select(*[f"`{c}`" for c in kept]).mapInArrow(run, schema)


def encoding_round_trip(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode `documents`; digests of the ids and of the decoded text."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode_documents(read_table(spark, folder, "documents"), tokenizer_file, ["doc_id"])
    return decode_documents(encoded, tokenizer_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
