"""Removal of passages that an earlier document already has.

1. Phrases of 25 words are picked by winnowing, so that any shared run of 50 words
   holds a shared phrase. Those that several documents have are confirmed.
2. Documents are dealt out in shards, with their confirmed phrases and where each stands.
   Each shard compiles an Aho-Corasick automaton of the words of these phrases and streams
   the documents through it, which locates every occurrence. Each document passes one
   automaton, so the work grows with the corpus and an automaton with its shard.
3. The runs of 50 words around the occurrences are compared across documents; words
   covered by a run that also starts in a document with a smaller id are removed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charloom.llm.texts import NOT_SPACE, Words, map_texts, ngrams, slices, winnow
from charloom.session import new_scratch_dir
from charloom.sources.tables import read_table

WINDOW, PHRASE = 50, 25
#: An automaton holds the first words of each phrase; a hash of all its words verifies what it finds.
OPENING = 8
#: Text bytes of one shard.
SHARD_BYTES = 1 << 19


def _phrases(texts: pa.Array) -> list:
    words = Words(texts, NOT_SPACE, fold=False)
    grams = ngrams(words.hash, PHRASE)
    at = winnow(grams, words.row[:len(grams)], words.row[PHRASE - 1:], WINDOW - PHRASE + 1)
    row, gram = words.row[at], grams[at].view(np.int64)
    # Each phrase once a text, where it stands first.
    order = np.lexsort((at, gram, row))
    fresh = np.ones(len(at), bool)
    fresh[1:] = (np.diff(row[order]) != 0) | (np.diff(gram[order].view(np.uint64)) != 0)
    at, row, gram = (x[order][fresh] for x in (at, row, gram))
    place = at - np.searchsorted(words.row, row)
    found = pa.StructArray.from_arrays([pa.array(gram), pa.array(place.astype(np.int32))], ["phrase", "at"])
    return [pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32()), found)]


def _occurrences(words: Words, phrases: np.ndarray, places: np.ndarray) -> np.ndarray:
    """First words of every occurrence of the phrases, found by the shard's automaton; `places`
    tells where each can be read."""
    import ahocorasick

    data = words.data.tobytes()
    text = lambda a, b: b" ".join(data[s:e] for s, e in zip(words.start[a:b].tolist(), words.end[a:b].tolist())).decode("latin-1")
    automaton = ahocorasick.Automaton()
    phrases, first = np.unique(phrases, return_index=True)
    for i in places[first].tolist():
        automaton.add_word(f" {text(i, i + OPENING)} ", OPENING)
    if not len(automaton):
        return np.empty(0, np.int64)
    automaton.make_automaton()
    found = []
    edges = np.searchsorted(words.row, np.arange(words.n_rows + 1))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if b - a >= PHRASE:
            # Where each word's closing space stands in the text that is streamed.
            spaces = np.cumsum(words.end[a:b] - words.start[a:b] + 1)
            ends = np.fromiter((end for end, _ in automaton.iter(f" {text(a, b)} ")), np.int64)
            found.append(a + np.searchsorted(spaces, ends) - OPENING + 1)
    at = np.unique(np.concatenate(found)) if found else np.empty(0, np.int64)
    grams = ngrams(words.hash, PHRASE)
    at = at[(at >= 0) & (at < len(grams))]
    at = at[words.row[at] == words.row[at + PHRASE - 1]]
    return at[np.isin(grams[at], phrases)]


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _locate(batches):
    for batch in batches:
        for piece in slices(batch, 2, SHARD_BYTES):
            words = Words(piece.column(2), NOT_SPACE, fold=False)
            edges = np.searchsorted(words.row, np.arange(piece.num_rows + 1))
            marks = piece.column(3).flatten()
            first = np.repeat(edges[:-1], np.asarray(piece.column(3).value_lengths().fill_null(0)))
            at = _occurrences(words, np.asarray(marks.field(0)).view(np.uint64), first + np.asarray(marks.field(1)))
            runs = ngrams(words.hash, WINDOW)
            near = np.zeros(len(runs) + 1, np.int64)
            np.add.at(near, np.clip(at - (WINDOW - PHRASE), 0, len(runs)), 1)
            np.add.at(near, np.minimum(at + 1, len(runs)), -1)
            start = np.flatnonzero((np.cumsum(near[:-1]) > 0) & (words.row[:len(runs)] == words.row[WINDOW - 1:])) if len(runs) else at[:0]
            cut = np.searchsorted(start, edges)
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), piece.column(1), pa.array(words.counts()),
                 pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array((start - edges[words.row[start]]).astype(np.int32))),
                 pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(runs[start].view(np.int64))),
                 pa.array([t if b > a else None for t, a, b in zip(piece.column(2).to_pylist(), cut[:-1], cut[1:])], pa.string()),
                 pa.array([None if b > a else _digest([words.data[s:e].tobytes() for s, e in zip(words.start[x:y].tolist(), words.end[x:y].tolist())])
                           for a, b, x, y in zip(cut[:-1], cut[1:], edges[:-1], edges[1:])], pa.string())],
                ["row_key", "doc_id", "n_words", "starts", "runs", "text", "kept_sha256"])


def _cover(batches):
    for batch in batches:
        for piece in slices(batch, 2):
            words = Words(piece.column(2), NOT_SPACE, fold=False)
            edges = np.searchsorted(words.row, np.arange(piece.num_rows + 1))
            removed, kept, known = [], [], piece.column(3).to_pylist()
            for i, starts in enumerate(piece.column(4)):
                if known[i] is not None:
                    removed.append(0)
                    kept.append(known[i])
                    continue
                a, b = edges[i], edges[i + 1]
                change = np.zeros(b - a + 1, np.int64)
                starts = np.asarray(starts.values) if starts.is_valid else np.empty(0, np.int64)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + WINDOW, -1)
                stay = a + np.flatnonzero(np.cumsum(change[:-1]) == 0)
                removed.append(int(b - a - len(stay)))
                kept.append(" ".join(words.data[s:e].tobytes().decode() for s, e in zip(words.start[stay].tolist(), words.end[stay].tolist())))
            texts = [None if k is not None else t for k, t in zip(known, kept)]
            digests = [k if k is not None else hashlib.sha256(t.encode()).hexdigest() for k, t in zip(known, kept)]
            yield pa.RecordBatch.from_arrays([piece.column(0), piece.column(1), pa.array(removed, pa.int64()), pa.array(digests), pa.array(texts, pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """`doc_id, n_words, n_removed, kept_sha256, kept_text` of each document.

    kept_text holds the words that stay, joined by one space, of documents that
    share phrases with others, and is null for the rest, which keep all words.
    Null and empty texts have no words. Rows that repeat a doc_id don't remove
    words from each other; a null doc_id is neither earlier nor later than others.
    Other columns are ignored."""
    spark = docs.sparkSession
    folder = new_scratch_dir(spark, "passages")
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    phrases = map_texts(docs, "phrases array<struct<phrase:long,at:int>>", _phrases, ["doc_id", "row_key"]).select("doc_id", "row_key", F.inline("phrases"))
    confirmed = phrases.groupBy("phrase").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("phrase")
    marks = phrases.join(confirmed, "phrase").groupBy("row_key").agg(F.collect_set(F.struct("phrase", "at")).alias("marks"))  # at most one text's phrases
    docs.join(marks, "row_key", "left").select("row_key", "doc_id", "text", "marks").mapInArrow(
        _locate, "row_key long, doc_id long, n_words long, starts array<int>, runs array<long>, text string, kept_sha256 string"
    ).write.parquet(f"{folder}/located")
    located = spark.read.parquet(f"{folder}/located")

    runs = located.where("text is not null").select("row_key", "doc_id", F.explode(F.arrays_zip("starts", "runs")).alias("r")).select(
        "row_key", "doc_id", F.col("r.starts").alias("start"), F.col("r.runs").alias("run"))
    first = runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    later = runs.join(first, "run").where("first < doc_id").groupBy("row_key").agg(F.collect_set("start").alias("covered"))
    return located.join(later, "row_key", "left").select("doc_id", "n_words", F.coalesce("text", F.lit("")).alias("text"), "kept_sha256", "covered").mapInArrow(
        _cover, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each of `documents` are repeats, and a digest of the rest."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).drop("kept_text")
