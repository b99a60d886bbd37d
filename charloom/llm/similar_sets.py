"""Exact near-duplicate join: documents whose sets of five-word shingles have a
Jaccard similarity of at least 0.75, and the groups that such links form.

1. Which shingles occur in more than one document? Tasks send each shingle
   hash once to the hash range it belongs to, packed in arrays, and are told
   which of them others have too. A document of whose shingles less than the
   threshold are shared can't be similar to any other and needs no more work.
2. A token-group matrix over the rest. Equal sets become one. Sets are
   partitioned into small groups that share their most widespread shingle, and each
   group's union of shingles is stored. In a large family of near copies, those
   similar to one hub are linked by it and don't look for each other. A set's
   rarest shared shingles bound how much it can overlap with a group's union; only
   groups that could hold a similar set, not smaller than this one, are opened and
   compared set by set.
3. An opened group gives links that join what isn't joined yet, never all pairs,
   so its output is at most as long as its input. Components follow from them.

The result is exact up to collisions of hashes of 48 bits or more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charloom.llm.components import connected_components
from charloom.llm.texts import MAP_BYTES, MULTIPLIER, NOT_SPACE, Words, mix, ngrams, release_memory, slices
from charloom.session import new_scratch_dir
from charloom.sources.tables import read_table

SHINGLE = 5
#: Similarity in percent.
THRESHOLD = 75
#: Shingles that a task packs at once, and documents (their numbers have 16 bits).
CHUNK_SHINGLES, CHUNK_DOCS = 1_500_000, 60_000
#: In place of a document's number: several documents of the chunk have the shingle.
SEVERAL = 0xFFFF
KEY_BITS = 40
GROUP_SETS = 256
#: Shingles that a set must share with a group's union to open it, of as many more as a similar set may lack.
PROBES = 2


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted by text, and each one's text.
    A text with fewer words has one shingle of them all."""
    words = Words(texts, NOT_SPACE, fold=True)
    counts = words.counts()
    grams = ngrams(words.hash, size)
    rows = words.row[:len(grams)]
    whole = rows == words.row[size - 1:size - 1 + len(grams)]
    grams, rows = [grams[whole]], [rows[whole]]
    begin = np.cumsum(counts) - counts
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            grams.append(ngrams(words.hash, n)[begin[short]] + np.uint64(n))
            rows.append(short)
    grams, rows = np.concatenate(grams), np.concatenate(rows)
    order = np.lexsort((grams, rows))
    grams, rows = grams[order], rows[order]
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1])
    return grams[fresh], rows[fresh]


def _pack(keys: np.ndarray) -> bytes:
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BITS // 8].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) * 8 // KEY_BITS, 8), np.uint8)
    out[:, :KEY_BITS // 8] = np.frombuffer(data, np.uint8).reshape(-1, KEY_BITS // 8)
    return out.view("<u8").ravel()


PACKED = "bucket int, chunk long, keys binary, docs binary, info array<struct<doc_id:long,n:int,set_key:long>>"


def _packer(bits: int):
    """Tasks' chunks of shingles, cut by hash range."""
    schema = pa.schema([("bucket", pa.int32()), ("chunk", pa.int64()), ("keys", pa.binary()), ("docs", pa.binary()),
                        ("info", pa.list_(pa.struct([("doc_id", pa.int64()), ("n", pa.int32()), ("set_key", pa.int64())])))])

    def chunk_rows(number, ids, grams, rows):
        doc = np.concatenate(rows) if rows else np.empty(0, np.int64)
        gram = np.concatenate(grams) if grams else np.empty(0, np.uint64)
        grams.clear()
        rows.clear()
        n = np.bincount(doc, minlength=len(ids))
        sums = np.zeros(len(ids), np.uint64)
        np.add.at(sums, doc, mix(gram * np.uint64(MULTIPLIER)))
        keys = mix(sums + n.astype(np.uint64)).view(np.int64)
        order = np.argsort(gram, kind="stable")
        gram, doc = gram[order] >> np.uint64(64 - KEY_BITS - bits), doc[order].astype("<u2")
        del order
        first = np.ones(len(gram), bool)
        first[1:] = gram[1:] != gram[:-1]
        begin = np.flatnonzero(first)
        times = np.diff(np.append(begin, len(gram)))
        own = np.repeat(times > 1, times)
        # By a hash: the chunk numbers of different tasks differ in their high bits only.
        home = int(mix(np.array([number], np.uint64))[0] >> np.uint64(64 - bits))
        out = [{"bucket": home, "chunk": number, "keys": gram[own].astype("<u8").tobytes(), "docs": doc[own].tobytes(),
                "info": [{"doc_id": i, "n": a, "set_key": b} for i, a, b in zip(ids, n.tolist(), keys.tolist())]}]
        doc = np.where(times > 1, SEVERAL, doc[begin]).astype("<u2")
        gram = gram[begin]
        cut = np.searchsorted(gram >> np.uint64(KEY_BITS), np.arange((1 << bits) + 1))
        for i in np.flatnonzero(np.diff(cut)).tolist():
            a, b = cut[i], cut[i + 1]
            out.append({"bucket": i, "chunk": number, "keys": _pack(gram[a:b]), "docs": doc[a:b].tobytes(), "info": None})
        return pa.RecordBatch.from_pylist(out, schema)

    def run(batches):
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        ids, grams, rows, size = [], [], [], 0
        for batch in batches:
            for piece in slices(batch, 1, MAP_BYTES):
                gram, row = shingle_sets(piece.column(1))
                if ids and (size + len(gram) > CHUNK_SHINGLES or len(ids) + piece.num_rows > CHUNK_DOCS):
                    yield chunk_rows(number, ids, grams, rows)
                    number += 1
                    ids, grams, rows, size = [], [], [], 0
                grams.append(gram)
                rows.append((row + len(ids)).astype(np.int32))
                ids += piece.column(0).to_pylist()
                size += len(gram)
        if ids:
            yield chunk_rows(number, ids, grams, rows)
        del ids, grams, rows
        release_memory()

    return run


def _share(table: pa.Table) -> pa.Table:
    """Of one hash range: tell each chunk which of its shingles other chunks have too, and in how many chunks."""
    bucket = table.column("bucket")[0].as_py()
    out = table.filter(table.column("info").is_valid()).select(["chunk", "keys", "docs", "info"]).append_column(
        "spread", pa.nulls(len(table.filter(table.column("info").is_valid())), pa.binary()))
    rest = table.filter(table.column("info").is_null())
    if not len(rest):
        return out
    keys = [_unpack(x.as_py()) for x in rest.column("keys")]
    docs = np.concatenate([np.frombuffer(x.as_py(), "<u2") for x in rest.column("docs")])
    sizes = [len(k) for k in keys]
    key = np.concatenate(keys)
    order = np.argsort(key, kind="stable")
    ordered = key[order]
    begin = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    times = np.diff(np.append(begin, len(key)))
    spread = np.empty(len(key), np.uint8)
    spread[order] = np.repeat(np.minimum(times, 255), times)
    key |= np.uint64(bucket << KEY_BITS)
    chunk, back = rest.column("chunk").to_pylist(), []
    for c, a, b in zip(chunk, np.cumsum([0, *sizes[:-1]]), np.cumsum(sizes)):
        at = a + np.flatnonzero(spread[a:b] > 1)
        if len(at):
            back.append({"chunk": c, "keys": key[at].astype("<u8").tobytes(), "docs": docs[at].tobytes(), "info": None,
                         "spread": spread[at].tobytes()})
    return pa.concat_tables([out, pa.Table.from_pylist(back, out.schema)]) if back else out


def _gather(table: pa.Table) -> pa.Table:
    """Of one chunk: its documents, with the shared shingles, rarest first, of those that could be similar to another."""
    own = [i for i, x in enumerate(table.column("info")) if x.is_valid]
    info = table.column("info")[own[0]].values
    keys = [np.frombuffer(x.as_py(), "<u8") for x in table.column("keys")]
    docs = [np.frombuffer(x.as_py(), "<u2") for x in table.column("docs")]
    spread = [np.frombuffer(x.as_py(), np.uint8) if x.is_valid else np.ones(len(k), np.uint8)
              for x, k in zip(table.column("spread"), keys)]
    key, doc, spread = (np.concatenate(x) for x in (keys, docs, spread))
    several = doc == SEVERAL
    # Shingles of several documents of this chunk: what others said of them counts for each of the documents.
    told = dict(zip(key[several].tolist(), spread[several].tolist()))
    key, doc, spread = key[~several], doc[~several].astype(np.int64), spread[~several].astype(np.int64)
    if told:
        spread = np.array([told.get(k, s) for k, s in zip(key.tolist(), spread.tolist())], np.int64)
    n = np.asarray(info.field("n"))
    shared = np.bincount(doc, minlength=len(n))
    able = (shared * 100 >= n * THRESHOLD) & (n > 0)
    pick = np.flatnonzero(able[doc])
    pick = pick[np.lexsort((key[pick], spread[pick], doc[pick]))]
    sizes = np.where(able, shared, 0)
    sets = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(key[pick].astype(np.int64)),
                                    mask=pa.array(~able))
    return pa.table({"doc_id": info.field("doc_id"), "n_shingles": pa.array(n.astype(np.int64)), "set_key": info.field("set_key"),
                     "shared": sets})


def _open_group(table: pa.Table) -> pa.Table:
    """Compare a group's sets with each other and with the sets that opened it."""
    member = np.asarray(table.column("member").combine_chunks().cast(pa.int8())).astype(bool)
    name, n = np.asarray(table.column("set_key")), np.asarray(table.column("n"))
    sets = table.column("shared").combine_chunks()
    values, at = np.asarray(sets.values), np.asarray(sets.offsets)
    inside = np.flatnonzero(member)
    owner = np.repeat(np.arange(len(inside)), np.diff(at)[inside])
    tokens = np.concatenate([values[at[i]:at[i + 1]] for i in inside]) if len(inside) else values[:0]
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    parent = list(range(len(name)))

    def root(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    for q in np.concatenate([inside, np.flatnonzero(~member)]).tolist():
        own = values[at[q]:at[q + 1]]
        low, high = np.searchsorted(tokens, own, "left"), np.searchsorted(tokens, own, "right")
        times = high - low
        hit = np.repeat(low - (np.cumsum(times) - times), times) + np.arange(times.sum())
        both = np.bincount(owner[hit], minlength=len(inside))
        for i in inside[both * 100 >= THRESHOLD * (n[q] + n[inside] - both)].tolist():
            a, b = root(q), root(i)
            if a != b:
                parent[a] = b
                links.append((int(name[q]), int(name[i])))
    return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})


def similar_groups(docs: DataFrame) -> DataFrame:
    """`doc_id, n_shingles, component_id` of each document; component_id is the
    smallest doc_id that similar documents lead to, its own included.

    Texts without words, null ones too, have no shingles and belong to no other.
    Repeated rows are copies of each other. Other columns are ignored. `docs`
    should be a stored table: a task that runs again must find its rows in the
    same order."""
    spark = docs.sparkSession
    folder = new_scratch_dir(spark, "similar")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bits = max(8, (4 * parts - 1).bit_length())
    packed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_packer(bits), PACKED)
    told = packed.groupBy("bucket").applyInArrow(
        _share, "chunk long, keys binary, docs binary, info array<struct<doc_id:long,n:int,set_key:long>>, spread binary")
    told.groupBy("chunk").applyInArrow(
        _gather, "doc_id long, n_shingles long, set_key long, shared array<long>").write.parquet(f"{folder}/documents")
    rows = spark.read.parquet(f"{folder}/documents")

    _group_sets(rows).write.parquet(f"{folder}/sets")
    roots = connected_components(_links(spark.read.parquet(f"{folder}/sets")))

    named = rows.select("doc_id", "n_shingles", "set_key").join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "set_key").alias("root"))
    first = named.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    # Written first: Spark splits the rows of a very large group over tasks only in a join of plainly shuffled tables.
    first.drop("n").write.parquet(f"{folder}/first")
    return named.join(spark.read.parquet(f"{folder}/first"), "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("first", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _group_sets(rows: DataFrame) -> DataFrame:
    """Distinct sets that could be similar to another, partitioned into groups of about GROUP_SETS.

    Of many sets with the same most widespread shingle, those similar to one of them, the `hub`, are linked by it
    and have groups of their own, which needn't be compared with each other."""
    sets = rows.where("shared is not null").groupBy("set_key").agg(F.first("n_shingles").alias("n"), F.first("shared").alias("shared"))
    sets = sets.withColumn("common", F.element_at("shared", -1)).withColumn("lacks", F.col("n") - F.size("shared"))
    large = sets.groupBy("common").agg(F.ceil(F.count("*") / GROUP_SETS).alias("pieces"),
                                       F.min(F.struct(F.col("lacks") / F.col("n"), "set_key"))["set_key"].alias("first")).where("pieces > 1")
    hubs = large.join(sets.select(F.col("set_key").alias("first"), F.col("n").alias("first_n"), F.col("shared").alias("first_shared")), "first")
    both = F.size(F.array_intersect("shared", "first_shared"))
    similar = both * 100 >= THRESHOLD * (F.col("n") + F.col("first_n") - both)
    return sets.join(hubs, "common", "left").withColumn("hub", F.when(similar, F.col("first"))).select(
        "set_key", "n", "shared", "lacks", "hub",
        F.xxhash64("common", "hub", F.pmod(F.xxhash64("set_key"), F.coalesce("pieces", F.lit(1)))).alias("group_id"))


def _openings(sets: DataFrame) -> DataFrame:
    """`set_key, group_id`: the other groups that could hold a set similar to this one, not smaller and not linked by the same hub."""
    # Of similar sets, the smaller one lacks at most this many of its shingles in the other.
    most = F.floor(F.col("n") * (100 - THRESHOLD) / (100 + THRESHOLD))
    # A set's own lacking shingles bound the size of a smaller one, too. The half marks a bound below the set's own size.
    partner = F.when(F.col("lacks") <= most, F.col("n")).otherwise(
        F.floor((100 * F.col("n") - (100 + THRESHOLD) * F.col("lacks")) / THRESHOLD) + 0.5)
    union = sets.select("group_id", "hub", partner.alias("partner"), F.explode("shared").alias("token")).groupBy("group_id", "token").agg(
        F.max("partner").alias("partner"), F.max("hub").alias("group_hub"))
    # A similar set lacks at most `spare` of these shingles, so it has `need` of the first spare + need.
    probes = sets.withColumn("spare", most - F.col("lacks")).where("spare >= 0").withColumn(
        "need", F.least(F.lit(PROBES), F.size("shared") - F.col("spare"))).select(
        "set_key", "n", "need", "hub", F.col("group_id").alias("own"),
        F.explode(F.slice("shared", F.lit(1), (F.col("spare") + F.col("need")).cast("int"))).alias("token"))
    # Of two sets of one size, that in the group with the larger number opens the other's.
    found = probes.join(union, "token").where("group_id != own and (n < partner or n = partner and group_id < own)").where(
        "hub is null or group_hub is null or hub != group_hub")
    return found.groupBy("set_key", "group_id").agg(F.count("*").alias("hits"), F.first("need").alias("need")).where(
        "hits >= need").select("set_key", "group_id")


def _links(sets: DataFrame) -> DataFrame:
    """Links that join all similar sets, by way of hubs and of the groups' unions of shingles."""
    members = sets.select("group_id", "set_key", "n", "shared", F.lit(True).alias("member"))
    queries = _openings(sets).join(sets.drop("group_id"), "set_key").select("group_id", "set_key", "n", "shared", F.lit(False).alias("member"))
    return members.union(queries).groupBy("group_id").applyInArrow(_open_group, "a long, b long").union(
        sets.where("hub is not null").select("set_key", "hub"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of `documents`."""
    return similar_groups(read_table(spark, folder, "documents"))
