"""Near-duplicate documents by min-max hashing.

Texts are compared as sets of word shingles. One pass over the texts keeps,
for each of 64 hash functions, both the smallest and the largest hash of the
set: two values that each agree between two sets as often as the sets are
similar, for one evaluation. Documents whose values agree in a whole band are
candidates. Candidates are linked only after their full sets are compared.

A group of copies never becomes all of its pairs: equal sets count as one
document from the start, a band links its documents to one of them only, and
the clusters that these links form are compared inside tasks. A large cluster is
cut into blocks, which are all compared with one of them; most often that links
the whole cluster. Only texts that it leaves apart are compared with all others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.llm.components import connected_components
from hazardlake.llm.storage import saved
from hazardlake.llm.words import WordHashes, mixed, window_hashes

FUNCTIONS, BANDS = 64, 48
# Hashed shingles that are turned at once, so that they stay in a core's cache.
CHUNK = 1 << 15
# Bytes of text of one cluster that a task compares at once with as many others.
BLOCK_BYTES = 8 << 20
# Bitmaps of 32,768 bits, 4 KB each, that tell tasks which texts are compared.
BITMAPS = 1024


def near_duplicates(documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Groups of documents that are linked by a Jaccard similarity of ``similarity`` or more.

    Takes doc_id and text and returns one row for each input row: doc_id,
    text_hash (Spark's xxhash64 of the text, which tells rows with the same
    doc_id apart), n_shingles, component_id (the smallest doc_id that can be
    reached over links, the document's own included) and kept (whether it is
    that one).
    Words are compared with A-Z in lower case. A text with fewer words than a
    shingle is one shingle. A text without words, or null, has no shingles
    and is linked with nothing. Repeated rows are copies of each other. A
    null doc_id can be in a group but never names it.

    A pair at exactly the given similarity shares no band, and is missed,
    once in about 50,000 times; more similar pairs are missed far more rarely.
    """
    signed = saved(documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text")).mapInArrow(
        _signatures(shingle_words, similarity), "doc_id long, text_hash long, n_bytes long, n_shingles long, set_hash long, bands array<long>"), "signatures")
    sets = saved(signed.where("set_hash IS NOT NULL").groupBy("set_hash").agg(
        F.min("doc_id").alias("first_id"), F.max("n_bytes").alias("n_bytes"), F.first("bands").alias("bands")), "sets")
    roots = connected_components(_links(documents, sets, shingle_words, similarity))
    ids = sets.select("set_hash", "first_id").join(roots.withColumnRenamed("node", "set_hash"), "set_hash")
    smallest = ids.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = ids.join(smallest, "root").select("set_hash", "component_id")
    found = sets.select("set_hash", "first_id").join(linked, "set_hash", "left").select(
        "set_hash", F.coalesce("component_id", "first_id").alias("component_id"))
    return (signed.join(found, "set_hash", "left")
            .select("doc_id", "text_hash", "n_shingles", F.when(F.col("set_hash").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity 0.85."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), 3, 0.85).drop("text_hash")


def _shingles(text: bytes | None, size: int, hashes: WordHashes) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(window_hashes(hashes.of(words), min(size, len(words))))


def _signatures(size: int, similarity: float):
    """Reads doc_id and text; adds the text's bytes, the set's size, its hash and a hash of each band of its signature."""
    rng = np.random.default_rng(7)
    factors = rng.integers(1, 2**63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    # So many values to a band that a pair at the threshold shares one band in four.
    rows = max(1, min(16, round(math.log(0.26) / math.log(similarity)))) if similarity < 1 else 16
    order = np.concatenate([rng.permutation(2 * FUNCTIONS)[: 2 * FUNCTIONS // rows * rows] for _ in range(rows)])
    order = order.reshape(-1, rows)[:BANDS]
    weights = rng.integers(1, 2**63, (BANDS, rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(sets: list[np.ndarray]) -> np.ndarray:
        starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
        together = np.concatenate(sets)
        values = np.empty((2 * FUNCTIONS, len(sets)), np.uint64)
        for k, factor in enumerate(factors):
            turned = together * factor
            values[k], values[FUNCTIONS + k] = np.minimum.reduceat(turned, starts), np.maximum.reduceat(turned, starts)
        values = mixed(values)
        return np.stack([mixed((values[order[b]] * weights[b][:, None]).sum(axis=0, dtype=np.uint64)) for b in range(BANDS)], axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            lengths, sizes, digests, waiting, signed, held = [], [], [], [], [], 0
            for text in batch.column("text").to_pylist():
                found = _shingles(text, size, hashes)
                lengths.append(len(text or b""))
                sizes.append(len(found))
                digests.append(xxhash.xxh3_64_intdigest(found.tobytes()) if len(found) else None)
                if len(found):
                    waiting.append(found)
                    held += len(found)
                if held >= CHUNK:
                    signed.append(sign(waiting))
                    waiting, held = [], 0
            if waiting:
                signed.append(sign(waiting))
            ends = np.concatenate([[0], np.cumsum(np.array(sizes) > 0)]) * BANDS
            keys = np.concatenate(signed).ravel() if signed else np.empty(0, np.uint64)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()), batch.column("text_hash"),
                pa.array(lengths, pa.int64()), pa.array(sizes, pa.int64()),
                pa.array(digests, pa.uint64()).view(pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.view(np.int64))),
            ], ["doc_id", "text_hash", "n_bytes", "n_shingles", "set_hash", "bands"])

    return run


def _set_hashes(size: int):
    """Reads text; adds the hash of its set, and leaves out texts without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = [(xxhash.xxh3_64_intdigest(found.tobytes()), text) for text in batch.column("text").to_pylist()
                    if len(found := _shingles(text, size, hashes))]
            yield pa.RecordBatch.from_arrays([
                pa.array([h for h, _ in rows], pa.uint64()).view(pa.int64()), pa.array([t for _, t in rows], pa.binary())], ["set_hash", "text"])

    return run


def _links(documents: DataFrame, sets: DataFrame, size: int, similarity: float) -> DataFrame:
    """Confirmed links (a, b: set hashes) that connect whatever the full comparison connects."""
    members = connected_components(_candidates(sets)).withColumnRenamed("node", "set_hash").join(sets.drop("bands"), "set_hash")
    members = saved(_in_blocks(members, "blocks", "own"), "members")
    every_block = F.when(F.col("own") == 0, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("own"))
    met = members.withColumn("pairs", F.transform(every_block, lambda other: F.struct(F.lit(0).alias("low"), other.alias("high"))))
    links = saved(_compared(documents, met, size, similarity), "links")
    apart = _apart(members.where("blocks > 1"), links)
    if apart is None:
        return links
    return links.unionByName(saved(_compared(documents, apart, size, similarity), "more-links"))


def _candidates(sets: DataFrame) -> DataFrame:
    """Each set (a) with the smallest one (b) that has a band in common with it.

    The bands are several times as large as all else that is kept of a set, so
    they are shuffled once and read twice. Spark does so only if both reads
    have the same filters, hence the one for nulls.
    """
    banded = sets.where("set_hash IS NOT NULL").select("set_hash", F.explode("bands").alias("band")).repartition("band")
    shared = (banded.groupBy("band").agg(F.min("set_hash").alias("b"), F.max("set_hash").alias("last"))
              .where("b < last").select("band", "b"))
    return banded.join(shared, "band").select(F.col("set_hash").alias("a"), "b").where("a <> b")


def _in_blocks(members: DataFrame, blocks: str, own: str) -> DataFrame:
    """``members`` with the number of blocks that their cluster fills and the one they belong to."""
    count = F.greatest(F.lit(1), F.ceil(F.sum("n_bytes") / BLOCK_BYTES)).cast("int")
    return members.join(members.groupBy("root").agg(count.alias(blocks)), "root").withColumn(
        own, F.pmod(F.xxhash64("set_hash", F.lit(own)), F.col(blocks)).cast("int"))


def _apart(members: DataFrame, links: DataFrame) -> DataFrame | None:
    """Comparisons left in large clusters: texts outside the largest linked part, with every text of their cluster."""
    if members.isEmpty():
        return None
    parts = connected_components(links.join(members.select(F.col("set_hash").alias("a")), "a"))
    placed = members.join(parts.select(F.col("node").alias("set_hash"), F.col("root").alias("part")), "set_hash", "left").withColumn(
        "part", F.coalesce("part", "set_hash"))
    largest = placed.groupBy("root", "part").count().groupBy("root").agg(F.max_by("part", F.struct("count", "part")).alias("largest"))
    outside = saved(_in_blocks(placed.join(largest, "root").where("part <> largest").select("root", "set_hash", "n_bytes"), "rest", "turn"), "apart")
    if outside.isEmpty():
        return None
    rests = outside.select("root", "rest").distinct()
    as_any = F.transform(F.sequence(F.lit(0), F.col("rest") - 1), lambda turn: F.struct(turn.alias("low"), F.col("own").alias("high")))
    as_outside = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda block: F.struct(F.col("turn").alias("low"), block.alias("high")))
    return members.join(rests, "root").join(outside.select("set_hash", "turn"), "set_hash", "left").withColumn(
        "pairs", F.when(F.col("turn").isNull(), as_any).otherwise(F.array_union(as_any, as_outside)))


def _compared(documents: DataFrame, members: DataFrame, size: int, similarity: float) -> DataFrame:
    """Links between the texts of ``members`` that meet: those of one cluster (root) with one of their ``pairs`` in common."""
    wanted = members.select("root", "set_hash", "first_id", "pairs")
    named = (_likely_among(documents.select("doc_id", "text"), wanted.select(F.col("first_id").alias("doc_id")))
             .join(wanted.withColumnRenamed("first_id", "doc_id"), "doc_id")
             .select("root", "set_hash", "pairs", F.col("text").cast("binary").alias("text")))
    # Sets that only rows without a doc_id have are found by their hash.
    unnamed = (documents.where("doc_id IS NULL").select(F.col("text").cast("binary").alias("text"))
               .mapInArrow(_set_hashes(size), "set_hash long, text binary").groupBy("set_hash").agg(F.first("text").alias("text"))
               .join(wanted.where("first_id IS NULL"), "set_hash").select("root", "set_hash", "pairs", "text"))
    dealt = named.unionByName(unnamed).select("root", F.explode("pairs").alias("pair"), "text").select("root", "pair.low", "pair.high", "text")
    return dealt.groupBy("root", "low", "high").applyInPandas(_compare(size, similarity), "a long, b long")


def _likely_among(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose doc_id is not in ``wanted``, so that a join shuffles few texts in vain.

    Every task gets the same few megabytes of bitmaps, with a bit set for the
    hash of each wanted doc_id. The more are wanted, the more others pass.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(BITMAPS << 15))
    number, bit = F.shiftright(place, 15).alias("number"), place.bitwiseAND(F.lit((1 << 15) - 1))
    bitmaps = wanted.where("doc_id IS NOT NULL").groupBy(number).agg(F.bitmap_construct_agg(bit).alias("bitmap"))
    byte = F.conv(F.hex(F.substring("bitmap", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("number", number).join(F.broadcast(bitmaps), "number")
            .where(F.getbit(byte, bit.bitwiseAND(F.lit(7)).cast("int")) == 1).select(*rows.columns))


def _compare(size: int, similarity: float):
    percent = round(100 * similarity)

    def run(group: pd.DataFrame) -> pd.DataFrame:
        hashes = WordHashes()
        sets = {}
        for text in group["text"]:
            found = _shingles(text, size, hashes)
            if len(found):
                sets[xxhash.xxh3_64_intdigest(found.tobytes())] = found
        names, sets = list(sets), list(sets.values())
        pairs = [(names[i], names[j]) for i, j in similar_pairs(sets, percent)]
        return pd.DataFrame(np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    return run


def similar_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of sorted sets, at least ``percent`` similar, that join all sets which such pairs connect.

    A similar pair shares one of the rarest members of each set: of n members,
    the first n - ceil(n * percent / 100) + 1 in order of their frequency here.
    Only sets that meet there are compared, and only while nothing connects them.
    """
    members, counts = np.unique(np.concatenate(sets), return_counts=True) if sets else (np.empty(0, np.uint64), None)
    parent = list(range(len(sets)))

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    seen: dict[int, list[int]] = {}
    pairs = []
    for i in sorted(range(len(sets)), key=lambda i: len(sets[i])):
        at, n = np.searchsorted(members, sets[i]), len(sets[i])
        rare = at[np.lexsort((at, counts[at]))][: n - (n * percent + 99) // 100 + 1]
        met: dict[int, None] = {}
        for member in rare[counts[rare] > 1].tolist():
            met.update(dict.fromkeys(seen.get(member, ())))
            seen.setdefault(member, []).append(i)
        for j in met:
            if 100 * len(sets[j]) >= percent * n and top(i) != top(j):
                common = n + len(sets[j]) - len(np.union1d(sets[i], sets[j]))
                if 100 * common >= percent * (n + len(sets[j]) - common):
                    parent[top(i)] = top(j)
                    pairs.append((i, j))
    return pairs
