"""Short codes for vectors: each part of a vector becomes the number of a codebook's entry.

Codebooks are fitted by Lloyd's rounds. Each task holds its parts in a tree,
and a codebook's entries in another. Going down both, bounds on the distances
between two nodes rule entries out for all parts of a node at once. A node left with
one entry is assigned whole, by its stored sum; only in leaves where several
entries remain is each part compared with them. Everything is counted in whole
numbers, so the result is the same however the rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Parts in a leaf of a tree.
LEAF = 64


def fit_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks of whole numbers, by part, entry and place in the part.

    ``vectors`` has vec_id and vector, an array of whole numbers; a shorter one
    goes on with zeros. Each book starts with the parts of the ``entries``
    smallest vec_ids, or of all if there are fewer. A round assigns every part
    to the nearest entry, of equally near ones the first, and moves each entry
    to the mean of its parts, rounded down; an entry without parts stays.
    Squared distances must fit 64 bits. An empty table gives books without entries.
    """
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    width += -width % parts
    rows = vectors.select("vec_id", _padded(width).alias("vector"))
    first = rows.orderBy("vec_id", "vector").limit(entries).collect()
    books = np.array([r["vector"] for r in first], np.int64).reshape(len(first), parts, width // parts).transpose(1, 0, 2)
    for _ in range(rounds if len(first) else 0):
        sums = rows.select("vector").mapInArrow(_sum_parts(books), "part int, entry int, n long, sums array<long>")
        for r in sums.groupBy("part", "entry").agg(
                F.sum("n").alias("n"), *[F.sum(F.get("sums", F.lit(k))).alias(f"s{k}") for k in range(books.shape[2])]).collect():
            books[r["part"], r["entry"]] = [r[f"s{k}"] // r["n"] for k in range(books.shape[2])]
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Add ``code`` (each part's entry, as two hex digits) and ``error`` (the squared distance to those entries).

    Other columns stay, but for ``vector`` and earlier ones named code or error.
    """
    others = F.struct(*[c for c in vectors.columns if c not in ("vector", "code", "error")]).alias("row")
    rows = vectors.select(others, _padded(books.shape[0] * books.shape[2]).alias("vector"))
    shape = StructType([StructField("row", rows.schema["row"].dataType), *StructType.fromDDL("code string, error long")])
    return rows.mapInArrow(_encode(books), shape).select("row.*", "code", "error")


def compress_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's code of 16 bytes, what it loses, and what all embeddings of its label lose.

    Components count in steps of 1/256, rounded down. Vectors that are null or
    hold null or non-finite components are left out.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").where(F.col("embedding").isNotNull() & usable).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    books = fit_codebooks(vectors)
    coded = encode_vectors(vectors, books)
    labels = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(labels, coded["label"].eqNullSafe(labels["of_label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def _padded(width: int) -> Column:
    vector = F.col("vector").cast("array<long>")
    return F.concat(vector, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(vector)))


class Tree:
    """Points sorted so that each node of a level is a stretch of them, halved at every level, with sums over all stretches."""

    def __init__(self, points: np.ndarray, leaf: int):
        self.order = np.arange(len(points))
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while True:
            nodes = 1 << len(self.levels)
            edges = len(points) * np.arange(nodes + 1) // nodes
            placed = points[self.order]
            low, high = np.minimum.reduceat(placed, edges[:-1]), np.maximum.reduceat(placed, edges[:-1])
            self.levels.append((edges, low, high))
            if len(points) <= leaf * nodes:
                break
            node = np.repeat(np.arange(nodes), np.diff(edges))
            widest = (high - low).argmax(axis=1)
            self.order = self.order[np.lexsort((placed[np.arange(len(points)), widest[node]], node))]
        self.points = placed
        self.before = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(placed, axis=0)])


def assign(tree: Tree, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of every point, of equally near ones the first.

    Returns the starts and ends of nodes that lie nearest to one entry, with
    that entry, and an array with the entry of each point in the tree's order,
    -1 in those nodes.
    """
    # The last entry fills a book up to a power of two; it never comes before itself.
    full = 1 << (len(book) - 1).bit_length()
    entries = Tree(np.concatenate([book, np.repeat(book[-1:], full - len(book), axis=0)]), 1)
    nodes, possible = np.zeros(1, int), np.ones((1, 1), bool)
    found, single = [], np.full(len(tree.order), -1)
    for step in range(max(len(tree.levels), len(entries.levels))):
        if 0 < step < len(tree.levels):
            nodes, possible = (2 * nodes[:, None] + [0, 1]).ravel(), np.repeat(possible, 2, axis=0)
        if 0 < step < len(entries.levels):
            possible = np.repeat(possible, 2, axis=1)
        edges, low, high = tree.levels[min(step, len(tree.levels) - 1)]
        if step < len(entries.levels) - 1:
            possible &= _in_reach(low[nodes], high[nodes], *entries.levels[step][1:], possible)
            continue
        possible &= ~_beaten(low[nodes], high[nodes], entries, possible)
        whole = possible.sum(axis=1) == 1
        found.append(np.stack([edges[nodes[whole]], edges[nodes[whole] + 1], entries.order[possible[whole].argmax(axis=1)]]))
        nodes, possible = nodes[~whole], possible[~whole]
    for node, left in zip(nodes, possible, strict=True):
        stretch, left = slice(edges[node], edges[node + 1]), np.sort(entries.order[left])
        left = left[left < len(book)]
        single[stretch] = left[((tree.points[stretch, None] - book[left])**2).sum(axis=2).argmin(axis=1)]
    starts, ends, numbers = np.concatenate(found, axis=1)
    return starts, ends, np.minimum(numbers, len(book) - 1), single


def _in_reach(low: np.ndarray, high: np.ndarray, entry_low: np.ndarray, entry_high: np.ndarray, possible: np.ndarray) -> np.ndarray:
    """For each box of points, the boxes of entries that are not farther than the whole of another one."""
    low, high = low[:, None], high[:, None]
    gap = np.maximum(0, np.maximum(entry_low - high, low - entry_high))
    reach = np.maximum(entry_high - low, high - entry_low)
    farthest = np.where(possible, (reach**2).sum(axis=2), np.iinfo(np.int64).max).min(axis=1)
    return (gap**2).sum(axis=2) <= farthest[:, None]


def _beaten(low: np.ndarray, high: np.ndarray, entries: Tree, possible: np.ndarray) -> np.ndarray:
    """Entries that are farther than one other entry from every place in a box of points, or as far and later.

    That other entry is the nearest to the box's middle. How much nearer it is
    changes evenly along each axis, so a corner of the box shows the least.
    """
    middle, book = (low + high) // 2, entries.points
    distance = np.where(possible, ((middle[:, None] - book)**2).sum(axis=2), np.iinfo(np.int64).max)
    best = distance.argmin(axis=1)
    step, sizes = 2 * (book - book[best][:, None]), (book**2).sum(axis=1)
    most = sizes[best][:, None] - sizes + np.maximum(step * low[:, None], step * high[:, None]).sum(axis=2)
    return (most < 0) | (most == 0) & (entries.order > entries.order[best][:, None])


def _vectors(batch: pa.RecordBatch, books: np.ndarray) -> np.ndarray:
    """The vectors of a batch by part, row and place in the part."""
    flat = batch["vector"].flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(batch), books.shape[0], books.shape[2]).transpose(1, 0, 2)


def _sum_parts(books: np.ndarray):
    """Reads vectors and gives, for each entry, the number and the sums of the parts nearest to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for part, points in enumerate(_vectors(batch, books) if len(batch) else ()):
                tree = Tree(points, LEAF)
                starts, ends, numbers, single = assign(tree, books[part])
                np.add.at(counts[part], numbers, ends - starts)
                np.add.at(sums[part], numbers, tree.before[ends] - tree.before[starts])
                alone = single >= 0
                np.add.at(counts[part], single[alone], 1)
                np.add.at(sums[part], single[alone], tree.points[alone])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([
            pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
            ["part", "entry", "n", "sums"])

    return run


def _encode(books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = np.zeros((len(batch), len(books)), np.uint8), np.zeros(len(batch), np.int64)
            for part, points in enumerate(_vectors(batch, books) if len(batch) else ()):
                tree = Tree(points, LEAF)
                starts, ends, numbers, single = assign(tree, books[part])
                for start, end, number in zip(starts, ends, numbers, strict=True):
                    single[start:end] = number
                codes[tree.order, part] = single
                errors += ((points - books[part][codes[:, part]])**2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(errors)],
                                             ["row", "code", "error"])

    return run
