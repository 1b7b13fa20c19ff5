"""Removal of passages that stand earlier in the corpus.

Two equal passages rarely start at the same place modulo anything, yet a
difference cover makes their hashes meet: of every PERIOD places only those in
COVER are hashed, and for any two offsets some shift puts both on such a
place. So two equal windows share an anchor, a shorter window that starts at a
covered place in both. Anchors that stand only once are dropped after one
exchange; around the others, the anchors are extended to whole windows, and a
second exchange finds where each window stands first.

Documents are dealt into cells of some megabytes by a hash of the whole row, so
rows that share a doc_id, or have none, spread like all others. A cell sends
each distinct hash once, so a passage that a third of the corpus shares takes
one entry for each cell, whatever the number of its copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.llm.words import HALF, WordHashes, window_hashes

# Every difference modulo 13 is a difference of two of these places.
PERIOD, COVER = 13, np.array([0, 1, 3, 9])
CELL_BYTES = 16 << 20
# Stands for a missing doc_id, after all others.
LAST = np.iinfo(np.int64).max

_PART = "bucket int, cell int, hashes binary, first_doc binary, first_at binary"


def remove_repeated_passages(documents: DataFrame, window_words: int = 20) -> DataFrame:
    """Cut every word that lies in a window which also starts earlier in the corpus.

    Takes doc_id and text and returns one row for each input row: doc_id,
    n_words, n_removed and text (the kept words, joined by one space). A window
    is ``window_words`` consecutive words of one document; it starts earlier in
    a smaller doc_id, or further to the front of the same document. Windows are
    judged on the input, not on what is left. Words are what stands between
    white space, unchanged. A null text has no words. Rows that share a doc_id
    are ordered by a hash of their text; of equal rows one keeps its words. A
    null doc_id comes after all others.
    """
    if window_words < PERIOD + 1:
        raise ValueError(f"a window needs {PERIOD + 1} words at least")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cells = max(1, -(-size // CELL_BYTES))
    # Cells rise with the turn, so the cell tells which of two rows with one doc_id comes first.
    placed = documents.select("doc_id", F.col("text").cast("binary").alias("text"), F.xxhash64("doc_id", "text").alias("turn")).withColumn(
        "cell", F.shiftright((F.shiftright("turn", 32) + F.lit(1 << 31)) * F.lit(cells), 32).cast("int"))
    anchors = placed.groupBy("cell").applyInPandas(_anchors(window_words, cells), "bucket int, cell int, hashes binary")
    shared = anchors.groupBy("bucket").applyInPandas(_shared, "cell int, hashes binary")
    windows = (placed.groupBy("cell").cogroup(shared.groupBy("cell"))
               .applyInPandas(_windows(window_words, cells), _PART))
    earlier = windows.groupBy("bucket").applyInPandas(_earlier, "cell int, hashes binary, first_doc binary, first_at binary")
    return (placed.groupBy("cell").cogroup(earlier.groupBy("cell"))
            .applyInPandas(_cut(window_words), "doc_id long, n_words long, n_removed long, text string"))


def deduplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 words that stand earlier, as counts and a digest."""
    left = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def _read(documents: pd.DataFrame) -> Iterator[tuple[int, int, list[bytes]]]:
    """Place in the frame, order key and words of each document, in the corpus's order."""
    keys = [(LAST if pd.isna(i) else max(int(i), -LAST), turn, t or b"")
            for i, turn, t in zip(documents["doc_id"], documents["turn"], documents["text"], strict=True)]
    for at in sorted(range(len(keys)), key=keys.__getitem__):
        yield at, keys[at][0], keys[at][2].split()


def _dealt(hashes: np.ndarray, cells: int) -> list[tuple[int, slice]]:
    """Sorted hashes cut into one slice for each bucket of the exchange that gets any."""
    buckets, starts = np.unique(((hashes >> HALF) * np.uint64(cells)) >> HALF, return_index=True)
    return [(b, slice(*ends)) for b, ends in zip(buckets.tolist(), pairwise([*starts.tolist(), len(hashes)]), strict=True)]


def _loaded(column: pd.Series, kind=np.uint64) -> np.ndarray:
    return np.concatenate([np.frombuffer(x, kind) for x in column]) if len(column) else np.empty(0, kind)


def _covered(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchors of a document: where they start, and their hashes."""
    found = window_hashes(words, size)
    at = (np.arange(0, len(found), PERIOD)[:, None] + COVER).ravel()
    at = at[at < len(found)]
    return at, found[at]


def _anchors(window: int, cells: int):
    """Each distinct anchor of a cell once; one that the cell holds twice comes twice."""

    def run(documents: pd.DataFrame) -> pd.DataFrame:
        hashes = WordHashes()
        found = [_covered(hashes.of(words), window - PERIOD + 1)[1] for _, _, words in _read(documents) if len(words) >= window]
        values, counts = np.unique(np.concatenate(found or [np.empty(0, np.uint64)]), return_counts=True)
        values = np.repeat(values, np.minimum(counts, 2))
        cell = int(documents["cell"].iloc[0])
        return pd.DataFrame([(b, cell, values[s].tobytes()) for b, s in _dealt(values, cells)], columns=["bucket", "cell", "hashes"])

    return run


def _shared(parts: pd.DataFrame) -> pd.DataFrame:
    """For each cell, its anchors that stand more than once in the corpus."""
    hashes = _loaded(parts["hashes"])
    _, places, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    again = counts[places] > 1
    rows = []
    for cell, own in _by_cell(parts):
        if again[own].any():
            rows.append((cell, np.unique(hashes[own][again[own]]).tobytes()))
    return pd.DataFrame(rows, columns=["cell", "hashes"])


def _by_cell(parts: pd.DataFrame) -> Iterator[tuple[int, slice]]:
    """Each cell with the place of its hashes among those of all parts."""
    ends = np.cumsum([0, *(len(x) // 8 for x in parts["hashes"])]).tolist()
    return zip(parts["cell"], (slice(*own) for own in pairwise(ends)), strict=True)


def _windows(window: int, cells: int):
    """Whole windows around the shared anchors: each distinct one with its first place in the cell."""

    def run(documents: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        hashes, anchors = WordHashes(), np.sort(_loaded(shared["hashes"]))
        found, docs, starts = [], [], []
        for order, (_, key, words) in enumerate(_read(documents) if len(anchors) else ()):
            if len(words) < window:
                continue
            own = hashes.of(words)
            at, anchored = _covered(own, window - PERIOD + 1)
            at = at[_among(anchored, anchors)]
            reached = np.zeros(len(own) - window + 1 + PERIOD, np.int64)
            np.add.at(reached, np.maximum(at - PERIOD + 1, 0), 1)
            np.add.at(reached, np.minimum(at + 1, len(reached) - 1), -1)
            begin = np.flatnonzero(np.cumsum(reached)[: len(own) - window + 1] > 0)
            found.append(window_hashes(own, window)[begin])
            docs.append(np.full(len(begin), key))
            starts.append(begin + (order << 32))
        if not found:
            return pd.DataFrame(columns=["bucket", "cell", "hashes", "first_doc", "first_at"])
        values, first, counts = np.unique(np.concatenate(found), return_index=True, return_counts=True)
        docs, starts = np.concatenate(docs)[first], np.concatenate(starts)[first]
        cell = int(documents["cell"].iloc[0])
        return pd.DataFrame([(b, cell, values[s].tobytes(), docs[s].tobytes(), (starts[s] * 2 + (counts[s] > 1)).tobytes())
                             for b, s in _dealt(values, cells)], columns=["bucket", "cell", "hashes", "first_doc", "first_at"])

    return run


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    at = np.searchsorted(ordered, values)
    return ordered[np.minimum(at, len(ordered) - 1)] == values


def _earlier(parts: pd.DataFrame) -> pd.DataFrame:
    """For each cell, those of its windows that stand more than once; the window is a repeat in any doc_id above first_doc."""
    hashes, docs, places = _loaded(parts["hashes"]), _loaded(parts["first_doc"], np.int64), _loaded(parts["first_at"], np.int64)
    cells = np.repeat(parts["cell"].to_numpy(), [len(x) // 8 for x in parts["hashes"]])
    order = np.lexsort((cells, docs, hashes))
    heads = np.flatnonzero(np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]]))
    lengths = np.diff(np.append(heads, len(order)))
    first = np.empty(len(order), np.int64)
    first[order] = np.repeat(order[heads], lengths)
    more = np.empty(len(order), bool)
    more[order] = np.repeat(lengths > 1, lengths)
    more |= places % 2 == 1
    # In a later cell, rows with the first one's own doc_id come after it too.
    above = docs[first] - (cells[first] < cells)
    rows = []
    for cell, own in _by_cell(parts):
        keep = more[own]
        if keep.any():
            rows.append((cell, hashes[own][keep].tobytes(), above[own][keep].tobytes(), (places[own][keep] // 2).tobytes()))
    return pd.DataFrame(rows, columns=["cell", "hashes", "first_doc", "first_at"])


def _cut(window: int):
    """Documents without the words of windows that stand earlier."""

    def run(documents: pd.DataFrame, earlier: pd.DataFrame) -> pd.DataFrame:
        hashes, known = WordHashes(), _loaded(earlier["hashes"])
        order = np.argsort(known)
        known, first_doc, first_at = known[order], _loaded(earlier["first_doc"], np.int64)[order], _loaded(earlier["first_at"], np.int64)[order]
        rows = [None] * len(documents)
        for number, (at, key, words) in enumerate(_read(documents)):
            keep = np.ones(len(words), bool)
            if len(words) >= window and len(known):
                own = window_hashes(hashes.of(words), window)
                place = np.minimum(np.searchsorted(known, own), len(known) - 1)
                here = np.arange(len(own)) + (number << 32)
                again = (known[place] == own) & ((first_doc[place] < key) | (first_at[place] < here))
                edges = np.zeros(len(words) + 1, np.int64)
                starts = np.flatnonzero(again)
                edges[starts] += 1
                edges[starts + window] -= 1
                keep = np.cumsum(edges)[:-1] == 0
            left = b" ".join(w for w, k in zip(words, keep.tolist(), strict=True) if k) if not keep.all() else b" ".join(words)
            rows[at] = (len(words), int(len(words) - keep.sum()), left.decode("utf-8", "replace"))
        return pd.concat([documents[["doc_id"]].reset_index(drop=True), pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])], axis=1)

    return run
