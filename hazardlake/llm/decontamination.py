"""Documents that hold benchmark items, copied or paraphrased.

Each document is compared with each item in stretches somewhat longer than the
item. First the words that both have are counted, whatever their order: where
too few are shared, no copy can stand. In the other stretches the longest
common subsequence decides, together with the item's answer where the wording
differs. So nothing depends on how frequent an item or its words are, on the
item's length, or on how many items there are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Stretches begin at every so many words, and are longer than an item by at least as many.
STEP = 16
# Shares of an item's words, in order, that make a copy, and a paraphrase if the answer is there too.
COPIED, PARAPHRASED = 0.8, 0.6
# Items of fewer words must stand word for word.
SHORT = 8
# Items that are compared at once: the table of what they share with the texts stays small, however many there are.
BLOCK = 1_000
# Counts of shared words, for a step and an item each, that a task holds at once.
CELLS = 1 << 21

# Characters that part words, as blanks: all of ASCII but letters and digits; A-Z become lower case.
_WORDS = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


@dataclass
class Items:
    """A block of the benchmark, as every task holds it: words, answers, numbers for the words, and the steps in a stretch."""

    ids: list[int]
    words: list[list[bytes]]
    answers: list[set[bytes]]
    numbers: dict[bytes, int]
    steps: np.ndarray

    def counts(self) -> np.ndarray:
        """How often each item (column) has each word (row), up to STEP."""
        counts = np.zeros((len(self.numbers), len(self.ids)), np.uint8)
        for item, line in enumerate(self.words):
            for word, count in Counter(line).items():
                counts[self.numbers[word], item] = min(STEP, count)
        return counts


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents with a benchmark item in them: doc_id, text_hash, item_id and overlap, the greatest share of the item's words.

    ``documents`` has doc_id and text, ``benchmark`` item_id, text and, if
    known, answer; without it the words of an item's last sentence count as
    the answer. An item has leaked if COPIED of its words stand in a stretch
    in their order, or PARAPHRASED of them and every word of the answer. An
    item of fewer than SHORT words has leaked if it stands there word for word,
    with every word of the answer if that is known. Items are compared in lower
    case without punctuation; those without words are left out. The benchmark
    is a stated set of queries whose texts fit every task. Repeated rows give one;
    text_hash, Spark's xxhash64 of the text, tells others with the same doc_id apart.
    """
    blocks = _items(benchmark)
    if not blocks:
        return documents.sparkSession.createDataFrame([], "doc_id long, text_hash long, item_id long, overlap double")
    found = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text")).mapInArrow(
        _compare(blocks), "doc_id long, text_hash long, item_id long, overlap double")
    return found.groupBy("doc_id", "text_hash", "item_id").agg(F.max("overlap").alias("overlap"))


def find_leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that leaked into it."""
    leaks = find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return leaks.groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap"))


def _split(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORDS).split()


def _items(benchmark: DataFrame) -> list[Items]:
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows = benchmark.where("text IS NOT NULL").select("item_id", "text", answer.alias("answer")).distinct().collect()
    rows = [(r["item_id"], words, _split((r["answer"] or "").encode()), _split(_last_sentence(r["text"]).encode()))
            for r in rows if (words := _split(r["text"].encode()))]
    return [_block(rows[at: at + BLOCK]) for at in range(0, len(rows), BLOCK)]


def _block(rows: list[tuple]) -> Items:
    ids, words, answers, endings = ([r[k] for r in rows] for k in range(4))
    numbers = {w: n for n, w in enumerate(sorted({w for line in words for w in line}))}
    # A paraphrase may be longer by a quarter, and the answer may follow. A stretch begins up to a step before.
    steps = np.array([-(-(len(w) * 5 // 4 + len(a)) // STEP) + 2 for w, a in zip(words, answers, strict=True)])
    return Items(ids, words, [set(a or e) for a, e in zip(answers, endings, strict=True)], numbers, steps)


def _last_sentence(text: str) -> str:
    sentences = [s for s in re.split(r"[.?!]+\s*", text) if s.strip()]
    return sentences[-1] if sentences else text


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            yield batch.slice(at, 256)


def _portions(texts: list[list[bytes]], items: Items) -> Iterator[tuple[list[int], list[list[bytes]]]]:
    """Texts with their numbers, some at a time; a long text comes in pieces that overlap by the longest stretch."""
    overlap = int(items.steps.max()) * STEP
    most = max(overlap, CELLS // len(items.ids) * STEP)
    names, pieces, held = [], [], 0
    for name, words in enumerate(texts):
        for at in range(0, max(1, len(words) - overlap), most):
            names.append(name)
            pieces.append(words[at: at + most + overlap])
            held += len(pieces[-1])
            if held >= most:
                yield names, pieces
                names, pieces, held = [], [], 0
    if names:
        yield names, pieces


def _shared(texts: list[list[bytes]], items: Items, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many words each step of the texts shares with each item, and each text's first step."""
    starts = np.cumsum([0] + [-(-len(words) // STEP) for words in texts])
    found = []
    for start, words in zip(starts.tolist(), texts, strict=False):
        known = np.fromiter(map(items.numbers.get, words, repeat(-1)), np.int64, len(words))
        at = np.flatnonzero(known >= 0)
        found.append(at // STEP + start << 32 | known[at])
    keys, counts = np.unique(np.concatenate(found), return_counts=True)
    steps, words, counts = keys >> 32, keys & 0xFFFFFFFF, counts.astype(np.uint8)
    shared = np.zeros((starts[-1], len(items.ids)), np.uint8)
    heads = np.append(np.flatnonzero(np.diff(steps, prepend=-1)), len(steps))
    for at in range(0, len(heads) - 1, 64):  # some steps at a time fit the cache
        some = heads[at: at + 65]
        part = slice(some[0], some[-1])
        least = np.minimum(table[words[part]], counts[part, None])
        shared[steps[some[:-1]]] = np.add.reduceat(least, some[:-1] - some[0], dtype=np.uint8)
    return shared, starts


def _near(shared: np.ndarray, starts: np.ndarray, items: Items, least: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Text, first step in it, and item of all stretches that share at least ``least`` words with the item."""
    sums = np.zeros((len(shared) + 1, shared.shape[1]), np.int32)
    np.cumsum(shared, axis=0, out=sums[1:])
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    first = np.arange(len(shared))
    for steps in np.unique(items.steps):
        own = np.flatnonzero(items.steps == steps)
        # A stretch that the text's end cuts short lies in the one before.
        whole = first[(first == starts[text]) | (first + steps <= starts[text + 1])]
        ends = np.minimum(whole + steps, starts[text[whole] + 1])
        of = sums[:, own]
        row, item = np.nonzero(of[ends] - of[whole] >= least[own])
        at = whole[row]
        yield from zip(text[at].tolist(), (at - starts[text[at]]).tolist(), own[item].tolist(), strict=True)


def _compare(blocks: list[Items]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # With one block its table is made once, else each time anew, so that a task never holds them all.
        finders = [_finder(items, keeps=len(blocks) == 1) for items in blocks]
        for batch in _slices(batches):
            texts = [_split(t) for t in batch.column("text").to_pylist()]
            found = [(text, item, share) for find in finders for text, item, share in find(texts)]
            rows = pa.array([f[0] for f in found], pa.int64())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()).take(rows), batch.column("text_hash").take(rows),
                pa.array([f[1] for f in found], pa.int64()), pa.array([f[2] for f in found], pa.float64())], ["doc_id", "text_hash", "item_id", "overlap"])

    return run


def _finder(items: Items, keeps: bool):
    """Gives the leaks of a block's items into texts: the text's number, item_id and overlap."""
    kept = items.counts() if keeps else None
    masks = [_masks(words) for words in items.words]
    sizes = np.array([len(words) for words in items.words])
    least = np.where(sizes < SHORT, sizes, np.ceil(PARAPHRASED * sizes - 1e-9)).astype(int)

    def overlap(item: int, stretch: list[bytes]) -> float:
        """The share of the item's words that the stretch has in order, or 0 if that is no leak."""
        words, answer = items.words[item], items.answers[item]
        if len(words) < SHORT:
            return float(any(stretch[n: n + len(words)] == words for n in range(len(stretch))) and answer <= set(stretch))
        share = common_length(masks[item], len(words), stretch) / len(words)
        return share if share >= COPIED or share >= PARAPHRASED and answer <= set(stretch) else 0.0

    def find(texts: list[list[bytes]]) -> list[tuple[int, int, float]]:
        table, leaks = items.counts() if kept is None else kept, {}
        for names, pieces in _portions(texts, items):
            for piece, step, item in _near(*_shared(pieces, items, table), items, least):
                key = names[piece], item
                if leaks.get(key, 0.0) < 1:
                    share = overlap(item, pieces[piece][step * STEP: (step + int(items.steps[item])) * STEP])
                    if share:
                        leaks[key] = max(share, leaks.get(key, 0.0))
        return [(text, items.ids[item], share) for (text, item), share in leaks.items()]

    return find


def _masks(words: list[bytes]) -> dict[bytes, int]:
    """For each word, a bit for every place where it stands."""
    masks: dict[bytes, int] = {}
    for n, word in enumerate(words):
        masks[word] = masks.get(word, 0) | 1 << n
    return masks


def common_length(masks: dict[bytes, int], size: int, passage: list[bytes]) -> int:
    """Length of the longest common subsequence of a passage and the text of ``masks``, a row of the table at a time as bits."""
    every = (1 << size) - 1
    rest = every
    for places in filter(None, map(masks.get, passage)):
        met = rest & places
        rest = (rest + met | rest - met) & every
    return size - rest.bit_count()
