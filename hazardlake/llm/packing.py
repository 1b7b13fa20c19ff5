"""Packing of tokenised documents into training sequences, by harmonic classes.

A piece of up to 1/k of a sequence belongs to class k, and k pieces of one
class fill a sequence. So each worker packs what it reads on its own, without
an exchange and without searching for a fitting gap. Documents may be cut:
full sequences come first, and a rest is cut so that its larger part is
exactly 1/k long.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
# Id that ends a document.
END = 1
SEQUENCE = 2048
# Parts of a document's rest below this length are not cut further.
LEAST_CUT = 64

# Characters up to U+024F that are neither blank nor control characters, nor change when lower-cased by other rules.
PLAIN = regex.compile("[!-~\u00a1-\u012f\u0131-\u024f]+")
# How the tokenizer splits words.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# Byte-level models write a byte as its Latin-1 character if that is visible, the others as characters from U+0100.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
SHOWN = {b: chr(b) for b in VISIBLE} | {b: chr(256 + n) for n, b in enumerate(sorted({*range(256)} - {*VISIBLE}))}

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Takes doc_id and text and returns one row for each piece of a document:
    doc_id, start (its document's tokens before it), length, ids (32-bit
    little-endian), doc_tokens, sequence_id and offset (its place in the
    sequence). ``tokenizer`` is the path, on every machine, of a
    lower-casing byte-level BPE file with word ends.
    Each document ends with one END token, so a null or empty text is one
    token long. Repeated rows are packed as often as they come. A sequence is
    numbered by the partition that packed it and a counter there; a partition
    that runs again packs the same, as long as its input comes in the same
    order. What a partition cannot fill at its end is cut to fill sequences.
    """
    return documents.select("doc_id", "text").mapInArrow(_pack(tokenizer, capacity), PIECES)


def pack_table(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens, with a checksum of its ids."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


class WordIds(dict):
    """Token ids of words between blanks, each word encoded once; starts over beyond ``limit`` words.

    The tokenizer never joins text across white space, so a text's ids are
    those of its words in a row. Words of plain Latin characters are split as
    the tokenizer's file says and go straight to its model; all others, and
    those that may hold a special token, take the tokenizer's whole path.
    """

    def __init__(self, path: str, limit: int = 400_000):
        super().__init__()
        self.limit = limit
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.parts: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
            self.parts.clear()
        if word.isascii() and word.isalpha():
            part = word.lower()
            ids = self.parts.get(part) or self._part(part)
        elif PLAIN.fullmatch(word) and "<|" not in word:
            ids = b"".join([self.parts.get(part) or self._part(part) for part in PARTS.findall(word.lower())])
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def _part(self, part: str) -> bytes:
        shown = part if part.isascii() else "".join([SHOWN[b] for b in part.encode()])
        ids = self.parts[part] = array("I", [t.id for t in self.model.tokenize(shown)]).tobytes()
        return ids


def cut(tokens: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: whole sequences, then parts that are exactly 1/k of one, then a short rest."""
    pieces = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest > LEAST_CUT:
        part = capacity // -(-capacity // rest)
        pieces.append(part)
        rest -= part
    return pieces + [rest] * (rest > 0)


def _pack(path: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordIds(path)
        number = TaskContext.get().partitionId() << 33
        # Pieces that wait for others of their class.
        open_classes: dict[int, list[tuple]] = {}
        for batch in batches:
            for documents in _slices(batch):
                done, number = _placed(documents, known, open_classes, capacity, number)
                yield _table(done)
        done, offset = [], 0
        for doc, start, ids, total in (piece for k in sorted(open_classes) for piece in open_classes[k]):
            while len(ids):
                part = ids[: 4 * (capacity - offset)]
                done.append((doc, start, part, total, number, offset))
                start, ids, offset = start + len(part) // 4, ids[len(part):], offset + len(part) // 4
                if offset == capacity:
                    number, offset = number + 1, 0
        if done:
            yield _table(done)

    return run


def _slices(batch: pa.RecordBatch, characters: int = 4_000_000) -> Iterator[list[tuple[int, list[str]]]]:
    """Documents as words, in lists of a few megabytes."""
    found, held = [], 0
    for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
        found.append((doc, (text or "").replace("\n", " ").split(" ")))
        held += len(text or "")
        if held >= characters:
            yield found
            found, held = [], 0
    yield found


def _placed(documents: list, known: WordIds, open_classes: dict, capacity: int, number: int) -> tuple[list[tuple], int]:
    """Pieces of the sequences that these documents complete, and the next sequence's number."""
    done, end = [], array("I", [END]).tobytes()
    for doc, words in documents:
        ids = b"".join(map(known.__getitem__, words)) + end
        start, total = 0, len(ids) // 4
        for length in cut(total, capacity):
            waiting = open_classes.setdefault(capacity // length, [])
            waiting.append((doc, start, ids[4 * start: 4 * (start + length)], total))
            start += length
            if len(waiting) == capacity // length:
                offset = 0
                for owner, at, part, tokens in waiting:
                    done.append((owner, at, part, tokens, number, offset))
                    offset += len(part) // 4
                waiting.clear()
                number += 1
    return done, number


def _table(pieces: list[tuple]) -> pa.RecordBatch:
    docs, starts, ids, totals, numbers, offsets = zip(*pieces, strict=True) if pieces else ([],) * 6
    longs = [pa.array(x, pa.int64()) for x in (docs, starts, [len(i) // 4 for i in ids], totals, numbers, offsets)]
    return pa.RecordBatch.from_arrays([*longs[:3], pa.array(ids, pa.binary()), *longs[3:]],
                                      ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

