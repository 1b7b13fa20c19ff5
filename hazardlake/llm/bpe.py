"""Exact BPE encoding by the last token of every prefix, and decoding.

However a text goes on, the encoding of one of its prefixes never changes but
for its last tokens, and each prefix has exactly one last token. An automaton
of the vocabulary names all tokens that end at a place; of these, the one that
also tolerates the last token before it is the right one. So one pass over a
word stores a token for every prefix, and following them back from the end
gives the ids, in time that grows with the word's length and not its square.
"""

from __future__ import annotations

import json
import math
import os
from array import array
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hazardlake.llm.packing import PARTS, PLAIN, SHOWN, TOKENIZER_FILE

# Stands for the end of a word; byte-level vocabularies write no token with it.
ENDS = "\n"
# Bytes of ids that are decoded and handed on at once.
SLICE_BYTES = 4 << 20


def encode(text: Column, tokenizer: str) -> Column:
    """The token ids of a text, as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path, on every machine, of a lower-casing byte-level
    BPE file with word ends. Ids are those of the tokenizers library without
    added special tokens; special tokens written in a text count as such. A
    null or empty text has no ids.
    """

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = WordTokens(tokenizer)
        for texts in batches:
            yield pd.Series([words.encode(t) for t in texts], dtype=object)

    return ids(text)


def decode(ids: Column, tokenizer: str) -> Column:
    """The tokens of encoded ids, joined by blanks, as the library writes them for a file without a decoder.

    Ids that the tokenizer doesn't have are passed over. Null counts as no ids.
    """

    @F.pandas_udf("string")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = _names(tokenizer)
        for encoded in batches:
            yield pd.Series([_joined(names, e or b"") for e in encoded], dtype=object)

    return tokens(ids)


def encode_and_decode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, ids and decoded of all documents, in one pass and a few megabytes of text at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, names = WordTokens(tokenizer), _names(tokenizer)
        for batch in batches:
            start, held, ids = 0, 0, []
            for n, text in enumerate(batch["text"]):
                ids.append(words.encode(text.as_py()))
                held += len(ids[-1])
                if held > SLICE_BYTES or n == len(batch) - 1:
                    decoded = pa.array([_joined(names, e) for e in ids], pa.string())
                    yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(start, len(ids)), pa.array(ids, pa.binary()), decoded], ["doc_id", "ids", "decoded"])
                    start, held, ids = n + 1, 0, []

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids binary, decoded string")


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens every document has, with digests of its ids and of the text that they decode to."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    decoded = encode_and_decode(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def _names(tokenizer: str) -> dict[int, str]:
    """Every id's token."""
    return {n: token for token, n in Tokenizer.from_file(tokenizer).get_vocab(with_added_tokens=True).items()}


def _joined(names: dict[int, str], encoded: bytes) -> str:
    ids = array("I", encoded)
    try:
        return " ".join(map(names.__getitem__, ids))
    except KeyError:
        return " ".join([names[n] for n in ids if n in names])


class PrefixEncoder:
    """Encodes single words by the merges of a BPE model."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], ending: str):
        self.ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}
        made = {vocabulary[a + b]: (vocabulary[a], vocabulary[b], rank) for rank, (a, b) in enumerate(merges)}
        self.made = made
        self.tokens = ahocorasick.Automaton()
        for token, n in vocabulary.items():
            written = token.removesuffix(ending) + ENDS if ending and token.endswith(ending) else token
            self.tokens.add_word(written, (len(written), n))
        self.tokens.make_automaton()
        # Pairs of tokens, both ids in one number, with whether they are compatible.
        self.known: dict[int, bool] = {}

    def encode(self, word: str) -> list[int]:
        """The ids of a word in the model's characters."""
        word += ENDS
        last, starts, known = [-1] * (len(word) + 1), [0] * (len(word) + 1), self.known
        for end, (size, token) in self.tokens.iter(word):
            end += 1
            if last[end] < 0:
                start = end - size
                if start:
                    fits = known.get(last[start] << 32 | token)
                    if not (self.compatible(last[start], token) if fits is None else fits):
                        continue
                last[end], starts[end] = token, start
        ids, at = [], len(word)
        while at:
            ids.append(last[at])
            at = starts[at]
        return ids[::-1]

    def compatible(self, left: int, right: int) -> bool:
        """Whether two tokens in a row stay as they are, so that no merge joins parts of both."""
        if len(self.known) > 400_000:
            self.known.clear()
        fits = self.known[left << 32 | right] = left >= 0 and not self._merges_across(left, right)
        return fits

    def _merges_across(self, left: int, right: int) -> bool:
        """Whether a part at the end of ``left`` and one at the start of ``right`` meet before each goes into its own token.

        Of equal pairs the first is merged first: that is the one inside ``left``, or else the one across.
        """
        starting = self._edge(right, 0)
        return any(self.ranks.get((a, b), math.inf) < a_until and self.ranks[a, b] <= b_until
                   for a, a_until in self._edge(left, 1) for b, b_until in starting)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """What stands at one side (0 first, 1 last) of a token while it grows, each with the merge that ends it."""
        found = [(token, math.inf)]
        while token in self.made:
            *parts, rank = self.made[token]
            token = parts[side]
            found.append((token, rank))
        return found


class WordTokens(dict):
    """Encoded ids of words between blanks, each word encoded once; starts over beyond ``limit`` words.

    Words of plain Latin characters are split as the tokenizer's file says.
    All others take the file's own normalizer and splitter, around the special
    tokens in them.
    """

    def __init__(self, path: str, limit: int = 250_000):
        super().__init__()
        self.limit = limit
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            written = json.load(file)
        model = written["model"]
        self.encoder = PrefixEncoder(model["vocab"], [tuple(m) for m in model["merges"]], model["end_of_word_suffix"] or "")
        self.special = {t["content"]: t["id"] for t in written["added_tokens"]}
        self.borders = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.parts: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
            self.parts.clear()
        if word.isascii() and word.isalpha():
            part = word.lower()
            ids = array("I", self.encoder.encode(word)).tobytes() if part == word else self[part]
        elif PLAIN.fullmatch(word) and "<|" not in word:
            ids = b"".join([self._part(p if p.isascii() else "".join([SHOWN[b] for b in p.encode()])) for p in PARTS.findall(word.lower())])
        else:
            ids = b"".join(map(self._stretch, self.borders.split(word)))
        self[word] = ids
        return ids

    def _stretch(self, text: str) -> bytes:
        if text in self.special:
            return array("I", [self.special[text]]).tobytes()
        shown = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text)) if text else []
        return b"".join([self._part(part) for part, _ in shown])

    def _part(self, part: str) -> bytes:
        if part.isascii() and part.isalpha():
            return self[part]
        ids = self.parts.get(part)
        if ids is None:
            ids = self.parts[part] = array("I", self.encoder.encode(part)).tobytes()
        return ids
