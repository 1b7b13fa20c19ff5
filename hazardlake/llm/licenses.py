"""Licence notices in texts, misspelt ones included.

A notice that may differ in k characters is split into k + 1 parts. Whatever
the differences, one part then stands unchanged in the text, so plain string
search finds all candidates. Only around those does a regular expression with
a bounded number of errors decide, and say where the notice begins and ends.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Phrases with their labels, which count as base labels where they stand word for word.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# More notices, found with the same tolerance.
NOTICES = PHRASES | {
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution": "cc-by",
}
# One error is allowed for so many characters of a notice.
CHARACTERS_PER_ERROR = 11

# Words consist of digits, letters a-z and all characters beyond ASCII; A-Z become lower case.
_WORDS = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def find_notices(text: Column, notices: dict[str, str] | None = None) -> Column:
    """Struct of n_words and ``found``, an array of (label, notice, first_word, n_words, errors) by place.

    ``notices`` maps phrases of plain lower-case words to labels. Every place
    where a phrase stands word for word is found with 0 errors. Other places
    differ in up to one character for each CHARACTERS_PER_ERROR of the phrase
    (inserted, deleted or replaced), begin and end at word boundaries, and
    overlap no exact place of the phrase. A null text has no words.
    """
    searches = [_Search(phrase, label) for phrase, label in (notices or NOTICES).items()]

    @F.pandas_udf("n_words long, found array<struct<label:string,notice:string,first_word:long,n_words:long,errors:int>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            counts, found = [], []
            for text in texts:
                words = (text or b"").translate(_WORDS).split()
                line = b" %b " % b" ".join(words)
                counts.append(len(words))
                found.append([])
                at, before = 0, 0  # a place in the line, and the words that begin before it
                for start, end, errors, label, notice in sorted(hit for s in searches for hit in s.hits(line)):
                    at, before = start, before + line.count(b" ", at, start)
                    found[-1].append({"label": label, "notice": notice, "first_word": before - 1,
                                      "n_words": line.count(b" ", start, end) + 1, "errors": errors})
            yield pd.DataFrame({"n_words": counts, "found": found})

    return search(text.cast("binary"))


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document: how many phrases stand word for word and where, and all labels.

    The score is 1 for a document with an exact phrase, less for one with
    misspelt notices only, and 0 without any.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scanned = documents.select("doc_id", find_notices(F.col("text")).alias("scan")).select("doc_id", "scan.*")
    base = F.filter("found", lambda f: (f["errors"] == 0) & f["notice"].isin(*PHRASES))

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(found["label"])), ",")

    closeness = F.transform("found", lambda f: 1 - f["errors"] * 2 / F.length(f["notice"]))
    return scanned.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base")["first_word"]).alias("first_word"), F.array_max(F.col("base")["first_word"]).alias("last_word"),
        labels(F.col("base")).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(closeness), F.lit(0.0)).alias("score"))


class _Search:
    """One notice: its parts with their places, and the expression that decides."""

    def __init__(self, phrase: str, label: str):
        self.phrase, self.label, self.exact = phrase, label, b" %b " % phrase.encode()
        self.errors = len(phrase) // CHARACTERS_PER_ERROR
        edges = [len(phrase) * i // (self.errors + 1) for i in range(self.errors + 2)]
        self.parts = [(a, phrase[a:b].encode()) for a, b in zip(edges, edges[1:], strict=False)]
        self.pattern = b"(?b)(?<= )(?:%b){e<=%d}(?= )" % (regex.escape(phrase, literal_spaces=True).encode(), self.errors)

    def hits(self, line: bytes) -> list[tuple[int, int, int, str, str]]:
        """Start, end, errors, label and notice of all places in a line of words."""
        size, found = len(self.phrase), {}
        candidates = []
        for offset, part in self.parts:
            at = line.find(part)
            while at >= 0:
                start = at - offset
                if start > 0 and line.startswith(self.exact, start - 1):
                    found[start] = (start, start + size, 0, self.label, self.phrase)
                elif self.errors:
                    candidates.append(start)
                at = line.find(part, at + 1)
        exact = sorted(found)

        def free(start: int, end: int) -> bool:
            """Whether no exact place, all of one length, overlaps."""
            after = bisect_right(exact, start - size)
            return after == len(exact) or exact[after] >= end

        for start in candidates:
            low = max(0, start - self.errors - 1)
            hit = regex.search(self.pattern, line, pos=low, endpos=min(len(line), start + size + self.errors + 1))
            if hit and free(*hit.span()) and line[hit.start()] != 32 and line[hit.end() - 1] != 32:
                found.setdefault(hit.start(), (hit.start(), hit.end(), sum(hit.fuzzy_counts), self.label, self.phrase))
        return list(found.values())
