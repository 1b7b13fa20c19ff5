"""How quality filters overlap: what each removes, alone and after the others, in every order.

Word counts come from a sparse document-term matrix, stored in shards of
compressed sparse rows. A row's sum is a document's number of words, its
number of entries that of its distinct words. Each shard first numbers its own
words; a dictionary over all shards then gives every word one column. Filters
judge each document once, and only the counts of documents that fail the same
filters are combined for all orders.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from hazardlake.llm.storage import saved

# Bytes of text that go into one shard, except for a longer single text.
SHARD_BYTES = 16 << 20
# The dictionary is numbered in so many parts, each of a few words.
DICTIONARY_PARTS = 1 << 20
# A word's number in its shard and its column share one 64-bit number.
COLUMN_BITS = 38


def document_term_matrix(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The matrix that says how often each document has each word, in shards, and the columns of each shard's words.

    Takes text and at least one other column. The first table has shard,
    documents (the other columns of its rows, in order), starts (where each
    row's entries begin, and the end of the last), numbers and counts (of all
    entries in a row, one after the other) and words, by their numbers. Numbers
    are a shard's own; in the second table, ``columns`` lists for each shard the matrix's column of every
    number, which is the same for a word in all shards. Words are what space,
    tab, line feed, vertical tab, form feed and carriage return part, as they
    are written. Null and empty texts have rows without entries. Repeated rows
    stay, and an empty table has no shards.
    """
    others = F.struct(*[c for c in documents.columns if c != "text"]).alias("document")
    rows = documents.select(others, F.col("text").cast("binary").alias("text"))
    numbers = StructType.fromDDL("starts array<int>, numbers array<int>, counts array<int>, words array<binary>")
    shards = saved(rows.mapInArrow(_count_words, StructType(
        [*StructType.fromDDL("shard long"), StructField("documents", ArrayType(rows.schema["document"].dataType)), *numbers])), "document-term-matrix", rows_per_file=1)

    words = shards.select("shard", F.posexplode("words").alias("number", "word")).withColumn(
        "part", F.pmod(F.xxhash64("word"), F.lit(DICTIONARY_PARTS)))
    column = (F.dense_rank().over(Window.partitionBy("part").orderBy("word")) - 1) * DICTIONARY_PARTS + F.col("part")
    numbered = F.shiftleft(F.col("number").cast("long"), COLUMN_BITS).bitwiseOR(column)
    columns = words.select("shard", numbered.alias("numbered")).groupBy("shard").agg(F.sort_array(F.collect_list("numbered")).alias("numbered"))
    return shards, saved(columns.select("shard", F.transform(
        "numbered", lambda n: n.bitwiseAND(F.lit((1 << COLUMN_BITS) - 1))).alias("columns")), "columns", rows_per_file=1)


def count_words(matrix: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """The documents of a matrix's shards, each with n_words (its row's sum) and n_distinct (its row's entries).

    ``patterns`` names more columns, each with a pattern of a word's parts to
    count: a pattern is looked for once in each word, and the matrix then gives
    the sum for every document.
    """
    document = matrix.schema["documents"].dataType.elementType
    names = ["n_words", "n_distinct", *patterns]
    sums = matrix.select("documents", "starts", "numbers", "counts", "words").mapInArrow(
        _row_sums(patterns), StructType([StructField("document", document), *StructType.fromDDL(", ".join(f"{n} long" for n in names))]))
    return sums.select("document.*", *names)


def audit_filters(judged: DataFrame, filters: str, losses: list[str]) -> DataFrame:
    """What each filter does at each step of every order, per part.

    ``judged`` has part, failed (an array of one-letter names out of
    ``filters``), n (how many documents the row stands for) and, for each name in
    ``losses``, how many of them are such a loss. Returns, for each part,
    filter_order and step (from 1): kept, removed, redundant (failing, but
    removed before), unique_fails (failing this filter only), each loss among
    the removed, and shapley (removed by this filter, summed over all orders).
    A part is there with all orders, zeros included.
    """
    pattern = F.aggregate("failed", F.lit(0), lambda bits, name: bits.bitwiseOR(
        F.call_function("shiftleft", F.lit(1), F.position(name, F.lit(filters)) - 1)))
    counts = judged.withColumn("pattern", pattern).groupBy("part", "pattern").agg(*[F.sum(c).alias(c) for c in ("n", *losses)])
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("pattern", "n", *losses)).alias("found"))
    bit = {name: 1 << k for k, name in enumerate(filters)}
    steps = [("".join(order), k + 1, sum(bit[name] for name in order[:k]), bit[order[k]])
             for order in permutations(sorted(filters)) for k in range(len(order))]
    names, numbers, earlier, own = (F.lit(list(values)) for values in zip(*steps, strict=True))
    each = parts.select("part", "found", F.explode(F.arrays_zip(
        names.alias("filter_order"), numbers.alias("step"), earlier.alias("earlier"), own.alias("own"))).alias("at")).select("part", "found", "at.*")

    def total(holds: Callable[[Column], Column], value: Callable[[Column], Column]) -> Column:
        return F.aggregate("found", F.lit(0).cast("long"), lambda sum_, p: sum_ + F.when(holds(p["pattern"]), value(p)).otherwise(0).cast("long"))

    def fails(pattern: Column) -> Column:
        return pattern.bitwiseAND(F.col("own")) != 0

    def gone(pattern: Column) -> Column:
        return pattern.bitwiseAND(F.col("earlier")) != 0

    # Of the filters that a document fails, each comes first in an equal share of all orders.
    share = F.lit(factorial(len(filters)))
    return each.select(
        "part", "filter_order", "step",
        total(lambda p: ~fails(p) & ~gone(p), lambda p: p["n"]).alias("kept"),
        total(lambda p: fails(p) & ~gone(p), lambda p: p["n"]).alias("removed"),
        total(lambda p: fails(p) & gone(p), lambda p: p["n"]).alias("redundant"),
        total(lambda p: p == F.col("own"), lambda p: p["n"]).alias("unique_fails"),
        *[total(lambda p: fails(p) & ~gone(p), lambda p, loss=loss: p[loss]).alias(loss) for loss in losses],
        total(fails, lambda p: p["n"] * share / F.bit_count(p["pattern"])).alias("shapley"))


def judge_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Groups of documents that fail the same of five filters, as ``audit_filters`` takes them.

    A: fewer than 200 words. B: fewer than half of the words are distinct. C:
    more than 2% of the characters are A-Z. D: one of ``#$%&*|`` is there. E: a
    smaller doc_id has the same text. ``documents`` has doc_id, text and
    source, ``labels`` doc_id, quality and toxic. The part is the source. A null
    text or source counts as an empty one. A row without doc_id is no copy and
    makes none. good_lost counts documents with quality 1, toxic_lost those with
    toxic 1; if a document has several labels, one of them is enough.
    """
    text = F.coalesce("text", F.lit(""))
    matrix, _ = document_term_matrix(documents.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"),
        F.length(text).alias("n_chars"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest")))
    words = count_words(matrix, {"n_capitals": "[A-Z]", "n_marks": "[#$%&*|]"}).withColumns({
        "A": F.col("n_words") < 200, "B": F.col("n_distinct") * 100 < F.col("n_words") * 50,
        "C": F.col("n_capitals") * 100 > F.col("n_chars") * 2, "D": F.col("n_marks") > 0})
    failed = F.array_compact(F.array(*[F.when(F.col(name), F.lit(name)) for name in "ABCD"]))
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.coalesce(F.max((F.col("quality") == 1).cast("int")), F.lit(0)).alias("good_lost"),
        F.coalesce(F.max((F.col("toxic") == 1).cast("int")), F.lit(0)).alias("toxic_lost"))
    losses = [F.coalesce(c, F.lit(0)).alias(c) for c in ("good_lost", "toxic_lost")]
    rows = words.select("doc_id", "part", "digest", failed.alias("failed")).join(known, "doc_id", "left").select("doc_id", "part", "digest", "failed", *losses)
    # Equal texts fail the same filters, so a text's copies come down to a few groups before they meet.
    same = ["digest", "part", "failed", "good_lost", "toxic_lost"]
    groups = rows.groupBy("doc_id", *same).agg(F.count("*").alias("n")).groupBy(*same).agg(
        F.sum("n").alias("n"), F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("unnamed"))
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    firsts = F.col("unnamed") + F.when(F.col("first.doc_id") == smallest, F.col("first.n")).otherwise(0)
    split = groups.withColumn("firsts", firsts).select("part", "good_lost", "toxic_lost", F.explode(F.array(
        F.struct(F.col("failed"), F.col("firsts").alias("n")),
        F.struct(F.array_append("failed", F.lit("E")).alias("failed"), (F.col("n") - F.col("firsts")).alias("n")))).alias("of"))
    return split.select("part", "of.failed", "of.n", *[(F.col(c) * F.col("of.n")).alias(c) for c in ("good_lost", "toxic_lost")])


def audit_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each source of the documents, in all 120 orders."""
    documents, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_filters(judge_documents(documents, labels), "ABCDE", ["good_lost", "toxic_lost"])


class _Numbers(dict):
    """Numbers words from 0 in the order in which they come."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId() << 33
    for batch in batches:
        start = 0
        while start < len(batch):
            known, starts, numbers, counts, held, end = _Numbers(), array("i", [0]), array("i"), array("i"), 0, start
            while end < len(batch) and (end == start or held < SHARD_BYTES):
                text = batch["text"][end].as_py() or b""
                found = Counter(text.split())
                numbers.extend(map(known.__getitem__, found))
                counts.extend(found.values())
                starts.append(len(numbers))
                held, end = held + len(text), end + 1
            columns = [pa.array([shard], pa.int64()), _one_row(batch["document"].slice(start, end - start)),
                       *[_one_row(pa.array(np.frombuffer(x, np.int32))) for x in (starts, numbers, counts)], _one_row(pa.array(list(known), pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "documents", "starts", "numbers", "counts", "words"])
            shard, start = shard + 1, end


def _one_row(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _row_sums(patterns: dict[str, str]):
    names = ["document", "n_words", "n_distinct", *patterns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                documents, starts, numbers, counts, words = (batch[c][k].values for c in ("documents", "starts", "numbers", "counts", "words"))
                starts, numbers, counts = (x.to_numpy() for x in (starts, numbers, counts))
                found = [pc.count_substring_regex(words, pattern).to_numpy()[numbers] * counts for pattern in patterns.values()]
                sums = [np.diff(np.append(0, np.cumsum(x, dtype=np.int64))[starts]) for x in (counts, *found)]
                yield pa.RecordBatch.from_arrays([documents, pa.array(sums[0]), pa.array(np.diff(starts).astype(np.int64)), *map(pa.array, sums[1:])], names)

    return run
