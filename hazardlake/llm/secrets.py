"""Secrets in texts: fixed patterns, and strings that look random.

Patterns find assignments to names like ``password``, access keys and long
hexadecimal strings. What they find also serves as labelled samples of random
strings; ordinary long words are samples of identifiers. Two Markov models of
neighbouring characters, one for each, then judge every other long token by
the logarithm of how much likelier random text makes it. All of it is built-in
Spark expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# Kinds in the order in which spans of one start are listed, with pattern, group that is measured, and its least length.
PATTERNS = [("assign", ASSIGNED, 2, 6), ("access", ACCESS_KEY, 0, 20), ("hex", HEX, 0, 24)]
# Tokens that the models judge: long, and mixed from letters and digits as generated keys are.
TOKEN = r"[A-Za-z0-9+/_=-]{16,}"

# Classes of characters that the models tell apart: each letter and digit, and all others.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
CLASSES = len(ALPHABET) + 1


def secret_spans(text: Column, ratios: list[float]) -> Column:
    """All secrets of a text as an array of structs (start, kind, finish, name), by start and kind.

    Places count code points from 0, the end exclusive. Matches of one kind are
    taken from the left and don't overlap; one that is too short is dropped.
    ``ratios`` comes from ``fit_randomness``; tokens it finds that overlap no
    pattern's span have the name ``random``. A null text has none.
    """
    text = F.coalesce(text, F.lit(""))
    found = F.concat(*[_matches(text, pattern, group, least, kind) for kind, (_, pattern, group, least) in enumerate(PATTERNS)])
    tokens = F.filter(_matches(text, TOKEN, 0, 16, len(PATTERNS)), lambda t: _looks_random(t["value"], ratios))
    names = F.array(*[F.lit(p[0]) for p in PATTERNS], F.lit("random"))
    return F.transform(_once(F.array_sort(F.concat(found, tokens)), _without_overlaps), lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["finish"].alias("finish"), F.get(names, s["kind"]).alias("name")))


def fit_randomness(documents: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs, random strings against identifiers.

    Random strings are the values that the patterns match, identifiers the words
    of eight letters or more, both from all texts. An empty table gives zeros.
    """
    def values(pattern: str, group: int, least: int) -> Column:
        return F.filter(F.regexp_extract_all("text", F.lit(pattern), F.lit(group)), lambda v: (F.length(v) >= least) & v.rlike("[0-9]"))

    texts = documents.where("text IS NOT NULL")
    secrets = F.transform(F.concat(*[values(*p[1:]) for p in PATTERNS]), lambda v: F.struct(F.lit(True).alias("random"), v.alias("value")))
    words = F.transform(F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z0-9])[A-Za-z]{8,}"), F.lit(0)),
                        lambda v: F.struct(F.lit(False).alias("random"), v.alias("value")))
    # Texts repeat their words, so each different one is taken apart once.
    found = texts.select(F.explode(F.concat(secrets, words)).alias("found")).groupBy("found.random", "found.value").agg(F.count("*").alias("n"))
    pairs = found.select("random", "n", F.explode(_pairs(F.col("value"))).alias("pair"))
    counts = {r["pair"]: (r["r"], r["w"]) for r in pairs.groupBy("pair").agg(
        F.sum(F.when(F.col("random"), F.col("n")).otherwise(0)).alias("r"), F.sum(F.when(F.col("random"), 0).otherwise(F.col("n"))).alias("w")).collect()}
    random, words = (_chances([[counts.get(a * CLASSES + b, (0, 0))[side] for b in range(CLASSES)] for a in range(CLASSES)]) for side in (0, 1))
    return [math.log(r) - math.log(w) for r, w in zip(random, words, strict=True)]


def _chances(counts: list[list[int]], weight: float = 10) -> list[float]:
    """How likely each class follows each other one; where pairs are rare, the following class's own frequency decides."""
    total = sum(map(sum, counts)) + CLASSES
    own = [(sum(column) + 1) / total for column in zip(*counts, strict=True)]
    return [(n + weight * share) / (sum(row) + weight) for row in counts for n, share in zip(row, own, strict=True)]


def redact(text: Column, spans: Column) -> Column:
    """The text with ``[secret]`` in place of each span; spans that overlap become one."""
    # A place is found by counting from a string's start, so texts are cut into short strings first.
    width = 4_096
    cuts = F.transform(F.sequence(F.lit(0), F.length(text), F.lit(width)), lambda at: F.substring(text, at + 1, F.lit(width)))

    def between(strings: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / width).cast("int")
        near = F.slice(strings, first + 1, F.floor(end / width).cast("int") - first + 1)
        return F.substring(F.array_join(near, ""), start - first * width + 1, end - start)

    def marked(strings: Column) -> Column:
        """What stands before each span that begins after the end of all before it, with the mark, and what follows the last."""
        ends = _before(F.transform(spans, lambda s: s["finish"]), 0, F.greatest)
        pieces = F.zip_with(spans, ends, lambda s, end: F.when(
            s["start"] >= end, F.concat(between(strings, end, s["start"]), F.lit("[secret]"))))
        last = F.array_max(F.transform(spans, lambda s: s["finish"]))
        return F.concat(F.array_join(pieces, ""), between(strings, last, F.length(text)))

    return F.when(F.size(spans) > 0, _once(cuts, marked)).otherwise(text)


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = documents.select("doc_id", secret_spans(F.col("text"), fit_randomness(documents)).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["name"], s["start"].cast("string"), s["finish"].cast("string"))), ",")

    def counted(name: str) -> Column:
        return F.size(F.filter("found", lambda s: s["name"] == name)).cast("long").alias(f"n_{name}")

    return found.select("doc_id", *[counted(p[0]) for p in PATTERNS], F.sha2(listed(F.filter("found", lambda s: s["kind"] < len(PATTERNS))).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def _matches(text: Column, pattern: str, group: int, least: int, kind: int) -> Column:
    """Matches from the left as structs; what stands between them gives their places."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.zip_with(F.zip_with(found, measured, lambda f, m: F.struct(f.alias("value"), F.length(m).alias("size"))), F.split(text, pattern, -1),
                       lambda f, before: F.struct(f["value"].alias("value"), f["size"].alias("size"), F.length(before).alias("before")))
    none = F.array().cast("array<struct<start:int,kind:int,finish:int,value:string>>")

    def placed(parts: Column) -> Column:
        ends = _before(F.transform(parts, lambda p: p["before"] + F.coalesce(F.length(p["value"]), F.lit(0))), 0, lambda a, b: a + b)
        spans = F.zip_with(parts, ends, lambda p, end: F.struct(
            (end + p["before"]).alias("start"), F.lit(kind).alias("kind"), (end + p["before"] + F.length(p["value"])).alias("finish"),
            p["value"].alias("value"), p["size"].alias("size")))
        return F.transform(F.filter(spans, lambda s: s["size"] >= least), lambda s: F.struct(
            *[s[name].alias(name) for name in ("start", "kind", "finish", "value")]))

    return F.when(text.rlike(pattern), _once(parts, placed)).otherwise(none)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with a value that is used several times computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _before(values: Column, start: int, join: Callable[[Column, Column], Column]) -> Column:
    """For each number of an array, all numbers before it joined, from ``start`` on.

    An array only grows by being copied, so this goes by blocks of about as
    many numbers as there are blocks, and long arrays stay cheap.
    """
    def run(numbers: Column) -> Column:
        none = F.struct(F.lit(start).alias("now"), F.array().cast("array<int>").alias("found"))
        return F.aggregate(numbers, none, lambda state, n: F.struct(
            join(state["now"], n).alias("now"), F.concat(state["found"], F.array(state["now"])).alias("found")))

    def joined(blocks: Column) -> Column:
        return F.flatten(F.zip_with(blocks, run(blocks["now"])["found"], lambda block, at: F.transform(block["found"], lambda n: join(at, n))))

    def by_blocks(numbers: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(numbers))).cast("int")
        starts = F.when(F.size(numbers) > 0, F.sequence(F.lit(0), F.size(numbers) - 1, F.greatest(width, F.lit(1)))).otherwise(F.array().cast("array<int>"))
        return _once(F.transform(starts, lambda at: run(F.slice(numbers, at + 1, width))), joined)

    return _once(values, by_blocks)


def _without_overlaps(spans: Column) -> Column:
    """Sorted spans without those random tokens that overlap a pattern's span."""
    fixed, never = len(PATTERNS), 2**31 - 1
    ended = _before(F.transform(spans, lambda s: F.when(s["kind"] < fixed, s["finish"]).otherwise(0)), 0, F.greatest)
    begins = F.reverse(_before(F.reverse(F.transform(spans, lambda s: F.when(s["kind"] < fixed, s["start"]).otherwise(never))), never, F.least))
    near = F.zip_with(ended, begins, lambda end, begin: F.struct(end.alias("end"), begin.alias("begin")))
    kept = F.zip_with(spans, near, lambda s, n: F.when((s["kind"] < fixed) | (n["end"] <= s["start"]) & (n["begin"] >= s["finish"]), s))
    return F.filter(kept, lambda s: s.isNotNull())


def _pairs(value: Column) -> Column:
    """Numbers of the neighbouring character pairs of a string."""
    at = F.transform(F.split(value, ""), lambda c: F.pmod(F.position(c, F.lit(ALPHABET)) - 1, F.lit(CLASSES)))
    following = F.greatest(F.length(value) - 1, F.lit(0))
    return F.zip_with(F.slice(at, F.lit(1), following), F.slice(at, F.lit(2), following), lambda a, b: a * CLASSES + b)


def _looks_random(value: Column, ratios: list[float]) -> Column:
    """Whether random text makes a token at least e times likelier for every two characters."""
    total = F.aggregate(_pairs(value), F.lit(0.0), lambda s, p: s + F.get(F.lit(ratios), p))
    return value.rlike("[0-9]") & value.rlike("[A-Za-z]") & (total >= F.length(value) / 2)
