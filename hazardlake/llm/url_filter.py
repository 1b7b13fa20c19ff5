"""Filtering of pages by a list of URL prefixes, through a blocked Bloom filter.

The list may hold billions of entries, while few pages match one. A Bloom
filter of the list's canonical URLs, one 64-bit block for each entry's bits,
is small enough to be at hand in every task. It lets few others pass than
pages that are listed; an exact join with the list then removes those others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Blocks of the filter at most, 8 bytes each: a proven bound for what every task holds.
MOST_BLOCKS = 1 << 20
BITS_PER_ENTRY = 4

# Listed hosts and paths with what to do with their pages.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def filter_urls(pages: DataFrame, listed: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to all pages.

    ``pages`` has a url and keeps its other columns, but for earlier ones with
    the names of the new. ``listed`` has host (lower case), path and verdict. An
    entry fits its host and all subdomains where the url's path starts with
    its path. The longest fitting entry wins, of equally long ones the first
    in order, and names the rule; a page that none fits has no rule and the
    verdict ``otherwise``. The host is what follows the first ``://`` up to
    ``/``, ``?``, ``#`` or the end, with A-Z in lower case; the path goes on up
    to ``?``, ``#`` or the end. Both are empty for null and for text without
    ``://``.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    listed = listed.where("host IS NOT NULL AND path IS NOT NULL").groupBy(
        F.concat("host", "path").alias("rule")).agg(F.min("verdict").alias("verdict"), F.first(F.length("path")).alias("length"))
    lengths = [r["length"] for r in listed.select("length").distinct().collect()]
    blocks = min(MOST_BLOCKS, max(64, listed.count() // 4))
    # Each URL is looked up once, however many pages have it.
    keys = pages.where("url IS NOT NULL").select("url").distinct().select("url", *_parts(F.col("url"))).select(
        "url", F.explode(_prefixes(F.col("host"), F.col("path"), lengths)).alias("rule"))
    sieve = listed.select(*_bits(F.col("rule"), blocks)).groupBy("block").agg(F.bit_or("bits").alias("filled"))
    possible = (keys.select("url", "rule", *_bits(F.col("rule"), blocks)).join(F.broadcast(sieve), "block")
                .where(F.col("filled").bitwiseAND(F.col("bits")) == F.col("bits")).select("url", "rule"))
    best = (possible.join(listed.select("rule", "verdict"), "rule").groupBy("url")
            .agg(F.min(F.struct(-F.length("rule"), "rule", "verdict")).alias("best")))
    return pages.select("url", F.struct(*kept).alias("page")).join(best, "url", "left").select(
        "page.*", *_parts(F.col("url")), F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by the rules on hosts and paths."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    rules = spark.sql("SELECT * FROM VALUES " + ", ".join(map(str, RULES)) + " AS rules(host, path, verdict)")
    return filter_urls(pages, rules).drop("url")


def _parts(url: Column) -> tuple[Column, Column]:
    host, path = (F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", k), F.lit("")) for k in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"), path.alias("path")


def _prefixes(host: Column, path: Column, lengths: list[int]) -> Column:
    """All entries that would fit: the host and what it is a subdomain of, each with the path's starts of the listed lengths."""
    hosts = F.transform(F.sequence(F.lit(1), F.size(F.split(host, "[.]"))), lambda k: F.call_function("substring_index", host, F.lit("."), -k))
    starts = F.transform(F.filter(F.lit(lengths), lambda n: n <= F.length(path)), lambda n: F.substring(path, F.lit(1), n))
    return F.array_distinct(F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda s: F.concat(h, s)))))


def _bits(rule: Column, blocks: int) -> tuple[Column, Column]:
    """The block of an entry, and its bits there."""
    places = F.xxhash64(rule, F.lit("bits"))
    bits = F.lit(0).cast("long")
    for k in range(BITS_PER_ENTRY):
        place = F.shiftrightunsigned(places, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return F.pmod(F.xxhash64(rule), F.lit(blocks)).alias("block"), bits.alias("bits")
