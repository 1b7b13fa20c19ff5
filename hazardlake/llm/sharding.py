"""A uniform shuffle of documents into shards of exact size.

Rows lie in cells by a hash. A matrix says how many rows of each
cell go to each shard; drawn from the multivariate hypergeometric law, it is
what a shuffle of all rows at once would give. Each cell then permutes its own
rows and deals them out by the matrix, and each shard permutes what it gets.
Only the matrix is drawn outside Spark's own functions.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def shuffle_into_shards(documents: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0) to all rows.

    Shards differ by one row at most. Every order of the rows is equally
    likely over seeds, and one seed gives the same order each time. Needs
    doc_id and keeps all other columns as they are, but for earlier ones named
    shard or slot. Draws depend on the whole row but for maps, so rows without a
    doc_id are shuffled like all others; equal rows lie in one cell and may
    change places. An empty table stays empty. Cells and their
    count grow with the square root of the rows, and so does the matrix.
    """
    kept = [c for c in documents.columns if c not in ("shard", "slot")]
    total = documents.count()
    cells = max(1, int(total**0.5))
    hashed = [c for c, kind in documents.dtypes if c in kept and "map<" not in kind and "variant" not in kind]
    rows = documents.select(F.struct(*kept).alias("row"), F.xxhash64(*hashed).alias("key")).select(
        "row", F.pmod(F.xxhash64("key", F.lit(f"cell {seed}")), F.lit(cells)).alias("cell"),
        F.xxhash64("key", F.lit(f"first {seed}")).alias("first_draw"),
        F.xxhash64("key", F.lit(f"second {seed}")).alias("second_draw"))
    counts = {r["cell"]: r["count"] for r in rows.groupBy("cell").count().collect()}
    bounds = [{"cell": cell, "bounds": line} for cell, line in zip(counts, draw_bounds(list(counts.values()), shards, seed), strict=True)]
    matrix = documents.sparkSession.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(bounds)), "array<struct<cell:bigint,bounds:array<bigint>>>")))
    # Each shard is permuted in parts, by ranges of the second draw.
    parts = max(1, cells // shards)
    within = Window.partitionBy("cell").orderBy("first_draw")
    dealt = (rows.withColumn("rank", F.row_number().over(within)).join(matrix, "cell")
             .withColumn("shard", F.size(F.filter("bounds", lambda b: b < F.col("rank"))))
             .withColumn("part", F.floor((F.shiftrightunsigned("second_draw", 32) * parts) / F.lit(2**32)))
             .select("row", "shard", "part", "second_draw"))
    before = (dealt.groupBy("shard", "part").agg(F.count("*").alias("count"))
              .select("shard", "part", (F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")).alias("before")))
    placed = F.row_number().over(Window.partitionBy("shard", "part").orderBy("second_draw"))
    return (dealt.withColumn("place", placed - 1).join(before, ["shard", "part"])
            .select("row.*", "shard", (F.col("before") + F.col("place")).alias("slot")))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in 40 shuffled shards of equal row counts."""
    placed = shuffle_into_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"), 40)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def draw_bounds(counts: list[int], shards: int, seed: int) -> list[list[int]]:
    """For each cell, how many of its rows go to the shards up to each one but the last."""
    rng = np.random.default_rng(seed)
    total = sum(counts)
    room = np.array([total // shards + (s < total % shards) for s in range(shards)], np.int64)
    lines = []
    for count in counts:
        if total < 10**9:
            drawn = rng.multivariate_hypergeometric(room, count, method="marginals")
        else:
            drawn = _draw_large(rng, room, count)
        room, total = room - drawn, total - count
        lines.append(np.cumsum(drawn)[:-1].tolist())
    return lines


def _draw_large(rng: np.random.Generator, room: np.ndarray, count: int) -> np.ndarray:
    """The same draw for totals that numpy's generator doesn't take, by the law's own probabilities around its mode."""
    drawn, total = np.zeros_like(room), int(room.sum())
    for s, good in enumerate(room.tolist()):
        bad = total - good
        mode = (good + 1) * (count + 1) // (total + 2)
        # What lies farther out is less likely than a double can tell from nothing.
        reach = 40 + int(12 * (count * good / max(total, 1)) ** 0.5)
        least, most = max(0, count - bad, mode - reach), min(good, count, mode + reach)
        k = np.arange(least, most, dtype=float)
        steps = np.log((good - k) * (count - k)) - np.log((k + 1) * (bad - count + k + 1))
        chances = np.append(0, np.cumsum(steps))
        sums = np.cumsum(np.exp(chances - chances.max()))
        drawn[s] = least + int(np.searchsorted(sums[:-1], rng.random() * sums[-1], "right"))
        total, count = bad, count - int(drawn[s])
    return drawn
