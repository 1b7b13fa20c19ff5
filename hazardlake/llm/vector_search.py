"""Exact search for the vectors with the largest inner products, by two trees at once.

Queries and data lie in the same top-level nodes, each around a pivot. Every
group of queries first searches its own node, which gives each query a worst
score to beat. By the radii of both sides, a node is then passed over if no
pair with it can beat the worst score of a group. Within a task, cover trees
over the queries and over a block of data go on in the same way down to small
leaves, where scores are computed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardlake.llm.storage import saved

MOST_NODES, NODE_ROWS = 256, 4_096
BLOCK_ROWS, GROUP_ROWS = 32_768, 1_024
# Queries that a task compares with a block, and scores that it computes at once.
SENT_ROWS, SCORES = 8_192, 1 << 22
LEAF, FANOUT = 256, 16

FOUND = "query_id long, vec_id long, score long"


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: query_id, rank, vec_id, score.

    Both tables have vec_id and vector, an array of whole numbers; a shorter
    vector goes on with zeros. A query never finds its own vec_id. Equal
    scores are ranked by the smaller vec_id. With fewer than k others, all are
    returned. Scores are exact up to 2^53. Pivots come from a sample of up to
    2,048 vectors; they decide how much is passed over, not what is found. A
    vec_id that stands in several rows of ``queries`` is searched once, with
    the first of its vectors in order; equal rows of ``vectors`` all count.
    """
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    # Equal vectors may fill a node; it is then searched in several blocks.
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(2_048).collect()
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    if not sample or not width:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = spread(_matrix([r["vector"] for r in sample], width), min(MOST_NODES, max(1, vectors.count() // NODE_ROWS)))
    data, asked = (saved(df.select("vec_id", "vector").mapInPandas(_place(pivots), "vec_id long, vector array<double>, node int, distance double"), name)
                   for df, name in ((vectors, "vectors"), (queries, "queries")))
    nodes = {r["node"]: (r["radius"], -(-r["rows"] // BLOCK_ROWS))
             for r in data.groupBy("node").agg(F.max("distance").alias("radius"), F.count("*").alias("rows")).collect()}
    groups = {r["node"]: -(-r["rows"] // GROUP_ROWS) for r in asked.groupBy("node").agg(F.count("*").alias("rows")).collect()}
    blocks = _number(nodes, lambda n: n[1])
    data = data.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.get(blocks, "node")).cast("int"))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.get(_number(groups, int), "node")).cast("int")).withColumn("worst", F.lit(None).cast("double"))
    own = asked.withColumn("target", F.col("node"))
    near = saved(_search(own, own.groupBy("target").agg(F.count("*").alias("rows")), data, blocks, k), "near")
    beaten = _best(near, k).groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).cast("double").alias("worst"))
    asked = asked.drop("worst").join(beaten.withColumnRenamed("query_id", "vec_id"), "vec_id", "left")
    bounds = asked.groupBy("node", "part").agg(
        F.max("distance").alias("radius"), F.min(F.coalesce("worst", F.lit(float("-inf")))).alias("worst"), F.count("*").alias("rows"))
    targets = saved(bounds.select("node", "part", "rows", F.explode(_reachable(pivots, nodes)("node", "radius", "worst")).alias("target")), "targets")
    far = _search(asked.join(targets.drop("rows"), ["node", "part"]), targets.groupBy("target").agg(F.sum("rows").alias("rows")), data, blocks, k)
    return _best(near.unionByName(far), k).select("query_id", "rank", "vec_id", "score")


def match_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches for every fiftieth embedding among all others.

    Components count in steps of 1/256, rounded down. Vectors that are null or
    hold null or non-finite components take no part.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").where(F.col("embedding").isNotNull() & usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_matches(vectors, vectors.where("vec_id % 50 = 0"))


def _matrix(vectors, width: int) -> np.ndarray:
    """Vectors as rows of floats, short ones filled with zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors, strict=True):
        row[: len(vector)] = vector
    return rows


def _number(values: dict, of: Callable) -> F.Column:
    """An array with a positive number for each node."""
    return F.lit([int(of(values[n])) if n in values else 1 for n in range(max(values, default=0) + 1)])


def spread(points: np.ndarray, count: int, radius: float = 0.0) -> np.ndarray:
    """Up to ``count`` points, each the farthest from those before, until all others lie within ``radius``."""
    chosen, nearest = [0], np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < count and nearest.max() > radius:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, np.linalg.norm(points - points[chosen[-1]], axis=1))
    return points[chosen]


def _nearest(points: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    node = ((pivots**2).sum(axis=1) - 2 * points @ pivots.T).argmin(axis=1)
    return node, np.linalg.norm(points - pivots[node], axis=1)


def _place(pivots: np.ndarray):
    def run(batches):
        for batch in batches:
            points = _matrix(batch["vector"], pivots.shape[1])
            node, distance = _nearest(points, pivots)
            yield pd.DataFrame({"vec_id": batch["vec_id"], "vector": list(points), "node": node.astype(np.int32), "distance": distance})

    return run


def _bound(centre, radius, other, other_radius):
    """No inner product of a point around one centre with a point around the other is larger."""
    size, other_size = np.linalg.norm(centre, axis=-1), np.linalg.norm(other, axis=-1)
    most = (centre * other).sum(axis=-1) + size * other_radius + other_size * radius + radius * other_radius
    return most + 1e-9 * (1 + (size + radius) * (other_size + other_radius))


def _reachable(pivots: np.ndarray, nodes: dict):
    """Nodes, other than its own, in which a group of queries can find a better or equal score."""
    names = np.array(sorted(nodes))
    radii = np.array([nodes[n][0] for n in names])

    @F.pandas_udf("array<int>")
    def reachable(node: pd.Series, radius: pd.Series, worst: pd.Series) -> pd.Series:
        return pd.Series([names[(_bound(pivots[n], r, pivots[names], radii) >= w) & (names != n)].astype(np.int32)
                          for n, r, w in zip(node, radius, worst, strict=True)])

    return reachable


def _search(asked: DataFrame, counts: DataFrame, data: DataFrame, blocks: F.Column, k: int) -> DataFrame:
    """The best k of every block that a group of queries is sent to; ``counts`` has the queries (rows) of each target.

    Where many queries meet a node, they come in shares, and each share gets its own copy of the node's blocks.
    """
    found = {r["target"]: -(-r["rows"] // SENT_ROWS) for r in counts.collect()}
    shares = _number(found, int)
    share = F.pmod(F.xxhash64("vec_id", "target"), F.coalesce(F.get(shares, "target"), F.lit(1))).cast("int")
    sent = asked.withColumn("share", share).withColumn("block", F.explode(F.sequence(F.lit(0), F.get(blocks, "target") - 1))).select(
        "vec_id", "vector", "worst", F.col("target").alias("node"), "block", "share")
    copies = data.withColumn("share", F.explode(F.sequence(F.lit(0), F.coalesce(F.get(shares, "node"), F.lit(1)) - 1)))
    keys = ["node", "block", "share"]
    return sent.groupBy(*keys).cogroup(copies.groupBy(*keys)).applyInPandas(_search_block(k), FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


class Tree:
    """A cover tree: points around a centre, and children that cover them with about half its radius."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, centre: np.ndarray):
        self.rows, self.centre = rows, centre
        distance = np.linalg.norm(points[rows] - centre, axis=1)
        self.radius = float(distance.max())
        self.children: list[Tree] = []
        if len(rows) > LEAF and self.radius > 0:
            centres = spread(points[rows], FANOUT, self.radius / 2)
            node, _ = _nearest(points[rows], centres)
            if (node != node[0]).any():
                self.children = [Tree(points, rows[node == n], centres[n]) for n in np.unique(node)]


def _search_block(k: int):
    def run(asked: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or data.empty:
            return pd.DataFrame(columns=["query_id", "vec_id", "score"])
        queries, points = np.stack(asked["vector"]), np.stack(data["vector"])
        scores, ids = search_trees(queries, asked["vec_id"].to_numpy(), asked["worst"].fillna(-np.inf).to_numpy(float), points, data["vec_id"].to_numpy(), k)
        row, column = np.nonzero(scores > -np.inf)
        return pd.DataFrame({"query_id": asked["vec_id"].to_numpy()[row], "vec_id": ids[row, column], "score": scores[row, column].astype(np.int64)})

    return run


def search_trees(queries, query_ids, worst, points, ids, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The best k scores of each query, with ids; only scores of at least ``worst`` matter."""
    best, best_ids = np.full((len(queries), k), -np.inf), np.full((len(queries), k), np.iinfo(np.int64).max)
    stack = [(Tree(queries, np.arange(len(queries)), queries[0]), Tree(points, np.arange(len(points)), points[0]))]
    while stack:
        q, d = stack.pop()
        if _bound(q.centre, q.radius, d.centre, d.radius) < np.maximum(best[q.rows, -1], worst[q.rows]).min():
            continue
        if d.children or q.children:
            pairs = [(a, b) for a in q.children or [q] for b in d.children or [d]]
            stack += sorted(pairs, key=lambda p: float(p[0].centre @ p[1].centre))
            continue
        # Equal vectors make leaves of any size.
        step = max(1, SCORES // len(d.rows))
        for start in range(0, len(q.rows), step):
            rows = q.rows[start: start + step]
            scores = queries[rows] @ points[d.rows].T
            scores[query_ids[rows][:, None] == ids[d.rows]] = -np.inf
            floor = np.maximum(best[rows, -1], worst[rows])
            for at in np.flatnonzero((scores >= floor[:, None]).any(axis=1)):
                row, better = rows[at], np.flatnonzero((scores[at] >= floor[at]) & (scores[at] > -np.inf))
                all_scores, all_ids = np.append(best[row], scores[at][better]), np.append(best_ids[row], ids[d.rows[better]])
                order = np.lexsort((all_ids, -all_scores))[:k]
                best[row], best_ids[row] = all_scores[order], all_ids[order]
    return best, best_ids
