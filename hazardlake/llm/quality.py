"""Quality scores from how well two compression dictionaries fit a text.

One zstandard dictionary is built from texts labelled good and one from texts
labelled bad. A text that compresses better with the first looks like good
text. The difference of both compressed sizes, per byte of text, and the
compressed size itself (repeated text shrinks to almost nothing with either
dictionary) go through a logistic curve fitted on other labelled texts, which
makes the score a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEVEL = 3
DICTIONARY_BYTES = 65_536
EXCERPTS, EXCERPT_CHARS = 2, 2_000


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the logistic curve's weights; ``prior`` scores all texts where no curve could be fitted."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]
    prior: float


def fit_quality_model(documents: DataFrame, labels: DataFrame, max_rows: int = 4_000) -> QualityModel:
    """Fit on at most ``max_rows`` labelled documents of each class.

    ``documents`` has doc_id and text, ``labels`` has doc_id and quality (1
    good, 0 bad; other values and null are passed over). The sample is drawn
    by a hash of doc_id, so it is the same in every run. Half of it builds the
    dictionaries, from up to two excerpts a document; the other half, whole
    texts scored where they lie, fits the curve. With no labels of one class
    every text gets the share of good labels (0.5 with no labels at all).
    """
    labels = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("quality").alias("quality")))
    counts = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    prior = counts.get(1, 0) / sum(counts.values()) if counts else 0.5
    if len(counts) < 2:
        return QualityModel(b"", b"", (), prior)
    order = F.xxhash64("doc_id")
    drawn = [labels.where(F.col("quality") == q).orderBy(order, "doc_id").limit(max_rows) for q in (0, 1)]
    drawn = drawn[0].unionByName(drawn[1]).withColumn("builds", F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)) == 0)
    sample = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(drawn), "doc_id")
    excerpts = sample.where("builds").select("quality", F.explode(_excerpts("doc_id", "text")).alias("excerpt")).collect()
    good, bad = (_dictionary([r["excerpt"].encode() for r in excerpts if r["quality"] == q]) for q in (1, 0))
    measured = (sample.where("NOT builds").select("quality", _measure(good, bad)(F.col("text").cast("binary")).alias("m"))
                .select("quality", "m.*").toPandas())
    found = measured["quality"].value_counts()
    if len(found) < 2:
        return QualityModel(b"", b"", (), prior)
    share = measured["quality"].map({q: counts[q] / found[q] for q in found.index})
    features = _features(measured["with_good"], measured["with_bad"], measured["size"])
    weights = _logistic(features, measured["quality"].to_numpy(float), (share / share.sum() * len(share)).to_numpy())
    return QualityModel(good, bad, tuple(weights), prior)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability (0 to 1) that a text is good; a null text counts as an empty one."""
    if not model.weights:
        return F.lit(float(model.prior))
    measure, weights = _sizes(model.good, model.bad), np.array(model.weights)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sizes = measure()
        for texts in batches:
            m = sizes(texts)
            features = _features(m["with_good"], m["with_bad"], m["size"])
            yield pd.Series(1 / (1 + np.exp(-np.clip(features @ weights, -30, 30))))

    return score(F.coalesce(text, F.lit("")).cast("binary"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document.

    Labels are learned only from documents outside the held-out fifth
    (crc32 of doc_id as text, modulo 5, is 0). ``predicted`` is 1 from a score
    of 0.3, which keeps a document unless it is likely bad.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "quality")
    model = fit_quality_model(documents, labels.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def _excerpts(key: str, text: str) -> Column:
    """Up to EXCERPTS pieces at places that a hash of the key picks; a short text is one piece."""
    room = F.length(text) - EXCERPT_CHARS
    pieces = [F.substring(F.col(text), (F.pmod(F.xxhash64(F.col(key), F.lit(i)), room + 1) + 1).cast("int"), F.lit(EXCERPT_CHARS))
              for i in range(EXCERPTS)]
    return F.when(room <= 0, F.array(F.col(text))).otherwise(F.array(*pieces))


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary; where the samples are too few to train on, the samples themselves."""
    samples = [s for s in samples if len(s) >= 8]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[-DICTIONARY_BYTES:] or b"\n" * 8


def _sizes(good: bytes, bad: bytes):
    """A function that sets up both compressors in the process that calls it."""

    def start():
        compressors = []
        for content in (good, bad):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(
                dict_data=dictionary, level=LEVEL, write_checksum=False, write_content_size=False, write_dict_id=False))

        def sizes(texts: pd.Series) -> pd.DataFrame:
            with_good, with_bad = ([len(c.compress(t)) for t in texts] for c in compressors)
            return pd.DataFrame({"with_good": with_good, "with_bad": with_bad, "size": [len(t) for t in texts]}, dtype="float64")

        return sizes

    return start


def _measure(good: bytes, bad: bytes):
    start = _sizes(good, bad)

    @F.pandas_udf("with_good double, with_bad double, size double")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        sizes = start()
        for texts in batches:
            yield sizes(texts)

    return measure


def _features(with_good, with_bad, size) -> np.ndarray:
    with_good, with_bad, size = (np.asarray(x, float) for x in (with_good, with_bad, size))
    difference, density = (with_bad - with_good) / (size + 1), with_good / (size + 16)
    return np.column_stack([np.ones(len(size)), 20 * difference, 4 * density, 16 * density**2, 80 * difference * density])


def _logistic(x: np.ndarray, y: np.ndarray, share: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Logistic regression by Newton's method, rows weighted by ``share``."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (share * (y - p)) - ridge * w
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w += step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return w
