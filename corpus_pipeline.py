"""Turns raw documents into packed training sequences.

Each stage takes what the one before has kept, all of it, and its result is
stored in the shared scratch folder, so a lost executor never repeats more
than one stage. All stages but the last return the columns of ``documents``.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/sequences")

The folder holds ``documents`` (doc_id, text and any other columns),
``labels`` (doc_id, quality) and ``benchmark`` (item_id, text), each as
Parquet. A null text counts as empty. Rows without a doc_id are never matched
with a decision about another row, and so stay.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.llm.decontamination import find_leaks
from hazardlake.llm.near_duplicates import near_duplicates
from hazardlake.llm.packing import TOKENIZER_FILE, pack_documents
from hazardlake.llm.quality import fit_quality_model, quality_score
from hazardlake.llm.secrets import fit_randomness, redact, secret_spans
from hazardlake.llm.storage import saved

# Documents that are less likely good than this go.
LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labels of these documents, doesn't reject."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit_quality_model(docs, labels)
    return docs.where(quality_score(F.col("text"), model) >= LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest doc_id, of each group that shares four fifths of its five-word shingles.

    Of rows with the same doc_id and text, one stays.
    """
    return _without(docs, near_duplicates(docs).where("NOT kept"), repeated=False)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return _without(docs, find_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")))


def _without(docs: DataFrame, found: DataFrame, repeated: bool = True) -> DataFrame:
    """Documents that are not ``found``, by doc_id and text_hash, as several texts may share a doc_id."""
    keys = ["doc_id", "text_hash"]
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct(*docs.columns).alias("document")).join(found, keys, "left_anti")
    return (rows if repeated else rows.dropDuplicates(keys)).select("document.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret; n_chars, if there, follows the text."""
    spans = secret_spans(F.col("text"), fit_randomness(docs))
    clean = docs.withColumn("_spans", spans).withColumn("text", redact(F.col("text"), F.col("_spans")))
    if "n_chars" in docs.columns:
        length = F.when(F.size("_spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
        clean = clean.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of up to 2048 tokens; the tokenizer lies in the folder TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("secret scans", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of all documents in ``tables_dir`` that the stages keep."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
