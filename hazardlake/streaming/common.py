"""Shared pieces of the streaming jobs: landing, sources, batch outputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.operators.aggregates import latest_per_key
from hazardlake.operators.tables import read_back

PAYLOAD_FILE_SCHEMA = ("payload_id bigint, object_key string, fetched_at timestamp_ntz, body string, "
                       "source string, month string")
BATCH = "batch_id"


def land_payloads(payloads: DataFrame, landing_dir: str) -> None:
    """Land newly fetched payloads as stream input: files are appended under
    source and fetch month (few files per slot), so earlier landings stay
    and the stream picks up only the new files. Each payload lands once."""
    rows = payloads.select("payload_id", "object_key", "fetched_at", "body", "source",
                           F.date_format("fetched_at", "yyyyMM").alias("month"))
    rows.hint("rebalance", "source", "month").write.mode("append").partitionBy("source", "month").parquet(landing_dir)


def payload_stream(spark: SparkSession, landing_dir: str, source: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed payloads of one source as a stream."""
    reader = spark.readStream.schema(PAYLOAD_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir).where(F.col("source") == source)


def write_batch(df: DataFrame, path: str, batch_id: int, by: tuple[str, ...] = ()) -> DataFrame:
    """Write one micro-batch's rows under ``batch_id=N``, inside folders of the
    columns ``by`` (a replay of the batch replaces exactly those rows), and
    return them as stored."""
    out = df.withColumn(BATCH, F.lit(int(batch_id)))
    rows = out.hint("rebalance", *by) if by else out
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by, BATCH).parquet(path)
    return read_back(df.sparkSession, path, out).where(F.col(BATCH) == batch_id)


def empty_payloads(spark: SparkSession) -> DataFrame:
    """An empty payload frame, used to derive the shape of a stream's outputs."""
    return spark.createDataFrame([], PAYLOAD_FILE_SCHEMA)


def with_batch(df: DataFrame) -> DataFrame:
    return df.withColumn(BATCH, F.lit(0))


# Which of a key's copies came first: the earliest poll, then its place there.
ORDER = ["fetched_at", "payload_id", "item_no"]


def copies_so_far(items: DataFrame, keys: list[str]) -> DataFrame:
    """For each key that a batch of the stream ``items`` holds, its first and last copy by ORDER in all batches so far.

    Spark keeps both copies as the stream's state. ``changed`` tells whether the
    first one came with this batch: the key is new, or ``corrects`` is true too
    and an earlier copy than the one known until now has landed late. Each
    batch has one time of its own, which stays the same when it is replayed.
    """
    copy = F.struct(*ORDER, "arrived", *[c for c in items.columns if c not in (*keys, *ORDER)])
    known = items.withColumn("arrived", F.current_timestamp()).groupBy(*keys).agg(
        F.min(copy).alias("first"), F.max(copy).alias("last"), F.min("arrived").alias("since"), F.max("arrived").alias("until"))
    return known.select(*keys, "first", "last", (F.col("first.arrived") == F.col("until")).alias("changed"),
                        (F.col("since") < F.col("first.arrived")).alias("corrects"))


def newest_versions(outbox: DataFrame, keys: list[str]) -> DataFrame:
    """What an outbox says about each key now: a later batch's row corrects an earlier one's."""
    return latest_per_key(outbox, keys, [BATCH]).drop(BATCH)


def run_available_now(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                      output_mode: str = "append") -> None:
    """Process everything landed so far in micro-batches, then stop.

    Progress is kept in ``checkpoint`` (a folder under the shared checkpoint
    root), so a later run resumes after the last committed batch.
    """
    w = stream.writeStream.foreachBatch(handler).outputMode(output_mode).option("checkpointLocation", checkpoint)
    q = w.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
