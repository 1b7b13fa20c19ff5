"""Archives of landed payloads: every payload's rows are added once, however often and in whatever batches it is loaded.

Each load has a number. Its rows lie in folders of that number, and its
payloads are noted in a ledger when all rows are written. A load that failed
before that is not read, and the next one takes its number and writes over its
folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hazardlake.operators.tables import read_back, read_or_none
from hazardlake.session import scratch_path

LOAD = "load"


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back, so that several outputs share one computation."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return read_back(df.sparkSession, path, df)


def load_audit(lines: DataFrame, name: str, reason: Column) -> tuple[DataFrame, dict[str, int]]:
    """Parsed lines stored once, with the ``reason`` for which one is refused, and how many were read, rejected and loaded.

    Spark counts them while they are written, so the audit costs no pass of its own.
    """
    seen = Observation()
    stored = stored_once(lines.withColumn("reason", reason).observe(seen, F.count(F.lit(1)).alias("read"), F.count("reason").alias("rejected")), name)
    return stored, seen.get | {"loaded": seen.get["read"] - seen.get["rejected"]}


def last_load(spark: SparkSession, ledger: str) -> int:
    """The number of the newest finished load, 0 before the first."""
    done = read_or_none(spark, ledger)
    return 0 if done is None else done.agg(F.max(LOAD)).first()[0] or 0


def add_load(payloads: DataFrame, ledger: str, write: Callable[[DataFrame, int], None]) -> int:
    """Load the payloads that no finished load has, and return the newest load's number.

    ``write`` gets those payloads and the number, and stores what comes of
    them with ``write_load``. Payloads may arrive late and in any order. Without
    new ones nothing is written.
    """
    spark = payloads.sparkSession
    ids, done = payloads.select("payload_id", "fetched_at"), read_or_none(spark, ledger)
    number = last_load(spark, ledger) + 1
    if done is not None:
        ids = stored_once(ids.join(done.select("payload_id"), "payload_id", "left_anti"), "new-payloads")
        first, last = ids.agg(F.min("fetched_at"), F.max("fetched_at")).first()
        if first is None:
            return number - 1
        # The times let the scan skip bodies that were loaded long ago.
        recent = payloads.where(F.col("fetched_at").between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz")))
        payloads = recent.join(ids.select("payload_id"), "payload_id", "left_semi")
    write(payloads, number)
    write_load(ids, ledger, number)
    return number


def write_load(rows: DataFrame, path: str, number: int, sort_by: list[str] | None = None) -> DataFrame:
    """Store the rows of one load, in place of what a failed load left there, and return them.

    Files sorted by a column let readers skip what a filter on it rules out.
    """
    folder = f"{path}/{LOAD}={number}"
    (rows.sortWithinPartitions(*sort_by) if sort_by else rows).write.mode("overwrite").parquet(folder)
    return read_back(rows.sparkSession, folder, rows)


def read_loads(path: str, ledger: str, like: DataFrame) -> DataFrame:
    """The rows of all finished loads, with the columns of ``like``."""
    spark = like.sparkSession
    stored = read_back(spark, path, like.withColumn(LOAD, F.lit(0)))
    return stored.where(F.col(LOAD) <= last_load(spark, ledger)).drop(LOAD)
