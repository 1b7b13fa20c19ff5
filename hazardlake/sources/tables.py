"""Reading the stored tables of a dataset folder.

A dataset folder holds one Parquet data set per table, named
``<table>.parquet``. Readers select only the columns a job needs, so the
Parquet scan prunes the rest and filters on ``source`` or keys push down.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, base_dir: str, name: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Read stored table ``name``; keep only ``columns`` when given."""
    df = spark.read.parquet(table_path(base_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


PAYLOAD_COLUMNS = ("payload_id", "source", "object_key", "fetched_at", "body")


def read_payloads(
    spark: SparkSession,
    base_dir: str,
    sources: str | Iterable[str] | None = None,
    columns: Iterable[str] = PAYLOAD_COLUMNS,
) -> DataFrame:
    """Landed payloads, optionally of some sources only.

    The source filter is pushed into the Parquet scan, and the body column,
    by far the widest, is read only when asked for.
    """
    df = read_table(spark, base_dir, "feed_payloads", columns)
    if sources is not None:
        wanted = [sources] if isinstance(sources, str) else list(sources)
        df = df.where(F.col("source").isin(wanted))
    return df


def read_gauge_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetched pages of the rain gauge catalogue and details, with the column names of payloads."""
    return read_table(spark, base_dir, "gauge_pages").withColumnRenamed("page_key", "payload_id")
