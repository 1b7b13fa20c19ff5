"""Intermediate results in the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hazardlake.session import scratch_path


def saved(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    Work that several later steps read is done once, and a lost executor costs
    a reread of files instead of a recomputation. Writers and readers hold many
    rows of a file at once, so rows of megabytes need a small ``rows_per_file``
    (0: no limit).
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
