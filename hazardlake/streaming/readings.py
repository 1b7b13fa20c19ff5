"""Revised readings stream: late and corrected gauge readings are applied as
they land, so the current table always holds the newest landing per key.

Each micro-batch rewrites only the months it touches: the current rows of
those months are read, combined with the batch under the newest-landing
rule, staged, and written back with dynamic partition overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.operators.tables import in_partitions_of, overwrite_slots, read_back, read_or_none
from hazardlake.plans.gauges import readings_current
from hazardlake.session import scratch_path
from hazardlake.sources.tables import read_table

READING_COLUMNS = ["obs_id", "obs_date", "water_level", "flow", "data_key", "created_at", "updated_at"]
READING_FILE_SCHEMA = ("obs_id bigint, obs_date timestamp_ntz, water_level double, flow double, "
                       "data_key timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz, landed string")
MONTH = "obs_month"


def land_readings(readings: DataFrame, landing_dir: str) -> None:
    """Land newly landed readings as stream input, appended under the landing
    month; earlier landings stay and the stream picks up only new files."""
    rows = readings.select(*READING_COLUMNS, F.date_format("data_key", "yyyyMM").alias("landed"))
    rows.hint("rebalance", "landed").write.mode("append").partitionBy("landed").parquet(landing_dir)


def revise_handler(current_path: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*READING_COLUMNS).withColumn(MONTH, F.date_format("obs_date", "yyyyMM"))
        current = read_or_none(spark, current_path)
        if current is not None:
            rows = rows.unionByName(current.where(in_partitions_of(rows, [MONTH])))
        new_state = readings_current(rows.drop(MONTH), ["water_level", "flow"]).withColumn(
            MONTH, F.date_format("obs_date", "yyyyMM"))
        stage = scratch_path(spark, "revise-stage")
        new_state.write.parquet(stage)
        overwrite_slots(read_back(spark, stage, new_state), current_path, [MONTH])
    return handle


def revise_readings_stream(spark: SparkSession, landing_dir: str, current_path: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> None:
    reader = spark.readStream.schema(READING_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)
    w = stream.writeStream.foreachBatch(revise_handler(current_path)).option("checkpointLocation", checkpoint)
    q = w.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def revise_readings_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    landing, current = scratch_path(spark, "readings-landing"), scratch_path(spark, "water_level_data")
    land_readings(read_table(spark, tables_dir, "level_readings"), landing)
    revise_readings_stream(spark, landing, current, scratch_path(spark, "readings-checkpoint"))
    shape = spark.createDataFrame([], READING_FILE_SCHEMA).drop("landed").withColumn(MONTH, F.lit(""))
    return read_back(spark, current, shape).select("obs_id", "obs_date", "water_level", "flow", "data_key")
