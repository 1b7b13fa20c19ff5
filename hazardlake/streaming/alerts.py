"""Alert streams: flood bulletins and emergency messages, each sent once
across polls and restarts, with the earthquake-triggered mart refresh.

Which copy of a bulletin or message counts is Spark's own keyed state. If an
earlier copy lands late, a correction follows the alert in the outbox.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.operators.archives import stored_once
from hazardlake.operators.filters import sort_rows
from hazardlake.operators.tables import merge_into, publish_latest, read_back, replace_table
from hazardlake.plans import hazards
from hazardlake.session import scratch_path
from hazardlake.sources.tables import read_payloads
from hazardlake.streaming.common import (
    copies_so_far, empty_payloads, land_payloads, newest_versions, payload_stream, run_available_now, with_batch, write_batch,
)

FLOOD_COLUMNS = ["no", "sttnm", "ancdt", "ancnm", "kind", "rvrnm", "obsnm", "sttcurhgt", "payload_id", "message"]


def flood_alert_stream(spark: SparkSession, landing_dir: str, outbox: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Write an alert for every new bulletin to the outbox, and one more, with ``corrects``, if an earlier copy lands later."""
    bulletins = hazards.announced_bulletins(payload_stream(spark, landing_dir, "flood", max_files_per_trigger))
    first = copies_so_far(bulletins, hazards.BULLETIN_KEYS).where("changed").select(*hazards.BULLETIN_KEYS, "first.*", "corrects")
    alerts = hazards.flood_alerts(first, "corrects")
    run_available_now(alerts, lambda batch, batch_id: write_batch(batch, outbox, batch_id), checkpoint, "update")


def sent_flood_alerts(spark: SparkSession, outbox: str) -> DataFrame:
    """The alert of every bulletin, as corrected."""
    shape = with_batch(hazards.first_flood_alerts(empty_payloads(spark)).select(*FLOOD_COLUMNS))
    return newest_versions(read_back(spark, outbox, shape), hazards.BULLETIN_KEYS).select(*FLOOD_COLUMNS)


def flood_alert_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the flood polls, run the alert stream over them, return the outbox."""
    landing, outbox = scratch_path(spark, "landing"), scratch_path(spark, "flood-outbox")
    land_payloads(read_payloads(spark, tables_dir, "flood"), landing)
    flood_alert_stream(spark, landing, outbox, scratch_path(spark, "flood-checkpoint"))
    return sent_flood_alerts(spark, outbox)


# ------------------------------------------------------------ emergency messages

EMR_COLUMNS = ["SN", "CRT_DT", "RCPTN_RGN_NM", "EMRG_STEP_NM", "DST_SE_NM", "MSG_CN", "is_quake", "payload_id"]


REFRESH_LOG_SCHEMA = "new_messages bigint, new_quake_messages boolean, refreshed boolean, equake bigint"


class EmergencyOutputs:
    """Folders written by the emergency message stream."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        def at(name):
            return f"{root}/{name}" if root else scratch_path(spark, f"emr-{name}")
        self.outbox = at("outbox")
        self.latest = at("latest")
        self.archive = at("archive")
        self.refreshes = at("refreshes")
        self.quake_mart = at("equake2024")
        self.counters = at("natural_disasters")


def emergency_handler(out: EmergencyOutputs, quake_payloads: DataFrame | None = None, year: int = 2024,
                      as_of: dt.datetime = hazards.YEAR_END_RUN):
    """foreachBatch handler for emergency polls.

    Takes the copies of every message that the batch holds. Refreshes the
    latest-messages copy, newest first, every batch; adds to the dated archive
    and writes alert texts only when new serial numbers or corrections arrived;
    rebuilds the earthquake mart and its yearly count only when one of those
    mentions an earthquake.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = stored_once(batch, "emergency-batch")
        fresh = hazards.flagged_messages(known.where("changed").select("SN", "first.*"))
        written = write_batch(fresh.withColumn("alert", hazards.emergency_alert_text(fresh)), out.outbox, batch_id)
        stats = written.agg(F.count(F.lit(1)).alias("new_messages"),
                            F.coalesce(F.max(F.col("is_quake").cast("int")), F.lit(0)).alias("quakes")).first()
        # The archive is dated by the month of the message time (yyyyMM).
        month = F.concat(F.substring("CRT_DT", 1, 4), F.substring("CRT_DT", 6, 2))
        news = written.select(*EMR_COLUMNS).withColumn("month", month) if stats["new_messages"] else None
        latest = sort_rows(known.select("SN", "last.*").drop("fetched_at", "arrived"), [("SN", "desc")])
        publish_latest(latest, out.latest, news, out.archive, ["SN"], order_by=["payload_id"], partition_by=["month"])
        refreshed = bool(stats["quakes"]) and quake_payloads is not None
        equake = None
        if refreshed:
            mart = hazards.earthquake_mart(quake_payloads, year, as_of)
            replace_table(mart, out.quake_mart)
            equake = read_back(spark, out.quake_mart, mart).count()
            counter = spark.createDataFrame([(year, equake, as_of)], "year int, equake bigint, updated_at timestamp_ntz")
            merge_into(spark, counter, out.counters, ["year"])
        log = spark.createDataFrame(
            [(int(stats["new_messages"]), bool(stats["quakes"]), refreshed, equake)], REFRESH_LOG_SCHEMA)
        write_batch(log, out.refreshes, batch_id)
    return handle


def emergency_message_stream(spark: SparkSession, landing_dir: str, out: EmergencyOutputs, checkpoint: str,
                             quake_payloads: DataFrame | None = None,
                             max_files_per_trigger: int | None = None) -> None:
    messages = hazards.emergency_messages(payload_stream(spark, landing_dir, "emr", max_files_per_trigger)).where("SN IS NOT NULL")
    run_available_now(copies_so_far(messages, ["SN"]), emergency_handler(out, quake_payloads), checkpoint, "update")


def sent_emergency_messages(spark: SparkSession, out: EmergencyOutputs) -> DataFrame:
    """Every emergency message once, as corrected."""
    shape = with_batch(hazards.first_emergency_messages(empty_payloads(spark)))
    return newest_versions(read_back(spark, out.outbox, shape), ["SN"]).select(*EMR_COLUMNS)


def emergency_message_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the emergency polls, stream them, return each new message once."""
    landing, out = scratch_path(spark, "landing"), EmergencyOutputs(spark)
    land_payloads(read_payloads(spark, tables_dir, "emr"), landing)
    emergency_message_stream(spark, landing, out, scratch_path(spark, "emr-checkpoint"))
    return sent_emergency_messages(spark, out)


def earthquake_triggered_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the emergency stream with the earthquake refresh wired in and
    return the per-batch refresh log."""
    landing, out = scratch_path(spark, "landing"), EmergencyOutputs(spark)
    land_payloads(read_payloads(spark, tables_dir, "emr"), landing)
    emergency_message_stream(spark, landing, out, scratch_path(spark, "emr-checkpoint"),
                             quake_payloads=read_payloads(spark, tables_dir, "eqk"))
    return read_back(spark, out.refreshes, with_batch(spark.createDataFrame([], REFRESH_LOG_SCHEMA)))
