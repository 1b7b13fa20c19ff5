"""Warning change stream: each active-warning poll compared with the one
before it, raised and lifted digests written to an outbox, and the active
warning mart refreshed only when something changed.

Polls may land late and in any order. All outputs are kept by day of the
poll, and a batch works out anew the days that its polls can affect: their
own, and the next day with polls, whose first poll may have got another
predecessor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.operators.tables import overwrite_slots, read_back, read_or_none, replace_table
from hazardlake.plans import warnings as W
from hazardlake.session import scratch_path
from hazardlake.sources.tables import read_payloads, read_table
from hazardlake.streaming.common import empty_payloads, land_payloads, payload_stream, run_available_now, write_batch

CHANGE_COLUMNS = ["payload_id", "polled_at", "change", *W.COMPARED]
POLL_COLUMNS = ["payload_id", "source", "object_key", "fetched_at", "body"]
DAY = "day"


def _day(time: str):
    return F.date_format(time, "'d'yyyyMMdd").alias(DAY)


class WarningOutputs:
    def __init__(self, spark: SparkSession, root: str | None = None):
        def at(name):
            return f"{root}/{name}" if root else scratch_path(spark, f"wrn-{name}")
        self.changes = at("changes")
        self.digests = at("digests")
        self.polls = at("polls")
        self.mart = at("WRN_NOW_DATA")
        self.shown = at("shown")


def affected_days(days: list[str], arrived: set[str]) -> tuple[list[str], list[str]]:
    """Days whose changes the polls of ``arrived`` days can alter, and those with the days before them.

    ``days`` are all days with polls, in order.
    """
    at = [i for i, day in enumerate(days) if day in arrived or (i > 0 and days[i - 1] in arrived)]
    return [days[i] for i in at], [days[i] for i in sorted({*at, *(i - 1 for i in at if i > 0)})]


def warning_change_handler(out: WarningOutputs, codes: DataFrame):
    """foreachBatch handler: stores the batch's polls, then replaces the changes and digests of affected days.

    Every poll of a day keeps a row, with a NULL change if it has none, so a
    correction also clears a day that has no changes any more.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed = write_batch(W.polls(batch).select(*POLL_COLUMNS, _day("fetched_at")), out.polls, batch_id, by=(DAY,))
        arrived = {r[DAY] for r in landed.select(DAY).distinct().collect()}
        if not arrived:
            return
        stored = read_back(spark, out.polls, landed)
        days = sorted(r[DAY] for r in stored.select(DAY).distinct().collect())
        affected, needed = affected_days(days, arrived)

        changes = W.warning_changes(stored.where(F.col(DAY).isin(needed))).drop("polled_at")
        shown = stored.where(F.col(DAY).isin(affected)).select("payload_id", F.col("fetched_at").alias("polled_at"), DAY)
        rows = shown.join(changes, "payload_id", "left").select(*CHANGE_COLUMNS, DAY)
        overwrite_slots(rows, out.changes, [DAY])
        written = read_back(spark, out.changes, rows).where(F.col(DAY).isin(affected))

        digests = W.render_digest(written.where("change IS NOT NULL"), [DAY, "payload_id"])
        quiet = shown.select(DAY, "payload_id").distinct()
        overwrite_slots(quiet.join(digests, [DAY, "payload_id"], "left"), out.digests, [DAY])
        refresh_mart(stored.where(F.col(DAY) == days[-1]), codes, out)
    return handle


def refresh_mart(polls: DataFrame, codes: DataFrame, out: WarningOutputs) -> bool:
    """Write the active warning mart anew if the newest poll shows other warnings than the mart; returns whether it did.

    A fingerprint of what the mart shows is kept beside it. It is written last,
    so a refresh that fails is done again. The end time doesn't count as a change.
    """
    newest = polls.join(F.broadcast(W.newest_poll(polls)), "payload_id", "left_semi")
    warning = F.to_json(F.struct(*W.COMPARED), {"ignoreNullFields": "false"})
    shown = W.ingest_active_warnings(newest).select(warning.alias("warning")).distinct().agg(
        F.sha2(F.concat_ws("\n", F.sort_array(F.collect_list("warning"))), 256).alias("fingerprint"))
    before, now = read_or_none(polls.sparkSession, out.shown), shown.first()
    if before is not None and before.first() == now:
        return False
    replace_table(W.active_warning_mart(polls, codes), out.mart)
    replace_table(polls.sparkSession.createDataFrame([now], shown.schema), out.shown)
    return True


def read_changes(spark: SparkSession, out: WarningOutputs) -> DataFrame:
    """Raised and lifted warnings of all polls so far."""
    shape = W.warning_changes(empty_payloads(spark)).select(*CHANGE_COLUMNS, _day("polled_at"))
    return read_back(spark, out.changes, shape).where("change IS NOT NULL").select(*CHANGE_COLUMNS)


def read_digests(spark: SparkSession, out: WarningOutputs) -> DataFrame:
    """Notification texts, one for each poll and kind of change."""
    return spark.read.parquet(out.digests).where("change IS NOT NULL").drop(DAY)


def warning_change_stream(spark: SparkSession, landing_dir: str, out: WarningOutputs, codes: DataFrame,
                          checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    stream = payload_stream(spark, landing_dir, "wrn_now", max_files_per_trigger)
    run_available_now(stream, warning_change_handler(out, codes), checkpoint)


def warning_change_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    landing, out = scratch_path(spark, "landing"), WarningOutputs(spark)
    land_payloads(read_payloads(spark, tables_dir, "wrn_now"), landing)
    warning_change_stream(spark, landing, out, read_table(spark, tables_dir, "region_codes"),
                          scratch_path(spark, "wrn-checkpoint"))
    return read_changes(spark, out)
