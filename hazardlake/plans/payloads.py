"""Jobs over the landed payload table itself: newest payload per source,
landing by time slot, framed-text listing, task-log digests and the parser
load audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.operators.tables import write_time_partitioned
from hazardlake.plans import forecasts, observations, warnings
from hazardlake.session import scratch_path
from hazardlake.sources.framed import FRAMED_SOURCES, body_lines, framed_rejects, scan_framed_with_rejects
from hazardlake.sources.headed import header_reason
from hazardlake.sources.tables import read_payloads


def latest_payload_by_source(payloads: DataFrame) -> DataFrame:
    """Per source, the newest payload (fetched_at, then object_key, then
    payload_id) and the number of payloads. Only narrow columns are read."""
    newest = F.max(F.struct("fetched_at", "object_key", "payload_id"))
    g = payloads.groupBy("source").agg(newest.alias("n"), F.count(F.lit(1)).alias("payloads"))
    return g.select("source", "n.payload_id", "n.fetched_at", "n.object_key", "payloads")


LATEST_PAYLOAD_BY_SOURCE_SQL = """
SELECT source, arg_max(payload_id, (fetched_at, object_key, payload_id)) AS payload_id,
       max(fetched_at) AS fetched_at,
       arg_max(object_key, (fetched_at, object_key, payload_id)) AS object_key,
       count(*)::BIGINT AS payloads
FROM feed_payloads GROUP BY source
"""


def latest_payload_by_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_payload_by_source(read_payloads(spark, tables_dir, columns=[
        "payload_id", "source", "object_key", "fetched_at"]))


LANDED_SCHEMA = "payload_id bigint, body string, source string, yyyy string, mm string, dd string, hh string"


def land_by_time_slot(payloads: DataFrame, out_path: str) -> DataFrame:
    """Land payloads under source/yyyy/MM/dd/HH of their fetch time and read
    the landed data back. Only the slots present in the input are replaced,
    so a rerun or a partial rerun never duplicates or loses other slots."""
    rows = payloads.where(F.col("body").isNotNull()).select("payload_id", "body", "source", "fetched_at")
    write_time_partitioned(rows, out_path, "fetched_at", grain="hour", prefix=["source"], drop_time=True)
    back = payloads.sparkSession.read.schema(LANDED_SCHEMA).parquet(out_path)
    return back.select("payload_id", "source", "yyyy", "mm", "dd", "hh", "body")


def land_by_time_slot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return land_by_time_slot(read_payloads(spark, tables_dir), scratch_path(spark, "landed"))


def scan_framed_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_framed_with_rejects(read_payloads(spark, tables_dir, FRAMED_SOURCES))


# Log lines kept in a run digest: row-count messages and errors.
DIGEST_PATTERN = (r"INFO - \d+ rows 데이터를 읽었습니다\.|INFO - \d+ 건 저장되었습니다\."
                  r"|INFO - 성공적으로 적재된 행 수: \d+|ERROR - ")
LOG_KEY = r"dag_id=([^/]*)/run_id=([^/]*)/task_id=([^/]*)/attempt=(\d+)\.log"


def run_log_digest(payloads: DataFrame) -> DataFrame:
    """Per task attempt log, its row-count and error lines in order."""
    p = payloads.where(F.col("source") == "task_log")
    kept = F.filter(body_lines(F.coalesce(F.col("body"), F.lit(""))), lambda x: x.rlike(DIGEST_PATTERN))
    return p.select(
        F.regexp_extract("object_key", LOG_KEY, 1).alias("dag_id"),
        F.regexp_extract("object_key", LOG_KEY, 2).alias("run_id"),
        F.regexp_extract("object_key", LOG_KEY, 3).alias("task_id"),
        F.regexp_extract("object_key", LOG_KEY, 4).try_cast("int").alias("attempt"),
        F.array_join(kept, "\n").alias("digest"),
        F.size(F.filter(kept, lambda x: x.contains("ERROR - "))).cast("bigint").alias("error_count"),
    )


def run_log_digest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_log_digest(read_payloads(spark, tables_dir, "task_log"))


# ------------------------------------------------------------ load audit

def audited_lines(payloads: DataFrame) -> DataFrame:
    """source, line_no and reason of every line of the text feeds, and of every refused payload (without a line_no).

    Each feed's bodies are split once. A line that is loaded has no reason.
    """
    feeds = {
        "fct_medm_reg": (forecasts.mid_region_lines, forecasts.mid_reason("fct_medm_reg")),
        "fct_afs_wc": (forecasts.mid_temperature_lines, forecasts.mid_reason("fct_afs_wc")),
        "fct_afs_wl": (forecasts.mid_land_lines, forecasts.mid_reason("fct_afs_wl")),
        "kma_sfcdd3": (observations.daily_observation_lines, observations.too_few_words(len(observations.DAILY_OBS_FIELDS))),
        "stn_inf": (observations.station_lines, observations.too_few_words(observations.STATION_MIN_TOKENS)),
        "fct_afs_dl": (forecasts.short_forecast_lines, header_reason()),
        "fct_shrt_reg": (forecasts.short_region_lines, header_reason()),
        "wrn_met": (warnings.warning_history_lines, F.lit(None).cast("string")),
        "wrn_now": (warnings.active_warning_lines, header_reason()),
    }
    unframed = framed_rejects(payloads.where(F.col("source").isin(*FRAMED_SOURCES, "fct_afs_dl"))).select("source", "reason")
    empty = payloads.where(F.col("source").isin("fct_shrt_reg", "wrn_met", "wrn_now") & F.col("body").isNull()).select(
        "source", F.lit("empty body").alias("reason"))
    found = unframed.unionByName(empty).withColumn("line_no", F.lit(None).cast("int"))
    for source, (lines, reason) in feeds.items():
        found = found.unionByName(lines(payloads).select(F.lit(source).alias("source"), reason.alias("reason"), "line_no"))
    return found


TEXT_FEEDS = [*FRAMED_SOURCES, "fct_afs_dl", "fct_shrt_reg", "wrn_met", "wrn_now"]


def load_audit_report(payloads: DataFrame) -> DataFrame:
    """Per text feed: payloads and lines read, rejected and loaded, and the
    count per rejection reason."""
    p = payloads.where(F.col("source").isin(TEXT_FEEDS))
    read = p.groupBy("source").agg(F.count(F.lit(1)).alias("payloads_read"))
    counts = audited_lines(p).groupBy("source", "reason", F.col("line_no").isNull().alias("whole")).agg(F.count(F.lit(1)).alias("n"))
    reasons = (counts.where("reason IS NOT NULL").groupBy("source", "reason").agg(F.sum("n").alias("n"))
               .groupBy("source").agg(F.sort_array(F.collect_list(F.struct("reason", "n"))).alias("r"))
               .select("source", F.array_join(F.transform("r", lambda x: F.concat(
                   x.getField("reason"), F.lit(": "), x.getField("n").cast("string"))), "; ").alias("reasons")))

    def total(condition: str, name: str):
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col("n"))), F.lit(0)).alias(name)

    sums = counts.groupBy("source").agg(
        total("whole", "payloads_rejected"), total("NOT whole", "lines_read"),
        total("NOT whole AND reason IS NOT NULL", "lines_rejected"), total("NOT whole AND reason IS NULL", "lines_loaded"))
    totals = ["payloads_rejected", "lines_read", "lines_rejected", "lines_loaded"]
    return read.join(sums, "source", "left").join(reasons, "source", "left").select(
        "source", "payloads_read", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in totals],
        F.coalesce("reasons", F.lit("")).alias("reasons"))


def load_audit_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_audit_report(read_payloads(spark, tables_dir, TEXT_FEEDS))


RUN_LOG_DIGEST_SQL = r"""
WITH l AS (
  SELECT object_key,
         list_filter(list_transform(string_split(coalesce(body, ''), chr(10)), lambda x: regexp_replace(x, '\r$', '')),
                     lambda x: regexp_matches(x, 'INFO - \d+ rows 데이터를 읽었습니다\.|INFO - \d+ 건 저장되었습니다\.|INFO - 성공적으로 적재된 행 수: \d+|ERROR - ')) AS kept
  FROM feed_payloads WHERE source = 'task_log')
SELECT regexp_extract(object_key, 'dag_id=([^/]*)/run_id=([^/]*)/task_id=([^/]*)/attempt=(\d+)\.log', 1) AS dag_id,
       regexp_extract(object_key, 'dag_id=([^/]*)/run_id=([^/]*)/task_id=([^/]*)/attempt=(\d+)\.log', 2) AS run_id,
       regexp_extract(object_key, 'dag_id=([^/]*)/run_id=([^/]*)/task_id=([^/]*)/attempt=(\d+)\.log', 3) AS task_id,
       TRY_CAST(regexp_extract(object_key, 'dag_id=([^/]*)/run_id=([^/]*)/task_id=([^/]*)/attempt=(\d+)\.log', 4) AS INTEGER) AS attempt,
       array_to_string(kept, chr(10)) AS digest,
       CAST(len(list_filter(kept, lambda x: contains(x, 'ERROR - '))) AS BIGINT) AS error_count
FROM l
"""


SCAN_FRAMED_TEXT_SQL = r"""
WITH p AS (
  SELECT payload_id, source, body FROM feed_payloads
  WHERE source IN ('fct_medm_reg', 'fct_afs_wc', 'fct_afs_wl', 'kma_sfcdd3', 'stn_inf')),
acc AS (
  SELECT payload_id, source, list_transform(string_split(body, chr(10)), lambda x: regexp_replace(x, '\r$', '')) AS lines
  FROM p WHERE contains(body, '#START7777') AND contains(body, '#7777END')),
pos AS (
  SELECT *, list_position(list_transform(lines, lambda x: starts_with(x, '#START7777')), true) AS s FROM acc),
pos2 AS (
  SELECT *, coalesce(list_position(list_transform(lines[s + 1:], lambda x: starts_with(x, '#7777END')), true), 0) AS e
  FROM pos),
win AS (
  SELECT payload_id, source, CASE WHEN e > 0 THEN lines[s + 1:s + e - 1] ELSE lines[s + 1:] END AS w FROM pos2),
kept AS (
  SELECT payload_id, source, list_filter(w, lambda x: regexp_matches(x, '\S') AND NOT starts_with(x, '#')) AS k
  FROM win),
numbered AS (SELECT payload_id, source, k, unnest(range(1, len(k) + 1)) AS n FROM kept)
SELECT payload_id, source, CAST(n AS INTEGER) AS line_no, k[n] AS line, false AS rejected FROM numbered
UNION ALL
SELECT payload_id, source, NULL, NULL, true FROM p
WHERE NOT coalesce(contains(body, '#START7777') AND contains(body, '#7777END'), false)
"""


LAND_BY_TIME_SLOT_SQL = """
SELECT payload_id, source, strftime(fetched_at, '%Y') AS yyyy, strftime(fetched_at, '%m') AS mm,
       strftime(fetched_at, '%d') AS dd, strftime(fetched_at, '%H') AS hh, body
FROM feed_payloads WHERE body IS NOT NULL
"""
