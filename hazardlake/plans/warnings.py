"""Weather warnings: the warning-history feed (UTC times shifted to Seoul,
codes decoded), active-warning snapshots, their differences and digests.

Consecutive polls are paired without a global sort: each poll finds its
predecessor within its own day, and the first poll of a day takes the last
poll of the latest earlier day from a per-day summary (one row per day).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardlake.functions.codes import (
    ACTIVE_WARNING_ALIASES, WARNING_COMMANDS, WARNING_LEVELS, WARNING_TYPES,
    decode_keep, decode_numeric, replace_whole,
)
from hazardlake.functions.text import clean_text
from hazardlake.functions.times import calendar_parts, parse_time, to_local_time
from hazardlake.operators.aggregates import count_by, newest_row
from hazardlake.operators.joins import lookup_value, null_safe_condition
from hazardlake.sources.framed import LINES, explode_numbered, with_lines
from hazardlake.sources.headed import bind, header_names, header_reason, refused_lines
from hazardlake.sources.tables import read_payloads, read_table

FEED_TIME = "yyyyMMddHHmm"


# ------------------------------------------------------------ history

def _whole_int(c: Column) -> Column:
    """Integer of text such as ``91`` or ``91.0``; NULL otherwise."""
    d = F.trim(c).try_cast("double")
    return F.when(d == F.floor(d), d.try_cast("int"))


def warning_history_lines(payloads: DataFrame) -> DataFrame:
    """Data rows of warning-history payloads with the header names of line 2.

    Rows start on line 3; blank lines are skipped and the last remaining line
    (the trailer) is dropped, as is the last header column.
    """
    p = with_lines(payloads.where(F.col("source") == "wrn_met").select("payload_id", "fetched_at", "body"))
    lines = F.col(LINES)
    names = F.transform(F.split(F.regexp_replace(F.try_element_at(lines, F.lit(2)), "^\\s*#", ""), ","),
                        lambda x: F.trim(x))
    names = F.slice(names, 1, F.greatest(F.size(names) - 1, F.lit(0)))
    data = F.filter(lines, lambda x, i: (i >= 2) & x.rlike(r"\S"))
    data = F.slice(data, 1, F.greatest(F.size(data) - 1, F.lit(0)))
    p = p.withColumn("names", names).withColumn("data", data)
    rows = explode_numbered(p, ["payload_id", "fetched_at", "names"], F.col("data"), "line", "line_no")
    return rows.withColumn("f", F.transform(F.split("line", ","), lambda x: F.trim(x)))


def ingest_warning_history(payloads: DataFrame, source_tz: str = "UTC") -> DataFrame:
    """Typed warning commands with decoded type, level and command.

    The feed's times are read in ``source_tz`` (UTC) and shifted to Seoul.
    Unknown codes stay as given; level and command accept ``2`` and ``2.0``.
    """
    return warning_history_rows(warning_history_lines(payloads), source_tz)


def warning_history_rows(rows: DataFrame, source_tz: str = "UTC", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed warning commands of the history's lines, with the lines' columns ``keep``."""

    def b(name):
        return bind(F.col("f"), F.col("names"), name)

    def shifted(name):
        return to_local_time(parse_time(b(name), FEED_TIME), source_tz)

    return rows.select(
        shifted("TM_EF").alias("tm_ef"),
        _whole_int(b("STN")).alias("stn_id"),
        b("REG_ID").alias("reg_id"),
        decode_keep(b("WRN"), WARNING_TYPES).alias("wrn_id"),
        decode_numeric(b("LVL"), WARNING_LEVELS).alias("wrn_lvl"),
        decode_numeric(b("CMD"), WARNING_COMMANDS).alias("wrn_cmd"),
        _whole_int(b("GRD")).alias("wrn_grd"),
        _whole_int(b("CNT")).alias("cnt"),
        _whole_int(b("RPT")).alias("rpt"),
        F.col("fetched_at").alias("data_key"),
        shifted("TM_FC").alias("created_at"),
        shifted("TM_IN").alias("updated_at"),
        *keep,
    )


def ingest_warning_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_warning_history(read_payloads(spark, tables_dir, "wrn_met"))


def warning_calendar_parts(history: DataFrame) -> DataFrame:
    parts = calendar_parts("tm_ef")
    return history.select("tm_ef", parts["year"].alias("year"), parts["month"].alias("month"),
                          parts["season"].alias("season"))


def warning_calendar_parts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warning_calendar_parts(ingest_warning_history_job(spark, tables_dir))


def seasonal_warning_summary(history: DataFrame) -> DataFrame:
    """Warning commands per year, month, season and type; every command
    counts, lifts included."""
    parts = calendar_parts("tm_ef")
    keys = [parts["year"].alias("year"), parts["month"].alias("month"), parts["season"].alias("season"), "wrn_id"]
    return count_by(history, keys, "total_warnings")


def seasonal_warning_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasonal_warning_summary(ingest_warning_history_job(spark, tables_dir))


# ------------------------------------------------------------ active warnings

SNAPSHOT_COLUMNS = ["reg_up", "reg_up_ko", "reg_id", "reg_ko", "tm_fc", "tm_ef", "wrn_id", "wrn_lvl",
                    "wrn_cmd", "ed_tm"]
# Columns a change is judged on (the end time and run key are ignored).
COMPARED = ["reg_up", "reg_up_ko", "reg_id", "reg_ko", "tm_fc", "tm_ef", "wrn_id", "wrn_lvl", "wrn_cmd"]
RENAMED = {"WRN": "wrn_id", "LVL": "wrn_lvl", "CMD": "wrn_cmd"}


def polls(payloads: DataFrame) -> DataFrame:
    """Active-warning polls: payloads with a body (an empty body is a poll
    that found no warning)."""
    return payloads.where((F.col("source") == "wrn_now") & F.col("body").isNotNull())


def active_warning_lines(payloads: DataFrame) -> DataFrame:
    """Data lines of every active-warning poll with their fields ``f`` and the header's names."""
    p = with_lines(polls(payloads).select("payload_id", "fetched_at", "body"))
    names = header_names(F.col(LINES), "# REG_UP", splitter=r"\s{2,}", strip_dashes=True)
    data = F.filter(F.col(LINES), lambda x: x.rlike(r"\S") & ~x.startswith("#"))
    p = p.withColumn("names", names).withColumn("data", data)
    rows = explode_numbered(p, ["payload_id", "fetched_at", "names"], F.col("data"), "line", "line_no")
    return rows.withColumn("f", F.transform(F.split("line", ","), lambda x: F.trim(x)))


def warning_rejects(payloads: DataFrame) -> DataFrame:
    """Refused payloads and lines of the two warning feeds."""
    empty = payloads.where(F.col("source").isin("wrn_met", "wrn_now") & F.col("body").isNull()).select(
        "payload_id", "source", F.lit(None).cast("int").alias("line_no"), F.lit("empty body").alias("reason"))
    return empty.unionByName(refused_lines(active_warning_lines(payloads), "wrn_now", header_reason()))


def ingest_active_warnings(payloads: DataFrame) -> DataFrame:
    """Snapshot rows of every active-warning poll, aliases normalised."""
    rows = active_warning_lines(payloads).where(F.size("f") >= F.size("names"))

    def b(col_name):
        header = next((k for k, v in RENAMED.items() if v == col_name), col_name.upper())
        return clean_text(bind(F.col("f"), F.col("names"), header))

    return rows.select(
        "payload_id",
        b("reg_up").alias("reg_up"),
        replace_whole(b("reg_up_ko"), ACTIVE_WARNING_ALIASES).alias("reg_up_ko"),
        b("reg_id").alias("reg_id"),
        b("reg_ko").alias("reg_ko"),
        parse_time(b("tm_fc"), FEED_TIME).alias("tm_fc"),
        parse_time(b("tm_ef"), FEED_TIME).alias("tm_ef"),
        b("wrn_id").alias("wrn_id"),
        b("wrn_lvl").alias("wrn_lvl"),
        b("wrn_cmd").alias("wrn_cmd"),
        b("ed_tm").alias("ed_tm"),
        F.col("fetched_at").alias("data_key"),
    )


def ingest_active_warnings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_active_warnings(read_payloads(spark, tables_dir, "wrn_now"))


def newest_poll(payloads: DataFrame) -> DataFrame:
    """One-row frame with the newest poll's id (fetched_at, then payload_id)."""
    ids = polls(payloads).select("payload_id", "fetched_at")
    return newest_row(ids, ["fetched_at", "payload_id"]).select("payload_id")


def active_warning_mart(payloads: DataFrame, codes: DataFrame) -> DataFrame:
    """The newest snapshot with each province's map code (greatest when the
    lookup lists several); the lookup never adds or removes rows."""
    newest = payloads.join(F.broadcast(newest_poll(payloads)), "payload_id", "left_semi")
    out = lookup_value(ingest_active_warnings(newest), codes, "reg_up_ko", "region_name", "map_code", "code", "max")
    return out.select(*SNAPSHOT_COLUMNS, "data_key", "code")


def active_warning_mart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return active_warning_mart(read_payloads(spark, tables_dir, "wrn_now"),
                               read_table(spark, tables_dir, "region_codes"))


def poll_pairs(payloads: DataFrame) -> DataFrame:
    """Each poll with the poll before it (NULL for the first).

    Within a day the predecessor is a window ``lag``; the first poll of a
    day takes the last poll of the latest earlier day from a per-day
    summary, so no window ever spans all polls.
    """
    p = polls(payloads).select("payload_id", "fetched_at", F.to_date("fetched_at").alias("day"))
    w = Window.partitionBy("day").orderBy("fetched_at", "payload_id")
    p = p.withColumn("prev_id", F.lag("payload_id").over(w))
    days = p.groupBy("day").agg(F.max(F.struct("fetched_at", "payload_id")).getField("payload_id").alias("last_id"))
    days = days.withColumn("prev_day_last", F.lag("last_id").over(Window.orderBy("day")))
    # One row per day with polls: small, and bounded by the calendar.
    p = p.join(F.broadcast(days.select("day", "prev_day_last")), "day", "left")
    return p.select("payload_id", F.col("fetched_at").alias("polled_at"),
                    F.coalesce("prev_id", "prev_day_last").alias("prev_id"))


def _changes(new_rows: DataFrame, old_rows: DataFrame, key: str) -> DataFrame:
    """Rows of ``new_rows`` with no equal row (null-safe) in ``old_rows`` for the same key."""
    cond = null_safe_condition(new_rows, old_rows, [key, *COMPARED])
    return new_rows.join(old_rows, cond, "left_anti")


def warning_changes(payloads: DataFrame) -> DataFrame:
    """Raised and lifted warnings of every poll against the poll before it."""
    snap = ingest_active_warnings(payloads).select("payload_id", *COMPARED).distinct()
    pairs = poll_pairs(payloads)
    new = snap.join(pairs, "payload_id")
    old = snap.withColumnRenamed("payload_id", "prev_id").join(pairs, "prev_id")
    new_k = new.select("payload_id", *COMPARED)
    old_k = old.select("payload_id", *COMPARED)
    raised = _changes(new_k, old_k, "payload_id").withColumn("change", F.lit("raised"))
    lifted = _changes(old_k, new_k, "payload_id").withColumn("change", F.lit("lifted"))
    out = raised.unionByName(lifted).join(pairs.select("payload_id", "polled_at"), "payload_id")
    return out.select("payload_id", "polled_at", "change", *COMPARED)


def warning_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warning_changes(read_payloads(spark, tables_dir, "wrn_now"))


def numbered_polls(payloads: DataFrame) -> DataFrame:
    """Polls numbered from 1 in order, counted within each day and then over days."""
    p = polls(payloads).select("payload_id", "fetched_at", F.to_date("fetched_at").alias("day"))
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = count_by(p, ["day"]).select("day", F.coalesce(F.sum("n").over(earlier_days), F.lit(0)).alias("before"))
    in_day = F.row_number().over(Window.partitionBy("day").orderBy("fetched_at", "payload_id"))
    p = p.withColumn("in_day", in_day).join(F.broadcast(days), "day")
    return p.select("payload_id", "fetched_at", (F.col("before") + F.col("in_day")).alias("poll"))


def warning_spells(payloads: DataFrame) -> DataFrame:
    """How long each warning stayed in force: one row per unbroken run of polls that show it.

    ``lifted_at`` is the time of the first poll that no longer shows the
    warning, NULL while the newest one does. A warning that comes back, or
    changes its level, starts anew.
    """
    numbered = numbered_polls(payloads)
    shown = ingest_active_warnings(payloads).select("payload_id", *COMPARED).distinct().join(numbered, "payload_id")
    rank = F.row_number().over(Window.partitionBy(*COMPARED).orderBy("poll"))
    spells = shown.withColumn("run", F.col("poll") - rank).groupBy(*COMPARED, "run").agg(
        F.min("fetched_at").alias("raised_at"), F.max("fetched_at").alias("last_seen_at"),
        (F.max("poll") + 1).alias("next_poll"), F.count(F.lit(1)).alias("polls"))
    after = numbered.select(F.col("poll").alias("next_poll"), F.col("fetched_at").alias("lifted_at"))
    return spells.join(after, "next_poll", "left").select(*COMPARED, "raised_at", "last_seen_at", "lifted_at", "polls")


def warning_spells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warning_spells(read_payloads(spark, tables_dir, "wrn_now"))


def warning_snapshot_diff(payloads: DataFrame) -> DataFrame:
    """Raised and lifted rows between the two newest polls."""
    newest = newest_poll(payloads)
    before = poll_pairs(payloads).join(F.broadcast(newest), "payload_id").select(F.col("prev_id").alias("payload_id"))

    def shown(poll):
        return ingest_active_warnings(payloads.join(F.broadcast(poll), "payload_id", "left_semi")).select(*COMPARED)

    new, old = shown(newest), shown(before)
    raised = new.subtract(old).withColumn("change", F.lit("raised"))
    lifted = old.subtract(new).withColumn("change", F.lit("lifted"))
    return raised.unionByName(lifted).select("change", *COMPARED)


def warning_snapshot_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warning_snapshot_diff(read_payloads(spark, tables_dir, "wrn_now"))


# ------------------------------------------------------------ digests

# What a digest says about the warnings it lists.
DIGEST_NEWS = {"raised": "새로 발표", "lifted": "해제"}


def render_digest(changes: DataFrame, keys: list[str], as_of: dt.datetime | None = None) -> DataFrame:
    """One notification text per change kind (and per ``keys``): a timestamped
    header, then five lines per warning in a stable order.

    The warnings of one text are gathered with ``collect_list``; a digest is
    one chat message, so its size is bounded by the warnings active at once.
    """
    shown = [F.coalesce(c, F.lit("-")) for c in (
        F.col("wrn_id"), F.col("wrn_lvl"), F.col("reg_up_ko"), F.col("reg_ko"), F.date_format("tm_ef", "MM/dd HH:mm"))]
    item = F.format_string("* %s\n  단계 %s\n  시도 %s\n  구역 %s\n  발효 %s", *shown)
    order = F.struct("reg_up_ko", "reg_ko", "tm_ef", "wrn_id", "wrn_lvl", "reg_id", "wrn_cmd")
    g = changes.groupBy(*keys, "change").agg(
        F.sort_array(F.collect_list(F.struct(order.alias("o"), item.alias("t")))).alias("items"),
        F.count(F.lit(1)).alias("warnings"),
        (F.max("polled_at") if "polled_at" in changes.columns else F.lit(as_of)).alias("stamp"),
    )
    stamp = F.date_format(F.coalesce(F.col("stamp").cast("timestamp_ntz"), F.lit(as_of).cast("timestamp_ntz")),
                          "yyyy-MM-dd HH:mm:ss")
    news = F.when(F.col("change") == "raised", DIGEST_NEWS["raised"]).otherwise(DIGEST_NEWS["lifted"])
    header = F.format_string("%s 기상특보 %d건 %s", stamp, F.col("warnings"), news)
    text = F.concat_ws("\n", header, F.transform("items", lambda x: x.getField("t")))
    return g.select(*keys, "change", "warnings", text.alias("text"))


DIGEST_RUN = dt.datetime(2024, 12, 31, 0, 0)


def render_warning_digest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    diff = warning_snapshot_diff(read_payloads(spark, tables_dir, "wrn_now"))
    return render_digest(diff, [], DIGEST_RUN)


_WH_FIELD = "f[list_position(names, '{}')]"


def _wh(name: str) -> str:
    return _WH_FIELD.format(name)


INGEST_WARNING_HISTORY_SQL = rf"""
WITH p AS (
  SELECT payload_id, fetched_at,
         list_transform(string_split(body, chr(10)), lambda x: regexp_replace(x, '\r$', '')) AS lines
  FROM feed_payloads WHERE source = 'wrn_met'),
n AS (SELECT *, list_transform(string_split(regexp_replace(lines[2], '^\s*#', ''), ','), lambda x: trim(x)) AS names0,
             list_filter(lines[3:], lambda x: regexp_matches(x, '\S')) AS d0 FROM p),
d AS (SELECT payload_id, fetched_at, names0[1:len(names0) - 1] AS names, unnest(d0[1:len(d0) - 1]) AS line FROM n),
f AS (SELECT payload_id, fetched_at, names, list_transform(string_split(line, ','), lambda x: trim(x)) AS f FROM d)
SELECT TRY_STRPTIME({_wh('TM_EF')}, '%Y%m%d%H%M') + INTERVAL 9 HOUR AS tm_ef,
       CASE WHEN TRY_CAST({_wh('STN')} AS DOUBLE) = floor(TRY_CAST({_wh('STN')} AS DOUBLE))
            THEN CAST(TRY_CAST({_wh('STN')} AS DOUBLE) AS INTEGER) END AS stn_id,
       {_wh('REG_ID')} AS reg_id,
       CASE {_wh('WRN')} WHEN 'W' THEN '강풍' WHEN 'R' THEN '호우' WHEN 'C' THEN '한파' WHEN 'D' THEN '건조'
         WHEN 'O' THEN '해일' WHEN 'N' THEN '지진해일' WHEN 'V' THEN '풍랑' WHEN 'T' THEN '태풍' WHEN 'S' THEN '대설'
         WHEN 'Y' THEN '황사' WHEN 'H' THEN '폭염' WHEN 'F' THEN '안개' ELSE {_wh('WRN')} END AS wrn_id,
       CASE TRY_CAST({_wh('LVL')} AS DOUBLE) WHEN 1 THEN '예비' WHEN 2 THEN '주의보' WHEN 3 THEN '경보'
         ELSE {_wh('LVL')} END AS wrn_lvl,
       CASE TRY_CAST({_wh('CMD')} AS DOUBLE) WHEN 1 THEN '발표' WHEN 2 THEN '대치' WHEN 3 THEN '해제'
         WHEN 4 THEN '대치해제(자동)' WHEN 5 THEN '연장' WHEN 6 THEN '변경' WHEN 7 THEN '변경해제'
         ELSE {_wh('CMD')} END AS wrn_cmd,
       CASE WHEN TRY_CAST({_wh('GRD')} AS DOUBLE) = floor(TRY_CAST({_wh('GRD')} AS DOUBLE))
            THEN CAST(TRY_CAST({_wh('GRD')} AS DOUBLE) AS INTEGER) END AS wrn_grd,
       CASE WHEN TRY_CAST({_wh('CNT')} AS DOUBLE) = floor(TRY_CAST({_wh('CNT')} AS DOUBLE))
            THEN CAST(TRY_CAST({_wh('CNT')} AS DOUBLE) AS INTEGER) END AS cnt,
       CASE WHEN TRY_CAST({_wh('RPT')} AS DOUBLE) = floor(TRY_CAST({_wh('RPT')} AS DOUBLE))
            THEN CAST(TRY_CAST({_wh('RPT')} AS DOUBLE) AS INTEGER) END AS rpt,
       fetched_at AS data_key,
       TRY_STRPTIME({_wh('TM_FC')}, '%Y%m%d%H%M') + INTERVAL 9 HOUR AS created_at,
       TRY_STRPTIME({_wh('TM_IN')}, '%Y%m%d%H%M') + INTERVAL 9 HOUR AS updated_at
FROM f
"""

WARNING_CALENDAR_PARTS_SQL = f"""
SELECT tm_ef, CAST(year(tm_ef) AS INTEGER) AS year, CAST(month(tm_ef) AS INTEGER) AS month,
       CASE WHEN month(tm_ef) IN (12, 1, 2) THEN 'Winter' WHEN month(tm_ef) IN (3, 4, 5) THEN 'Spring'
            WHEN month(tm_ef) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season
FROM ({INGEST_WARNING_HISTORY_SQL})
"""

SEASONAL_WARNING_SUMMARY_SQL = f"""
SELECT year, month, season, wrn_id, COUNT(*)::BIGINT AS total_warnings
FROM ({WARNING_CALENDAR_PARTS_SQL.replace("SELECT tm_ef,", "SELECT tm_ef, wrn_id,", 1)})
GROUP BY year, month, season, wrn_id
"""


def _aw(name: str) -> str:
    return f"NULLIF(NULLIF(trim(f[list_position(names, '{name}')]), ''), 'NULL')"


INGEST_ACTIVE_WARNINGS_SQL = rf"""
WITH p AS (
  SELECT payload_id, fetched_at,
         list_transform(string_split(body, chr(10)), lambda x: regexp_replace(x, '\r$', '')) AS lines
  FROM feed_payloads WHERE source = 'wrn_now' AND body IS NOT NULL),
h AS (SELECT *, list_filter(lines, lambda x: starts_with(x, '# REG_UP'))[1] AS hl FROM p),
n AS (SELECT *, list_transform(
        regexp_split_to_array(regexp_replace(regexp_replace(hl, '^#\s*', ''), '\s+$', ''), '\s{{2,}}'),
        lambda x: regexp_replace(trim(x), '-+$', '')) AS names FROM h),
d AS (SELECT payload_id, fetched_at, names,
             unnest(list_filter(lines, lambda x: regexp_matches(x, '\S') AND NOT starts_with(x, '#'))) AS line FROM n),
f AS (SELECT payload_id, fetched_at, names, list_transform(string_split(line, ','), lambda x: trim(x)) AS f FROM d)
SELECT payload_id, {_aw('REG_UP')} AS reg_up,
       CASE {_aw('REG_UP_KO')} WHEN '강원도' THEN '강원특별자치도' WHEN '제주도' THEN '제주특별자치도'
         WHEN '전북자치도' THEN '전라북도' ELSE {_aw('REG_UP_KO')} END AS reg_up_ko,
       {_aw('REG_ID')} AS reg_id, {_aw('REG_KO')} AS reg_ko,
       TRY_STRPTIME({_aw('TM_FC')}, '%Y%m%d%H%M') AS tm_fc, TRY_STRPTIME({_aw('TM_EF')}, '%Y%m%d%H%M') AS tm_ef,
       {_aw('WRN')} AS wrn_id, {_aw('LVL')} AS wrn_lvl, {_aw('CMD')} AS wrn_cmd, {_aw('ED_TM')} AS ed_tm,
       fetched_at AS data_key
FROM f WHERE len(f) >= len(names)
"""

_NEWEST_POLLS_SQL = """
SELECT payload_id, row_number() OVER (ORDER BY fetched_at DESC, payload_id DESC) AS k
FROM feed_payloads WHERE source = 'wrn_now' AND body IS NOT NULL
"""

ACTIVE_WARNING_MART_SQL = f"""
WITH s AS ({INGEST_ACTIVE_WARNINGS_SQL}),
newest AS (SELECT payload_id FROM ({_NEWEST_POLLS_SQL}) WHERE k = 1),
codes AS (SELECT region_name, max(map_code) AS code FROM region_codes WHERE region_name IS NOT NULL GROUP BY 1)
SELECT s.reg_up, s.reg_up_ko, s.reg_id, s.reg_ko, s.tm_fc, s.tm_ef, s.wrn_id, s.wrn_lvl, s.wrn_cmd, s.ed_tm,
       s.data_key, codes.code
FROM s JOIN newest USING (payload_id) LEFT JOIN codes ON s.reg_up_ko = codes.region_name
"""

WARNING_SNAPSHOT_DIFF_SQL = f"""
WITH s AS ({INGEST_ACTIVE_WARNINGS_SQL}),
k AS ({_NEWEST_POLLS_SQL}),
new AS (SELECT reg_up, reg_up_ko, reg_id, reg_ko, tm_fc, tm_ef, wrn_id, wrn_lvl, wrn_cmd
        FROM s JOIN k USING (payload_id) WHERE k.k = 1),
old AS (SELECT reg_up, reg_up_ko, reg_id, reg_ko, tm_fc, tm_ef, wrn_id, wrn_lvl, wrn_cmd
        FROM s JOIN k USING (payload_id) WHERE k.k = 2)
SELECT 'raised' AS change, * FROM (SELECT * FROM new EXCEPT SELECT * FROM old)
UNION ALL
SELECT 'lifted', * FROM (SELECT * FROM old EXCEPT SELECT * FROM new)
"""

WARNING_CHANGES_SQL = f"""
WITH s AS ({INGEST_ACTIVE_WARNINGS_SQL}),
polls AS (SELECT payload_id, fetched_at AS polled_at,
                 lag(payload_id) OVER (ORDER BY fetched_at, payload_id) AS prev_id
          FROM feed_payloads WHERE source = 'wrn_now' AND body IS NOT NULL),
snap AS (SELECT DISTINCT payload_id, reg_up, reg_up_ko, reg_id, reg_ko, tm_fc, tm_ef, wrn_id, wrn_lvl, wrn_cmd FROM s),
new AS (SELECT p.payload_id, p.polled_at, snap.reg_up, snap.reg_up_ko, snap.reg_id, snap.reg_ko, snap.tm_fc,
               snap.tm_ef, snap.wrn_id, snap.wrn_lvl, snap.wrn_cmd
        FROM polls p JOIN snap ON snap.payload_id = p.payload_id),
old AS (SELECT p.payload_id, p.polled_at, snap.reg_up, snap.reg_up_ko, snap.reg_id, snap.reg_ko, snap.tm_fc,
               snap.tm_ef, snap.wrn_id, snap.wrn_lvl, snap.wrn_cmd
        FROM polls p JOIN snap ON snap.payload_id = p.prev_id)
SELECT payload_id, polled_at, 'raised' AS change, * EXCLUDE (payload_id, polled_at)
FROM (SELECT * FROM new EXCEPT SELECT * FROM old)
UNION ALL
SELECT payload_id, polled_at, 'lifted', * EXCLUDE (payload_id, polled_at)
FROM (SELECT * FROM old EXCEPT SELECT * FROM new)
"""

WARNING_SPELLS_SQL = f"""
WITH polls AS (SELECT payload_id, fetched_at, row_number() OVER (ORDER BY fetched_at, payload_id) AS poll
               FROM feed_payloads WHERE source = 'wrn_now' AND body IS NOT NULL),
snap AS (SELECT DISTINCT payload_id, reg_up, reg_up_ko, reg_id, reg_ko, tm_fc, tm_ef, wrn_id, wrn_lvl, wrn_cmd
         FROM ({INGEST_ACTIVE_WARNINGS_SQL})),
runs AS (SELECT snap.* EXCLUDE (payload_id), fetched_at, poll, poll - row_number() OVER (
                  PARTITION BY reg_up, reg_up_ko, reg_id, reg_ko, tm_fc, tm_ef, wrn_id, wrn_lvl, wrn_cmd ORDER BY poll) AS run
         FROM snap JOIN polls USING (payload_id)),
spells AS (SELECT reg_up, reg_up_ko, reg_id, reg_ko, tm_fc, tm_ef, wrn_id, wrn_lvl, wrn_cmd, min(fetched_at) AS raised_at,
                  max(fetched_at) AS last_seen_at, max(poll) + 1 AS next_poll, count(*) AS polls
           FROM runs GROUP BY reg_up, reg_up_ko, reg_id, reg_ko, tm_fc, tm_ef, wrn_id, wrn_lvl, wrn_cmd, run)
SELECT spells.* EXCLUDE (next_poll, polls), polls.fetched_at AS lifted_at, spells.polls
FROM spells LEFT JOIN polls ON polls.poll = next_poll
"""
