"""Natural-hazard marts: earthquakes, drought index extremes, forest-fire
risk, yearly disaster counters, emergency messages and flood bulletins.

Payload bodies are parsed where they are read (XML via ``from_xml`` on
extracted elements, HTML via regular expressions, JSON via declared
schemas); only aggregates and keyed de-duplication shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardlake.functions.codes import FIRE_RISK_ALIASES, replace_whole
from hazardlake.functions.text import concat_text, contains_word, one_line
from hazardlake.functions.times import parse_time, previous_week
from hazardlake.operators.aggregates import count_if, first_per_key, newest_row
from hazardlake.operators.filters import clean_strings, outside_band, stamp_audit
from hazardlake.operators.joins import anti_join_null_safe, lookup_value
from hazardlake.operators.tables import write_by_group
from hazardlake.session import scratch_path
from hazardlake.sources.csv_files import scan_encoded_csv
from hazardlake.sources.records import html_cell, html_row_cells, json_array, scan_json_records, scan_xml_records
from hazardlake.sources.tables import read_payloads, read_table

YEAR_END_RUN = dt.datetime(2024, 12, 31, 0, 0)
QUAKE_WORD = "지진"  # "earthquake"


# ------------------------------------------------------------ earthquakes

QUAKE_FIELDS = ["eqPt", "eqLt", "eqLn", "magMl", "jdLoc", "eqDate", "tmIssue"]


def earthquake_mart(payloads: DataFrame, year: int = 2024, as_of: dt.datetime = YEAR_END_RUN) -> DataFrame:
    """The year's earthquakes from bulletin XML, one row per distinct record.

    Malformed documents are skipped whole; a missing or unparsable child is
    NULL. ``created_at`` is the issue time of the bulletin.
    """
    return earthquake_records(payloads, as_of).where(F.year("eqDate") == year)


def earthquake_records(payloads: DataFrame, as_of: dt.datetime = YEAR_END_RUN) -> DataFrame:
    """Distinct earthquake records of all well-formed bulletin documents."""
    x = scan_xml_records(payloads.where(F.col("source") == "eqk"), "info", QUAKE_FIELDS)
    run = F.lit(as_of).cast("timestamp_ntz")
    return x.select(
        F.col("eqPt"),
        F.trim("eqLt").try_cast("double").alias("eqLt"),
        F.trim("eqLn").try_cast("double").alias("eqLn"),
        F.trim("magMl").try_cast("double").alias("magMl"),
        F.col("jdLoc"),
        parse_time(F.trim("eqDate"), "yyyyMMddHHmmss").alias("eqDate"),
        run.alias("data_key"),
        parse_time(F.trim("tmIssue"), "yyyyMMddHHmmss").alias("created_at"),
        run.alias("updated_at"),
    ).distinct()


def earthquake_mart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return earthquake_mart(read_payloads(spark, tables_dir, "eqk"))


# ------------------------------------------------------------ drought index

SPI_FIELDS = ["dv", "anldt", "anlrst", "anlval", "hjdcd"]
SPI_RUN = dt.datetime(2024, 8, 8)
DROUGHT_INDEX = "SPI3"


def spi_items(payloads: DataFrame) -> DataFrame:
    x = scan_xml_records(payloads.where(F.col("source") == "spi"), "item", SPI_FIELDS)
    return x.withColumn("value", F.trim("anlval").try_cast("double"))


def spi_outside_band(payloads: DataFrame) -> DataFrame:
    """Index values strictly outside [-2, 2]: 'drought' below, 'flood' above."""
    x = spi_items(payloads).where(outside_band("value"))
    kind = F.when(F.col("value") < -2, "drought").otherwise("flood")
    return x.select("payload_id", "anldt", "anlrst", F.col("value").alias("anlval"), kind.alias("kind"))


def spi_outside_band_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spi_outside_band(read_payloads(spark, tables_dir, "spi"))


def drought_week_items(payloads: DataFrame, as_of: dt.datetime = SPI_RUN) -> DataFrame:
    """Distinct SPI3 items dated in the Monday-to-Sunday week before ``as_of``."""
    start, end = previous_week(F.lit(as_of.date()))
    x = spi_items(payloads).where(F.col("dv") == DROUGHT_INDEX)
    day = parse_time(F.trim("anldt"), "yyyyMMdd")
    x = x.select(day.alias("anldt"), "anlrst", F.col("value").alias("anlval"), "hjdcd")
    x = x.where(F.to_date("anldt").between(start, end)).distinct()
    return stamp_audit(x, dt.datetime.combine(as_of.date(), dt.time()))


def drought_index_extremes(payloads: DataFrame, as_of: dt.datetime = SPI_RUN) -> DataFrame:
    """Last week's wet and dry extremes (beyond plus or minus two)."""
    return drought_week_items(payloads, as_of).where(outside_band("anlval"))


def drought_index_extremes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drought_index_extremes(read_payloads(spark, tables_dir, "spi"))


def previous_week_range(payloads: DataFrame) -> DataFrame:
    """The Monday-to-Sunday week before each drought-index fetch."""
    start, end = previous_week(F.col("fetched_at"))
    return payloads.where(F.col("source") == "spi").select(
        "payload_id", "fetched_at", start.alias("week_start"), end.alias("week_end"))


PREVIOUS_WEEK_RANGE_SQL = """
SELECT payload_id, fetched_at,
  CAST(date_trunc('week', fetched_at) - INTERVAL 7 DAY AS DATE) AS week_start,
  CAST(date_trunc('week', fetched_at) - INTERVAL 1 DAY AS DATE) AS week_end
FROM feed_payloads WHERE source = 'spi'
"""


def previous_week_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return previous_week_range(read_payloads(spark, tables_dir, "spi", columns=["payload_id", "source", "fetched_at"]))


# ------------------------------------------------------------ fire risk

FIRE_FIELDS = ["analdate", "doname", "upplocalcd", "sigun", "sigucode", "maxi", "meanavg", "mini"]


def fire_risk_mart(payloads: DataFrame, codes: DataFrame) -> DataFrame:
    """District fire-risk maxima, means and minima with province ISO codes."""
    x = scan_xml_records(payloads.where(F.col("source") == "sanbul"), "item", FIRE_FIELDS)
    rows = x.select(
        "sigucode",
        parse_time(F.trim("analdate"), "yyyyMMddHH").alias("analdate"),
        replace_whole("doname", FIRE_RISK_ALIASES).alias("doname"),
        "upplocalcd", "sigun",
        F.trim("maxi").try_cast("double").alias("maxi"),
        F.trim("meanavg").try_cast("double").alias("meanavg"),
        F.trim("mini").try_cast("double").alias("mini"),
        "fetched_at",
    )
    out = lookup_value(stamp_audit(rows, "fetched_at"), codes, "doname", "region_name", "iso_3166_code", "iso_3166_code", "max")
    return out.select("sigucode", "analdate", "doname", "upplocalcd", "sigun", "maxi", "meanavg", "mini",
                      "iso_3166_code", "data_key", "created_at", "updated_at")


def fire_risk_mart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fire_risk_mart(read_payloads(spark, tables_dir, "sanbul"), read_table(spark, tables_dir, "region_codes"))


# ------------------------------------------------------------ yearly counters

DUST_CELLS = (2, 12)          # cells read from the first row (the last month is not read)
TYPHOON_CLASSES = ["1", "2"]  # typhoon classes that count


def _newest_in_year(payloads: DataFrame, source: str, years: list[int]) -> DataFrame:
    p = payloads.where((F.col("source") == source) & F.year("fetched_at").isin(years))
    pick = (p.groupBy(F.year("fetched_at").alias("year"))
            .agg(F.max(F.struct("fetched_at", "payload_id")).getField("payload_id").alias("payload_id")))
    return p.join(F.broadcast(pick), "payload_id").select("year", "body")


def dust_days(body: Column) -> Column:
    lo, hi = DUST_CELLS
    cells = F.slice(html_row_cells(body, "pm10-stat", "tbody", 1), lo, hi - lo + 1)
    nums = F.transform(cells, lambda c: c.try_cast("int"))
    return F.aggregate(nums, F.lit(0).cast("bigint"), lambda acc, v: acc + F.coalesce(v, F.lit(0)).cast("bigint"))


def annual_disaster_counts(payloads: DataFrame, years: list[int] = (2024,),
                           as_of: dt.datetime = YEAR_END_RUN) -> DataFrame:
    """One row per year: dust days, forest fires, typhoons, earthquakes,
    flood and drought index items. Missing sources count 0."""
    years = list(years)
    spark = payloads.sparkSession
    base = spark.createDataFrame([(int(y),) for y in years], "year int")
    dust = _newest_in_year(payloads, "dust", years).select("year", dust_days(F.col("body")).alias("dust"))
    fire = _newest_in_year(payloads, "frfire", years).select(
        "year", html_cell(F.col("body"), "Tab02", "tfoot", 1, 2).try_cast("bigint").alias("frfire"))
    lines = F.split(F.col("body"), "\r?\n")
    typhoon = _newest_in_year(payloads, "typhoon", years).select(
        "year", F.size(F.filter(lines, lambda ln: F.try_element_at(F.split(ln, ","), F.lit(4)).isin(
            TYPHOON_CLASSES))).cast("bigint").alias("typhoon"))
    quakes = (earthquake_records(payloads).where(F.year("eqDate").isin(years))
              .groupBy(F.year("eqDate").alias("year")).agg(F.count(F.lit(1)).alias("equake")))
    spi = (spi_items(payloads).where(F.col("dv") == DROUGHT_INDEX)
           .select("anldt", "anlrst", "anlval", "hjdcd", "dv", "value").distinct()
           .withColumn("year", F.year(parse_time(F.trim("anldt"), "yyyyMMdd"))))
    spi_counts = spi.where(F.col("year").isin(years)).groupBy("year").agg(
        count_if(outside_band("value") & (F.col("value") > 0)).alias("flood"),
        count_if(outside_band("value") & (F.col("value") < 0)).alias("drought"))
    out = base
    for part in (dust, fire, typhoon, quakes, spi_counts):
        out = out.join(part, "year", "left")
    return out.select(
        "year",
        *[F.coalesce(F.col(c).cast("bigint"), F.lit(0).cast("bigint")).alias(c)
          for c in ("dust", "frfire", "typhoon", "equake", "flood", "drought")],
        F.lit(as_of).cast("timestamp_ntz").alias("updated_at"),
    )


def annual_disaster_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return annual_disaster_counts(read_payloads(spark, tables_dir, ["dust", "frfire", "typhoon", "eqk", "spi"]))


# ------------------------------------------------------------ emergency messages

EMR_ITEM = ("struct<SN:bigint, CRT_DT:string, RCPTN_RGN_NM:string, EMRG_STEP_NM:string, "
            "DST_SE_NM:string, MSG_CN:string>")
EMR_CUTOFF = dt.datetime(2024, 7, 1)


def emergency_messages(payloads: DataFrame) -> DataFrame:
    """Every message element of the emergency payloads, with its poll."""
    rows = scan_json_records(payloads.where(F.col("source") == "emr"), ["body"], EMR_ITEM)
    return rows.select("payload_id", "fetched_at", "item_no", *[F.col("item").getField(c).alias(c) for c in
                                                               ("SN", "CRT_DT", "RCPTN_RGN_NM", "EMRG_STEP_NM",
                                                                "DST_SE_NM", "MSG_CN")])


def earthquake_keyword_flag(payloads: DataFrame) -> DataFrame:
    m = emergency_messages(payloads)
    return m.select("payload_id", "SN", "DST_SE_NM", contains_word(["DST_SE_NM", "MSG_CN"], QUAKE_WORD).alias("is_quake"))


def earthquake_keyword_flag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return earthquake_keyword_flag(read_payloads(spark, tables_dir, "emr"))


def emergency_new_by_count(payloads: DataFrame, cutoff: dt.datetime = EMR_CUTOFF) -> DataFrame:
    """New messages found by count, per day: polled messages sorted by serial
    number, minus as many as were already stored that day.

    The per-day numbering is a window partitioned by day; a day's messages
    are bounded by what one agency sends in a day.
    """
    m = emergency_messages(payloads).withColumn("day", F.substring("CRT_DT", 1, 10))
    before = F.col("fetched_at") < F.lit(cutoff).cast("timestamp_ntz")
    stored = m.where(before).groupBy("day").agg(F.countDistinct("SN").alias("n"))
    polled = first_per_key(m.where(~before & F.col("SN").isNotNull()), ["SN"], ["fetched_at", "payload_id", "item_no"])
    w = Window.partitionBy("day").orderBy("SN")
    ranked = polled.select("SN", "CRT_DT", "day", "MSG_CN", F.row_number().over(w).alias("k"))
    out = ranked.join(stored, "day", "left").where(F.col("k") > F.coalesce(F.col("n"), F.lit(0)))
    return out.select("SN", "CRT_DT", "day", "MSG_CN")


def emergency_new_by_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return emergency_new_by_count(read_payloads(spark, tables_dir, "emr"))


def emergency_alert_text(m: DataFrame) -> Column:
    """Alert text of an emergency message: what and how urgent, the message itself, then where and when."""
    return F.format_string("[%s · %s] %s\n↳ %s, %s", F.col("DST_SE_NM"), F.col("EMRG_STEP_NM"), F.col("MSG_CN"),
                           F.col("RCPTN_RGN_NM"), F.col("CRT_DT"))


def first_emergency_messages(payloads: DataFrame) -> DataFrame:
    """Each serial number once, from its first poll, text on one line and
    flagged when it mentions an earthquake (the batch form of the stream)."""
    m = emergency_messages(payloads).where(F.col("SN").isNotNull())
    return flagged_messages(first_per_key(m, ["SN"], ["fetched_at", "payload_id", "item_no"]))


def flagged_messages(messages: DataFrame) -> DataFrame:
    """Emergency messages with their text on one line, flagged when they mention an earthquake."""
    return messages.withColumn("MSG_CN", one_line("MSG_CN")).select(
        "SN", "CRT_DT", "RCPTN_RGN_NM", "EMRG_STEP_NM", "DST_SE_NM", "MSG_CN",
        contains_word(["DST_SE_NM", "MSG_CN"], QUAKE_WORD).alias("is_quake"), "payload_id")


# ------------------------------------------------------------ flood bulletins

FLOOD_FIELDS = ["no", "sttnm", "ancdt", "ancnm", "kind", "obsnm", "rvrnm", "sttcurdt", "sttcurhgt",
                "sttcursealvl", "wrnaranm"]
FLOOD_ITEM = "struct<" + ", ".join(f"{f}:string" for f in FLOOD_FIELDS) + ">"
BULLETIN_KEYS = ["no", "sttnm", "ancdt"]


def flood_bulletins(payloads: DataFrame, trim: bool = True) -> DataFrame:
    """Every bulletin item of the flood payloads that carry a content list."""
    rows = scan_json_records(payloads.where(F.col("source") == "flood"), ["content"], FLOOD_ITEM)
    vals = [(F.trim(F.col("item").getField(f)) if trim else F.col("item").getField(f)).alias(f) for f in FLOOD_FIELDS]
    return rows.select("payload_id", "fetched_at", "item_no", *vals, F.col("item.ancnm").alias("announced_by"))


def flood_message() -> Column:
    """One-line alert: kind, river, station, current height in metres, announcer."""
    return concat_text(F.col("kind"), F.lit(" "), F.col("rvrnm"), F.lit(" "), F.col("obsnm"), F.lit(" "),
                       F.col("sttcurhgt"), F.lit("m "), F.col("ancnm"))


def announced_bulletins(payloads: DataFrame) -> DataFrame:
    """Bulletins that have an announcement time."""
    return flood_bulletins(payloads).where(F.col("ancdt").isNotNull() & (F.col("ancdt") != ""))


def first_flood_alerts(payloads: DataFrame) -> DataFrame:
    """Each (no, sttnm, ancdt) once, from its first occurrence, with its alert
    text; bulletins without an announcement time are ignored."""
    return flood_alerts(first_per_key(announced_bulletins(payloads), BULLETIN_KEYS, ["fetched_at", "payload_id", "item_no"]))


def flood_alerts(bulletins: DataFrame, *keep: str) -> DataFrame:
    """Bulletins with their alert text, and the columns ``keep``."""
    return bulletins.select("no", "sttnm", "ancdt", "ancnm", "kind", "rvrnm", "obsnm", "sttcurhgt", "payload_id",
                            flood_message().alias("message"), *keep)


def unseen_bulletins(payloads: DataFrame) -> DataFrame:
    """Bulletins of the newest poll that neither an earlier poll nor the sent
    ledger holds, compared null-safely on (no, sttnm, ancdt).

    Polls are flood payloads that carry a content list (an empty list is a
    poll with no bulletin); the newest is chosen on the narrow columns.
    """
    flood = payloads.where(F.col("source") == "flood")
    listed = flood.where(json_array(F.col("body"), ["content"], FLOOD_ITEM).isNotNull())
    newest = newest_row(listed.select("payload_id", "fetched_at"), ["fetched_at", "payload_id"]).select(
        F.col("payload_id").alias("__new"))
    b = flood_bulletins(listed, trim=False)
    tagged = b.join(F.broadcast(newest), F.col("payload_id") == F.col("__new"), "left")
    current = tagged.where(F.col("__new").isNotNull() & F.col("ancdt").isNotNull())
    earlier = tagged.where(F.col("__new").isNull())
    out = anti_join_null_safe(current, earlier, BULLETIN_KEYS)
    return first_per_key(out, BULLETIN_KEYS, ["item_no"]).select("no", "sttnm", "ancdt", "kind", "rvrnm")


def unseen_bulletins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unseen_bulletins(read_payloads(spark, tables_dir, "flood"))


STORED_DAY = dt.date(2024, 1, 1)
FLOOD_RUN_DAY = dt.date(2024, 12, 31)


def resume_flood_ingest(payloads: DataFrame, stored_day: dt.date = STORED_DAY,
                        as_of: dt.date = FLOOD_RUN_DAY) -> DataFrame:
    """Bulletins fetched from the newest stored day to today, the first copy
    of each (no, sttnm) kept."""
    day = F.to_date("fetched_at")
    p = payloads.where((F.col("source") == "flood") & day.between(F.lit(stored_day), F.lit(as_of)))
    b = flood_bulletins(p).withColumn("day", F.to_date("fetched_at"))
    first = first_per_key(b, ["no", "sttnm"], ["day", "payload_id", "item_no"])
    return first.select("no", "sttnm", "ancdt", "ancnm", "kind", "day", "payload_id")


def resume_flood_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resume_flood_ingest(read_payloads(spark, tables_dir, "flood"))


def land_bulletins_by_announcer(payloads: DataFrame, out_path: str) -> DataFrame:
    """Write bulletins partitioned by announcement day and announcer, then read
    them back (the written data set is the result). Later payloads add to what
    is stored; the same ones again change nothing."""
    b = flood_bulletins(payloads).where(F.col("ancdt").isNotNull() & (F.col("ancdt") != ""))
    rows = b.select("no", "sttnm", "ancdt", "kind", "payload_id", "announced_by")
    back = write_by_group(rows, out_path, F.substring("ancdt", 1, 8), F.col("announced_by"), names=("day", "announcer"),
                          batch="payload_id")
    return back.select("day", "announcer", "no", "sttnm", "ancdt", "kind", "payload_id")


def land_bulletins_by_announcer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return land_bulletins_by_announcer(read_payloads(spark, tables_dir, "flood"),
                                       scratch_path(spark, "flood-bulletins"))


# ------------------------------------------------------------ drought areas

# Header names of the district lists.
DROUGHT_AREA_COLUMNS = {"행정구역코드": "area_code", "행정구역명": "area_name"}


def read_drought_areas(files: DataFrame) -> DataFrame:
    """Every district of the drought index with the name that the newest file gives it.

    A district list covers part of the districts, and later lists rename some.
    A row without a code is dropped; one without a name leaves the earlier name.
    """
    rows = clean_strings(scan_encoded_csv(files, DROUGHT_AREA_COLUMNS), ["area_code", "area_name"])
    named = F.when(F.col("area_name").isNotNull(), F.struct("fetched_at", "file_id", "line_no", "area_name"))
    return (rows.where(F.col("area_code").isNotNull()).groupBy("area_code").agg(F.max(named).alias("newest"))
            .select("area_code", F.col("newest.area_name").alias("area_name")))


def read_drought_areas_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_drought_areas(read_table(spark, tables_dir, "area_files", ["file_id", "fetched_at", "content"]))


EARTHQUAKE_KEYWORD_FLAG_SQL = """
WITH m AS (
  SELECT payload_id, unnest(from_json(body, '{"body":[{"SN":"BIGINT","DST_SE_NM":"VARCHAR","MSG_CN":"VARCHAR"}]}').body) AS x
  FROM feed_payloads WHERE source = 'emr' AND json_valid(body))
SELECT payload_id, x.SN AS SN, x.DST_SE_NM AS DST_SE_NM,
       coalesce(contains(x.DST_SE_NM, '지진'), false) OR coalesce(contains(x.MSG_CN, '지진'), false) AS is_quake
FROM m
"""

RESUME_FLOOD_INGEST_SQL = """
WITH b AS (
  SELECT payload_id, fetched_at,
         from_json(body, '{"content":[{"no":"VARCHAR","sttnm":"VARCHAR","ancdt":"VARCHAR","ancnm":"VARCHAR","kind":"VARCHAR"}]}').content AS items
  FROM feed_payloads
  WHERE source = 'flood' AND json_valid(body)
    AND CAST(fetched_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
i AS (SELECT payload_id, fetched_at, items, unnest(range(1, len(items) + 1)) AS k FROM b),
r AS (SELECT trim(items[k].no) AS no, trim(items[k].sttnm) AS sttnm, trim(items[k].ancdt) AS ancdt,
             trim(items[k].ancnm) AS ancnm, trim(items[k].kind) AS kind, CAST(fetched_at AS DATE) AS day,
             payload_id, k FROM i)
SELECT no, sttnm, ancdt, ancnm, kind, day, payload_id FROM (
  SELECT *, row_number() OVER (PARTITION BY no, sttnm ORDER BY day, payload_id, k) AS rn FROM r) WHERE rn = 1
"""

LAND_BULLETINS_BY_ANNOUNCER_SQL = """
WITH b AS (
  SELECT payload_id, unnest(from_json(body, '{"content":[{"no":"VARCHAR","sttnm":"VARCHAR","ancdt":"VARCHAR",
           "ancnm":"VARCHAR","kind":"VARCHAR"}]}').content) AS x
  FROM feed_payloads WHERE source = 'flood' AND json_valid(body)),
t AS (SELECT payload_id, trim(x.no) AS no, trim(x.sttnm) AS sttnm, trim(x.ancdt) AS ancdt, trim(x.ancnm) AS ancnm,
             trim(x.kind) AS kind FROM b)
SELECT substring(ancdt, 1, 8) AS day, coalesce(translate(ancnm, ' /', '__'), 'unknown') AS announcer,
       no, sttnm, ancdt, kind, payload_id
FROM t WHERE ancdt IS NOT NULL AND ancdt <> ''
"""

FIRST_FLOOD_ALERTS_SQL = """
WITH b AS (
  SELECT payload_id, fetched_at, from_json(body, '{"content":[{"no":"VARCHAR","sttnm":"VARCHAR","ancdt":"VARCHAR",
           "ancnm":"VARCHAR","kind":"VARCHAR","obsnm":"VARCHAR","rvrnm":"VARCHAR","sttcurhgt":"VARCHAR"}]}').content AS items
  FROM feed_payloads WHERE source = 'flood' AND json_valid(body)),
i AS (SELECT payload_id, fetched_at, items, unnest(range(1, len(items) + 1)) AS k FROM b),
r AS (SELECT trim(items[k].no) AS no, trim(items[k].sttnm) AS sttnm, trim(items[k].ancdt) AS ancdt,
             trim(items[k].ancnm) AS ancnm, trim(items[k].kind) AS kind, trim(items[k].rvrnm) AS rvrnm,
             trim(items[k].obsnm) AS obsnm, trim(items[k].sttcurhgt) AS sttcurhgt, payload_id, fetched_at, k FROM i)
SELECT no, sttnm, ancdt, ancnm, kind, rvrnm, obsnm, sttcurhgt, payload_id,
       coalesce(kind, '') || ' ' || coalesce(rvrnm, '') || ' ' || coalesce(obsnm, '') || ' ' || coalesce(sttcurhgt, '')
         || 'm ' || coalesce(ancnm, '') AS message
FROM (SELECT *, row_number() OVER (PARTITION BY no, sttnm, ancdt ORDER BY fetched_at, payload_id, k) AS rn
      FROM r WHERE ancdt IS NOT NULL AND ancdt <> '') WHERE rn = 1
"""

FIRST_EMERGENCY_MESSAGES_SQL = r"""
WITH m AS (
  SELECT payload_id, fetched_at, from_json(body, '{"body":[{"SN":"BIGINT","CRT_DT":"VARCHAR","RCPTN_RGN_NM":"VARCHAR",
           "EMRG_STEP_NM":"VARCHAR","DST_SE_NM":"VARCHAR","MSG_CN":"VARCHAR"}]}').body AS items
  FROM feed_payloads WHERE source = 'emr' AND json_valid(body)),
i AS (SELECT payload_id, fetched_at, items, unnest(range(1, len(items) + 1)) AS k FROM m),
r AS (SELECT items[k].SN AS SN, items[k].CRT_DT AS CRT_DT, items[k].RCPTN_RGN_NM AS RCPTN_RGN_NM,
             items[k].EMRG_STEP_NM AS EMRG_STEP_NM, items[k].DST_SE_NM AS DST_SE_NM, items[k].MSG_CN AS MSG_CN,
             payload_id, fetched_at, k FROM i)
SELECT SN, CRT_DT, RCPTN_RGN_NM, EMRG_STEP_NM, DST_SE_NM,
       trim(regexp_replace(MSG_CN, '\r\n|\r|\n', ' ', 'g')) AS MSG_CN,
       coalesce(contains(DST_SE_NM, '지진'), false) OR coalesce(contains(MSG_CN, '지진'), false) AS is_quake, payload_id
FROM (SELECT *, row_number() OVER (PARTITION BY SN ORDER BY fetched_at, payload_id, k) AS rn
      FROM r WHERE SN IS NOT NULL) WHERE rn = 1
"""

EMERGENCY_NEW_BY_COUNT_SQL = """
WITH m AS (
  SELECT payload_id, fetched_at, from_json(body, '{"body":[{"SN":"BIGINT","CRT_DT":"VARCHAR","MSG_CN":"VARCHAR"}]}').body
           AS items
  FROM feed_payloads WHERE source = 'emr' AND json_valid(body)),
i AS (SELECT payload_id, fetched_at, items, unnest(range(1, len(items) + 1)) AS k FROM m),
r AS (SELECT items[k].SN AS SN, items[k].CRT_DT AS CRT_DT, substring(items[k].CRT_DT, 1, 10) AS day,
             items[k].MSG_CN AS MSG_CN, payload_id, fetched_at, k FROM i),
stored AS (SELECT day, count(DISTINCT SN) AS n FROM r WHERE fetched_at < TIMESTAMP '2024-07-01 00:00:00' GROUP BY day),
polled AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY SN ORDER BY fetched_at, payload_id, k) AS rn
                         FROM r WHERE fetched_at >= TIMESTAMP '2024-07-01 00:00:00' AND SN IS NOT NULL) WHERE rn = 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY SN) AS pos FROM polled)
SELECT SN, CRT_DT, ranked.day, MSG_CN FROM ranked LEFT JOIN stored ON ranked.day IS NOT DISTINCT FROM stored.day
WHERE pos > coalesce(n, 0)
"""


def _xml_items_sql(source: str, tag: str, fields: list[str]) -> str:
    """SQL of the child texts of every <tag> element of a source's documents
    that end with a closing tag (the test data's only malformed documents
    are truncated ones); a test oracle."""
    cols = ", ".join(f"NULLIF(trim(regexp_extract(el, '<{f}>(.*?)</{f}>', 1)), '') AS {f}" for f in fields)
    return rf"""
xd AS (SELECT payload_id, fetched_at, body FROM feed_payloads
       WHERE source = '{source}' AND regexp_matches(body, '</[A-Za-z_]+>\s*$')),
xe AS (SELECT payload_id, fetched_at, unnest(regexp_extract_all(body, '(?s)<{tag}(?:\s[^>]*)?>.*?</{tag}>')) AS el FROM xd),
x AS (SELECT payload_id, fetched_at, {cols} FROM xe)"""


SPI_OUTSIDE_BAND_SQL = "WITH " + _xml_items_sql("spi", "item", SPI_FIELDS) + """
SELECT payload_id, anldt, anlrst, TRY_CAST(anlval AS DOUBLE) AS anlval,
       CASE WHEN TRY_CAST(anlval AS DOUBLE) < -2 THEN 'drought' ELSE 'flood' END AS kind
FROM x WHERE NOT isnan(TRY_CAST(anlval AS DOUBLE)) AND (TRY_CAST(anlval AS DOUBLE) < -2 OR TRY_CAST(anlval AS DOUBLE) > 2)
"""

DROUGHT_INDEX_EXTREMES_SQL = "WITH " + _xml_items_sql("spi", "item", SPI_FIELDS) + """
SELECT DISTINCT TRY_STRPTIME(anldt, '%Y%m%d') AS anldt, anlrst, TRY_CAST(anlval AS DOUBLE) AS anlval, hjdcd,
       TIMESTAMP '2024-08-08 00:00:00' AS data_key, TIMESTAMP '2024-08-08 00:00:00' AS created_at,
       TIMESTAMP '2024-08-08 00:00:00' AS updated_at
FROM x
WHERE dv = 'SPI3' AND CAST(TRY_STRPTIME(anldt, '%Y%m%d') AS DATE) BETWEEN DATE '2024-07-29' AND DATE '2024-08-04'
  AND NOT isnan(TRY_CAST(anlval AS DOUBLE)) AND (TRY_CAST(anlval AS DOUBLE) < -2 OR TRY_CAST(anlval AS DOUBLE) > 2)
"""

EARTHQUAKE_MART_SQL = "WITH " + _xml_items_sql("eqk", "info", QUAKE_FIELDS) + """
SELECT DISTINCT eqPt, TRY_CAST(eqLt AS DOUBLE) AS eqLt, TRY_CAST(eqLn AS DOUBLE) AS eqLn,
       TRY_CAST(magMl AS DOUBLE) AS magMl, jdLoc, TRY_STRPTIME(eqDate, '%Y%m%d%H%M%S') AS eqDate,
       TIMESTAMP '2024-12-31 00:00:00' AS data_key, TRY_STRPTIME(tmIssue, '%Y%m%d%H%M%S') AS created_at,
       TIMESTAMP '2024-12-31 00:00:00' AS updated_at
FROM x WHERE year(TRY_STRPTIME(eqDate, '%Y%m%d%H%M%S')) = 2024
"""

FIRE_RISK_MART_SQL = "WITH " + _xml_items_sql("sanbul", "item", FIRE_FIELDS) + """,
codes AS (SELECT region_name, max(iso_3166_code) AS iso FROM region_codes WHERE region_name IS NOT NULL GROUP BY 1),
r AS (SELECT sigucode, TRY_STRPTIME(analdate, '%Y%m%d%H') AS analdate,
             CASE WHEN doname = '전북특별자치도' THEN '전라북도' ELSE doname END AS doname,
             upplocalcd, sigun, TRY_CAST(maxi AS DOUBLE) AS maxi, TRY_CAST(meanavg AS DOUBLE) AS meanavg,
             TRY_CAST(mini AS DOUBLE) AS mini, fetched_at FROM x)
SELECT sigucode, analdate, doname, upplocalcd, sigun, maxi, meanavg, mini, codes.iso AS iso_3166_code,
       fetched_at AS data_key, fetched_at AS created_at, fetched_at AS updated_at
FROM r LEFT JOIN codes ON r.doname = codes.region_name
"""


UNSEEN_BULLETINS_SQL = """
WITH b AS (
  SELECT payload_id, fetched_at, from_json(body, '{"content":[{"no":"VARCHAR","sttnm":"VARCHAR","ancdt":"VARCHAR",
           "kind":"VARCHAR","rvrnm":"VARCHAR"}]}').content AS items
  FROM feed_payloads WHERE source = 'flood' AND json_valid(body)),
polls AS (SELECT payload_id, fetched_at FROM b WHERE items IS NOT NULL),
newest AS (SELECT payload_id FROM polls ORDER BY fetched_at DESC, payload_id DESC LIMIT 1),
i AS (SELECT payload_id, unnest(items) AS x FROM b WHERE items IS NOT NULL),
cur AS (SELECT x.no AS no, x.sttnm AS sttnm, x.ancdt AS ancdt, x.kind AS kind, x.rvrnm AS rvrnm FROM i
        WHERE payload_id IN (SELECT payload_id FROM newest) AND x.ancdt IS NOT NULL),
prev AS (SELECT x.no AS no, x.sttnm AS sttnm, x.ancdt AS ancdt FROM i
         WHERE payload_id NOT IN (SELECT payload_id FROM newest))
SELECT DISTINCT c.* FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM prev p WHERE p.no IS NOT DISTINCT FROM c.no AND p.sttnm IS NOT DISTINCT FROM c.sttnm
                                         AND p.ancdt IS NOT DISTINCT FROM c.ancdt)
"""


ANNUAL_DISASTER_COUNTS_SQL = rf"""
WITH newest AS (
  SELECT source, arg_max(body, (fetched_at, payload_id)) AS body
  FROM feed_payloads WHERE source IN ('dust', 'frfire', 'typhoon') AND year(fetched_at) = 2024 GROUP BY source),
dust AS (
  SELECT list_sum(list_transform(
           list_transform(regexp_extract_all(
             regexp_extract_all(regexp_extract(regexp_extract(body,
               '(?s)<table[^>]*\bid\s*=\s*["'']pm10-stat["''][^>]*>(.*?)</table>', 1),
               '(?s)<tbody(?:\s[^>]*)?>(.*?)</tbody>', 1), '(?s)<tr(?:\s[^>]*)?>(.*?)</tr>', 1)[1],
             '(?s)<t[dh](?:\s[^>]*)?>(.*?)</t[dh]>', 1), lambda c: regexp_replace(c, '^\s+|\s+$', '', 'g'))[2:12],
           lambda c: coalesce(TRY_CAST(c AS INTEGER), 0))) AS n
  FROM newest WHERE source = 'dust'),
fire AS (
  SELECT TRY_CAST(regexp_replace(regexp_extract_all(
           regexp_extract_all(regexp_extract(regexp_extract(body,
             '(?s)<table[^>]*\bid\s*=\s*["'']Tab02["''][^>]*>(.*?)</table>', 1),
             '(?s)<tfoot(?:\s[^>]*)?>(.*?)</tfoot>', 1), '(?s)<tr(?:\s[^>]*)?>(.*?)</tr>', 1)[1],
           '(?s)<t[dh](?:\s[^>]*)?>(.*?)</t[dh]>', 1)[2], '^\s+|\s+$', '', 'g') AS BIGINT) AS n
  FROM newest WHERE source = 'frfire'),
typhoon AS (
  SELECT len(list_filter(string_split_regex(body, '\r?\n'), lambda l: string_split(l, ',')[4] IN ('1', '2'))) AS n
  FROM newest WHERE source = 'typhoon'),
quakes AS (SELECT count(*) AS n FROM ({EARTHQUAKE_MART_SQL})),
spi AS (
  SELECT count(*) FILTER (WHERE v > 2 AND NOT isnan(v)) AS flood, count(*) FILTER (WHERE v < -2) AS drought FROM (
    SELECT DISTINCT anldt, anlrst, anlval, hjdcd, TRY_CAST(anlval AS DOUBLE) AS v
    FROM ({"WITH " + _xml_items_sql("spi", "item", SPI_FIELDS) + " SELECT * FROM x"})
    WHERE dv = 'SPI3' AND year(TRY_STRPTIME(anldt, '%Y%m%d')) = 2024))
SELECT 2024 AS year,
       CAST(coalesce((SELECT n FROM dust), 0) AS BIGINT) AS dust,
       CAST(coalesce((SELECT n FROM fire), 0) AS BIGINT) AS frfire,
       CAST(coalesce((SELECT n FROM typhoon), 0) AS BIGINT) AS typhoon,
       CAST((SELECT n FROM quakes) AS BIGINT) AS equake,
       CAST((SELECT flood FROM spi) AS BIGINT) AS flood,
       CAST((SELECT drought FROM spi) AS BIGINT) AS drought,
       TIMESTAMP '2024-12-31 00:00:00' AS updated_at
"""
