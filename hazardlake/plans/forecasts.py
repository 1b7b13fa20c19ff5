"""Forecast feeds and marts: region lists, short-term forecasts with names,
provinces and ISO codes, and mid-term temperature forecasts paired with the
area's sky, precipitation and rain probability.

Region and code lookups are small dimensions; forecasts, which grow with
issues and regions, are only ever scanned and shuffled by their own keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.codes import NO_INFO, PRECIP_LABELS, SKY_LABELS, decode, province_of_region
from hazardlake.functions.text import field, join_rest, split_fields, split_words
from hazardlake.functions.times import issue_slot, is_short_term_slot, parse_time, truncate_hour
from hazardlake.operators.aggregates import latest_per_key, pick_first, rows_at_min
from hazardlake.operators.filters import current_rows, delete_where, select_issue, stamp_audit
from hazardlake.operators.tables import require_rows, update_where
from hazardlake.sources.framed import LINES, explode_lines, framed_rejects, is_framed, with_data_lines, with_lines
from hazardlake.sources.headed import bind, header_names, header_reason, refused_lines
from hazardlake.sources.tables import read_payloads, read_table

REGION_COLUMNS = ["reg_id", "tm_st", "tm_ed", "reg_sp", "reg_name"]
# A city whose name is shared with another city; its name-based matches are unreliable.
DUPLICATE_NAME_CITY = "11B20702"
FEED_TIME = "yyyyMMddHHmm"
HEADER = "# REG_ID"


# ------------------------------------------------------------ regions

def current_region_rows(regions: DataFrame) -> DataFrame:
    """Open-ended region rows under both validity rules, tagged by rule."""
    r = regions.select(*REGION_COLUMNS)
    year = current_rows(r, rule="year").select(F.lit("year").alias("rule"), *REGION_COLUMNS)
    exact = current_rows(r, rule="exact").select(F.lit("exact").alias("rule"), *REGION_COLUMNS)
    return year.unionByName(exact)


CURRENT_REGION_ROWS_SQL = """
SELECT 'year' AS rule, reg_id, tm_st, tm_ed, reg_sp, reg_name FROM forecast_regions WHERE year(tm_ed) = 2100
UNION ALL
SELECT 'exact', reg_id, tm_st, tm_ed, reg_sp, reg_name FROM forecast_regions WHERE tm_ed = TIMESTAMP '2100-12-31 00:00:00'
"""


def current_region_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_region_rows(read_table(spark, tables_dir, "forecast_regions"))


def province_of_region_rows(regions: DataFrame) -> DataFrame:
    """Province label of every distinct forecast region id."""
    return regions.select("reg_id").distinct().select("reg_id", province_of_region("reg_id").alias("doname"))


PROVINCE_CASE_SQL = """CASE
  WHEN reg_id = '11B10101' THEN '서울특별시'
  WHEN reg_id = '11C20404' THEN '세종특별자치시'
  WHEN reg_id = '11C20401' THEN '대전광역시'
  WHEN reg_id = '11H10701' THEN '대구광역시'
  WHEN reg_id = '11H20101' THEN '울산광역시'
  WHEN reg_id = '11H20201' THEN '부산광역시'
  WHEN reg_id = '11F20501' THEN '광주광역시'
  WHEN starts_with(reg_id, '11B20201') OR starts_with(reg_id, '11A00101') THEN '인천광역시'
  WHEN reg_id IN ('11E00101', '11E00102') THEN '경상북도'
  WHEN starts_with(reg_id, '11B') THEN '경기도'
  WHEN starts_with(reg_id, '11C10') THEN '충청북도'
  WHEN starts_with(reg_id, '11C20') THEN '충청남도'
  WHEN starts_with(reg_id, '11D') THEN '강원도'
  WHEN starts_with(reg_id, '11F10') OR starts_with(reg_id, '21F1') THEN '전라북도'
  WHEN starts_with(reg_id, '11F20') OR starts_with(reg_id, '21F2') THEN '전라남도'
  WHEN starts_with(reg_id, '11G0') THEN '제주특별자치도'
  WHEN starts_with(reg_id, '11H10') THEN '경상북도'
  WHEN starts_with(reg_id, '11H20') THEN '경상남도'
  ELSE '북한' END"""

PROVINCE_OF_REGION_SQL = f"SELECT reg_id, {PROVINCE_CASE_SQL} AS doname FROM (SELECT DISTINCT reg_id FROM forecast_regions)"


def province_of_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return province_of_region_rows(read_table(spark, tables_dir, "forecast_regions"))


# ------------------------------------------------------------ short-term marts

SHORT_COLUMNS = ["reg_id", "tm_fc", "tm_ef", "ta", "rn_st", "wf_pre_cd", "wf_info", "data_key",
                 "created_at", "updated_at"]


def _same_run(forecasts: DataFrame, regions: DataFrame) -> DataFrame:
    """Forecasts joined to the region list of the same run (reg_id and data_key)."""
    r = regions.select("reg_id", "data_key", "reg_name")
    return forecasts.select(*SHORT_COLUMNS).join(r, ["reg_id", "data_key"])


def short_forecast_mart(forecasts: DataFrame, regions: DataFrame, codes: DataFrame) -> DataFrame:
    """Same-run forecasts with province name and ISO code; ``ta = -99`` removed,
    NULL ``ta`` kept. A city listed under several provinces yields one row each."""
    c = codes.where(F.col("reg_name").isNotNull()).select("reg_name", "region_name", "iso_3166_code")
    j = _same_run(forecasts, regions).join(c, "reg_name")
    j = delete_where(j, F.col("ta") == -99)
    return j.select("reg_id", "region_name", "reg_name", "iso_3166_code", "tm_fc", "tm_ef", "ta", "rn_st",
                    "wf_pre_cd", "wf_info", "data_key")


SHORT_FORECAST_MART_SQL = """
SELECT f.reg_id, c.region_name, r.reg_name, c.iso_3166_code, f.tm_fc, f.tm_ef, f.ta, f.rn_st,
       f.wf_pre_cd, f.wf_info, f.data_key
FROM short_forecasts f
JOIN forecast_regions r ON f.reg_id = r.reg_id AND f.data_key = r.data_key
JOIN region_codes c ON r.reg_name = c.reg_name
WHERE f.ta IS NULL OR f.ta <> -99
"""


def short_forecast_mart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return short_forecast_mart(*_short_inputs(spark, tables_dir))


def _short_inputs(spark, tables_dir):
    return (read_table(spark, tables_dir, "short_forecasts"),
            read_table(spark, tables_dir, "forecast_regions"),
            read_table(spark, tables_dir, "region_codes"))


def nearest_forecast(mart: DataFrame) -> DataFrame:
    """Mart rows at the earliest effective time, then without the city whose
    name is shared (the minimum is taken before that removal)."""
    return rows_at_min(mart, "tm_ef").where(F.col("reg_id") != DUPLICATE_NAME_CITY)


NEAREST_FORECAST_SQL = f"""
WITH m AS ({SHORT_FORECAST_MART_SQL})
SELECT * FROM m WHERE tm_ef = (SELECT min(tm_ef) FROM m) AND reg_id <> '11B20702'
"""


def nearest_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearest_forecast(short_forecast_mart_job(spark, tables_dir))


HISTORY_KEYS = ["reg_id", "tm_fc", "tm_ef", "data_key"]
HISTORY_COLUMNS = ["reg_id", "doname", "reg_name", "tm_fc", "tm_ef", "ta", "rn_st", "wf_pre_cd", "wf_info",
                   "iso_3166_code", "data_key", "created_at", "updated_at"]


def short_forecast_history_rows(forecasts: DataFrame, regions: DataFrame, codes: DataFrame) -> DataFrame:
    """Source rows of the history merge: same run, province, ISO code."""
    c = codes.where(F.col("reg_name").isNotNull()).select("reg_name", "iso_3166_code")
    j = _same_run(forecasts, regions).join(c, "reg_name", "left")
    j = j.where(F.col("ta") != -99)
    j = update_where(j, F.col("reg_id") == DUPLICATE_NAME_CITY, {"iso_3166_code": F.lit(None).cast("string")})
    return j.withColumn("doname", province_of_region("reg_id")).select(*HISTORY_COLUMNS)


def short_forecast_history(forecasts: DataFrame, regions: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per (reg_id, tm_fc, tm_ef, data_key): the newest created_at,
    then the smallest ISO code, wins."""
    rows = short_forecast_history_rows(forecasts, regions, codes)
    return pick_first(rows, HISTORY_KEYS, [("created_at", "desc"), ("iso_3166_code", "asc")])


SHORT_FORECAST_HISTORY_SQL = f"""
WITH s AS (
  SELECT f.reg_id, {PROVINCE_CASE_SQL.replace('reg_id', 'f.reg_id')} AS doname, r.reg_name, f.tm_fc, f.tm_ef,
         f.ta, f.rn_st, f.wf_pre_cd, f.wf_info,
         CASE WHEN f.reg_id = '11B20702' THEN NULL ELSE c.iso_3166_code END AS iso_3166_code,
         f.data_key, f.created_at, f.updated_at
  FROM short_forecasts f
  JOIN forecast_regions r ON f.reg_id = r.reg_id AND f.data_key = r.data_key
  LEFT JOIN (SELECT * FROM region_codes WHERE reg_name IS NOT NULL) c ON r.reg_name = c.reg_name
  WHERE f.ta <> -99)
SELECT reg_id, doname, reg_name, tm_fc, tm_ef, ta, rn_st, wf_pre_cd, wf_info, iso_3166_code, data_key,
       created_at, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY reg_id, tm_fc, tm_ef, data_key
    ORDER BY created_at DESC NULLS LAST, iso_3166_code ASC NULLS LAST, doname NULLS FIRST,
             reg_name NULLS FIRST, ta NULLS FIRST, rn_st NULLS FIRST, wf_pre_cd NULLS FIRST,
             wf_info NULLS FIRST, iso_3166_code NULLS FIRST, created_at NULLS FIRST,
             updated_at NULLS FIRST) AS rn
  FROM s) WHERE rn = 1
"""


def short_forecast_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return require_rows(short_forecast_history(*_short_inputs(spark, tables_dir)), "short_forecast_history")


# ------------------------------------------------------------ mid-term marts

def decode_forecast_codes(land: DataFrame) -> DataFrame:
    """Sky and precipitation labels of mid-term land rows, with a fallback label."""
    return land.select(
        "reg_id", "tm_st", "tm_ed",
        "wf_sky_cd", decode("wf_sky_cd", SKY_LABELS, NO_INFO).alias("sky_label"),
        "wf_pre_cd", decode("wf_pre_cd", PRECIP_LABELS, NO_INFO).alias("pre_label"),
    )


SKY_CASE_SQL = """CASE {c} WHEN 'WB01' THEN '맑음' WHEN 'WB02' THEN '구름조금' WHEN 'WB03' THEN '구름많음'
  WHEN 'WB04' THEN '흐림' ELSE '정보없음' END"""
PRE_CASE_SQL = """CASE {c} WHEN 'WB00' THEN '강수없음' WHEN 'WB09' THEN '비' WHEN 'WB10' THEN '소나기'
  WHEN 'WB11' THEN '비/눈' WHEN 'WB12' THEN '눈' WHEN 'WB13' THEN '눈/비' ELSE '정보없음' END"""

DECODE_FORECAST_CODES_SQL = f"""
SELECT reg_id, tm_st, tm_ed, wf_sky_cd, {SKY_CASE_SQL.format(c='wf_sky_cd')} AS sky_label,
       wf_pre_cd, {PRE_CASE_SQL.format(c='wf_pre_cd')} AS pre_label
FROM mid_land
"""


def decode_forecast_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_forecast_codes(read_table(spark, tables_dir, "mid_land"))


def _prefix(c: str):
    return F.substring(c, 1, 3)


def mid_temp_land_pairs(temps: DataFrame, land: DataFrame) -> DataFrame:
    """Temperature rows left-joined to land rows of the same 3-character id
    prefix, issue and effective time; the fan-out is kept."""
    t = temps.select(F.col("reg_id").alias("wc_reg_id"), "tm_fc", "tm_ef", "min_ta", "max_ta",
                     _prefix("reg_id").alias("__p"))
    l = land.select(F.col("reg_id").alias("wl_reg_id"), "tm_st", "tm_ed", "wf_sky_cd", "wf_pre_cd", "rn_st",
                    _prefix("reg_id").alias("__q"))
    cond = (t["__p"] == l["__q"]) & (t["tm_fc"] == l["tm_st"]) & (t["tm_ef"] == l["tm_ed"])
    return t.join(l, cond, "left").select("wc_reg_id", "tm_fc", "tm_ef", "min_ta", "max_ta", "wl_reg_id",
                                          "wf_sky_cd", "wf_pre_cd", "rn_st")


MID_TEMP_LAND_PAIRS_SQL = """
SELECT t.reg_id AS wc_reg_id, t.tm_fc, t.tm_ef, t.min_ta, t.max_ta, l.reg_id AS wl_reg_id,
       l.wf_sky_cd, l.wf_pre_cd, l.rn_st
FROM mid_temps t LEFT JOIN mid_land l
  ON substring(t.reg_id, 1, 3) = substring(l.reg_id, 1, 3) AND l.tm_st = t.tm_fc AND l.tm_ed = t.tm_ef
"""


def mid_temp_land_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mid_temp_land_pairs(read_table(spark, tables_dir, "mid_temps"), read_table(spark, tables_dir, "mid_land"))


MID_ISSUE_HOURS = (6, 18)
MID_MART_KEYS = ["wc_reg_id", "tm_fc", "tm_ef", "data_key"]
MID_MERGE_KEYS = ["reg_name", *MID_MART_KEYS]


def latest_mid_issue(temps: DataFrame) -> DataFrame:
    """One-row frame holding the newest 06:00 or 18:00 issue time."""
    t = F.col("tm_fc")
    regular = F.hour(t).isin(list(MID_ISSUE_HOURS)) & (F.minute(t) == 0) & (F.second(t) == 0)
    return temps.where(regular).agg(F.max("tm_fc").alias("__issue"))


def best_land_match(land: DataFrame) -> DataFrame:
    """Per (3-character id prefix, issue, effective time), the land row with
    the lowest region id, packed as struct ``v``; a grouped ``min``, so each
    temperature row later meets at most one land row."""
    l = land.select(
        _prefix("reg_id").alias("__q"), "tm_st", "tm_ed",
        F.struct(F.col("reg_id").alias("wl_reg_id"), "wf_sky_cd", "wf_pre_cd", "wf_info", "rn_st").alias("v"))
    return l.groupBy("__q", "tm_st", "tm_ed").agg(F.min("v").alias("v"))


def join_land(temps: DataFrame, best: DataFrame) -> DataFrame:
    cond = (_prefix("reg_id") == best["__q"]) & (temps["tm_fc"] == best["tm_st"]) & (temps["tm_ef"] == best["tm_ed"])
    return temps.join(best, cond, "left")


def region_names(regions: DataFrame) -> DataFrame:
    """One current name per region id (the lowest when several are open)."""
    return current_rows(regions, rule="year").groupBy("reg_id").agg(F.min("reg_name").alias("reg_name"))


def mid_forecast_mart(temps: DataFrame, land: DataFrame, regions: DataFrame,
                      issue: dt.datetime | None = None) -> DataFrame:
    """One issue's temperatures with region name and the area's decoded sky,
    precipitation, text and rain probability.

    The land match is the lowest land region id sharing the 3-character
    prefix, issue and effective time, chosen by a grouped ``min`` so each
    temperature row meets at most one land row. One row per
    (wc_reg_id, tm_fc, tm_ef, data_key), the newest created_at winning.
    """
    if issue is None:
        which = F.broadcast(latest_mid_issue(temps))
        temps = temps.join(which, F.col("tm_fc") == F.col("__issue")).drop("__issue")
        land = land.join(which, F.col("tm_st") == F.col("__issue")).drop("__issue")
    else:
        temps, land = select_issue(temps, "tm_fc", issue), select_issue(land, "tm_st", issue)
    j = join_land(temps.join(region_names(regions), "reg_id", "left"), best_land_match(land))
    out = j.select(
        "reg_name", "tm_fc", "tm_ef", "min_ta", "max_ta",
        decode(F.col("v.wf_sky_cd"), SKY_LABELS, NO_INFO).alias("wf_sky_cd"),
        decode(F.col("v.wf_pre_cd"), PRECIP_LABELS, NO_INFO).alias("wf_pre_cd"),
        F.col("v.wf_info").alias("wf_info"), F.col("v.rn_st").alias("rn_st"),
        F.col("reg_id").alias("wc_reg_id"), F.col("v.wl_reg_id").alias("wl_reg_id"),
        "data_key", "created_at", "updated_at",
    )
    return latest_per_key(out, MID_MART_KEYS, ["created_at"])


MID_FORECAST_MART_SQL = f"""
WITH issue AS (
  SELECT max(tm_fc) AS i FROM mid_temps
  WHERE hour(tm_fc) IN (6, 18) AND minute(tm_fc) = 0 AND second(tm_fc) = 0),
t AS (SELECT * FROM mid_temps WHERE tm_fc = (SELECT i FROM issue)),
names AS (SELECT reg_id, min(reg_name) AS reg_name FROM forecast_regions WHERE year(tm_ed) = 2100 GROUP BY reg_id),
l AS (SELECT substring(reg_id, 1, 3) AS p, tm_st, tm_ed, reg_id, wf_sky_cd, wf_pre_cd, wf_info, rn_st,
             row_number() OVER (PARTITION BY substring(reg_id, 1, 3), tm_st, tm_ed
                                ORDER BY reg_id, wf_sky_cd, wf_pre_cd, wf_info, rn_st) AS rn
      FROM mid_land WHERE tm_st = (SELECT i FROM issue)),
j AS (
  SELECT n.reg_name, t.tm_fc, t.tm_ef, t.min_ta, t.max_ta,
         {SKY_CASE_SQL.format(c='l.wf_sky_cd')} AS wf_sky_cd, {PRE_CASE_SQL.format(c='l.wf_pre_cd')} AS wf_pre_cd,
         l.wf_info, l.rn_st, t.reg_id AS wc_reg_id, l.reg_id AS wl_reg_id, t.data_key, t.created_at, t.updated_at
  FROM t LEFT JOIN names n ON t.reg_id = n.reg_id
  LEFT JOIN (SELECT * FROM l WHERE rn = 1) l
    ON substring(t.reg_id, 1, 3) = l.p AND l.tm_st = t.tm_fc AND l.tm_ed = t.tm_ef)
SELECT DISTINCT * FROM j
"""


def mid_forecast_mart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mid_forecast_mart(
        read_table(spark, tables_dir, "mid_temps"),
        read_table(spark, tables_dir, "mid_land"),
        read_table(spark, tables_dir, "forecast_regions"),
    )


# ------------------------------------------------------------ framed ingest

def _comma_fields(line):
    return split_fields(line, ",", drop_empty=True, trim=True)


def _mid_lines(payloads: DataFrame, source: str) -> DataFrame:
    p = payloads.where((F.col("source") == source) & is_framed(F.col("body"))).select(
        "payload_id", "fetched_at", "body")
    return explode_lines(with_data_lines(with_lines(p), anchor=HEADER), ["payload_id", "fetched_at"])


MID_TEMP_FIELDS = ["reg_id", "tm_fc", "tm_ef", "mode_key", "stn_id", "cnt_cd",
                   "min_ta", "max_ta", "min_l_ta", "min_h_ta", "max_l_ta", "max_h_ta"]


def mid_region_lines(payloads: DataFrame) -> DataFrame:
    return _mid_lines(payloads, "fct_medm_reg")


def mid_temperature_lines(payloads: DataFrame) -> DataFrame:
    return _mid_lines(payloads, "fct_afs_wc")


def ingest_mid_temperature(payloads: DataFrame) -> DataFrame:
    """Mid-term temperature rows of framed payloads.

    Empty comma fields are removed (later fields shift left) and a trailing
    ``=`` dropped; lines with fewer than 12 fields are refused.
    """
    return mid_temperature_rows(mid_temperature_lines(payloads))


def mid_temperature_rows(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of mid-term temperature lines, with the lines' columns ``keep``."""
    f = lines.withColumn("f", _comma_fields(F.col("line")))
    f = f.where(F.size("f") >= len(MID_TEMP_FIELDS))
    cols = []
    for i, name in enumerate(MID_TEMP_FIELDS, start=1):
        v = field(F.col("f"), i)
        if name in ("tm_fc", "tm_ef"):
            v = parse_time(v, FEED_TIME)
        elif i > 6:
            v = v.try_cast("decimal(9,4)")
        cols.append(v.alias(name))
    return stamp_audit(f.select(*cols, *keep, F.col("fetched_at").alias("run")), "run").drop("run")


def ingest_mid_temperature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_mid_temperature(read_payloads(spark, tables_dir, "fct_afs_wc"))


NONE_WORD = "없음"


def mid_land_lines(payloads: DataFrame) -> DataFrame:
    return _mid_lines(payloads, "fct_afs_wl")


def ingest_mid_land(payloads: DataFrame) -> DataFrame:
    """Mid-term sky and rain rows of framed payloads.

    When the ninth field holds the word for "none", that field carries both
    confidence and forecast text and the rain probability moves up one.
    """
    return mid_land_rows(mid_land_lines(payloads))


def mid_land_rows(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of mid-term sky and rain lines, with the lines' columns ``keep``."""
    f = lines.withColumn("f", _comma_fields(F.col("line")))
    f = f.where(F.size("f") >= 10)
    f9 = field(F.col("f"), 9)
    merged = F.coalesce(F.instr(f9, NONE_WORD) > 0, F.lit(False))
    words = F.split(f9, " ")
    rows = f.select(
        field(F.col("f"), 1).alias("reg_id"),
        parse_time(field(F.col("f"), 2), FEED_TIME).alias("tm_st"),
        parse_time(field(F.col("f"), 3), FEED_TIME).alias("tm_ed"),
        field(F.col("f"), 4).alias("mode_key"),
        field(F.col("f"), 5).alias("stn_id"),
        field(F.col("f"), 6).alias("cnt_cd"),
        field(F.col("f"), 7).alias("wf_sky_cd"),
        field(F.col("f"), 8).alias("wf_pre_cd"),
        F.when(merged, field(words, 1)).otherwise(f9).alias("conf_lv"),
        F.when(merged, field(words, 2)).otherwise(field(F.col("f"), 10)).alias("wf_info"),
        F.when(merged, field(F.col("f"), 10)).otherwise(field(F.col("f"), 11)).try_cast("int").alias("rn_st"),
        *keep, F.col("fetched_at").alias("run"),
    )
    return stamp_audit(rows, "run").drop("run")


def ingest_mid_land_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_mid_land(read_payloads(spark, tables_dir, "fct_afs_wl"))


OPEN_END = dt.datetime(2100, 12, 31, 0, 0)
REGION_KEYS = ["reg_id", "tm_st", "tm_ed"]


def parse_mid_regions(payloads: DataFrame) -> DataFrame:
    t = mid_region_lines(payloads).withColumn("t", split_words(F.col("line")))
    t = t.where(F.size("t") >= 5)
    return t.select(
        "payload_id", "fetched_at", "line_no",
        field(F.col("t"), 1).alias("reg_id"),
        parse_time(field(F.col("t"), 2), FEED_TIME).alias("tm_st"),
        parse_time(field(F.col("t"), 3), FEED_TIME).alias("tm_ed"),
        field(F.col("t"), 4).alias("reg_sp"),
        join_rest(F.col("t"), 5).alias("reg_name"),
    )


def ingest_mid_regions(payloads: DataFrame) -> DataFrame:
    """Current mid-term regions merged over payloads in fetch order: per
    (reg_id, tm_st, tm_ed) the latest payload's row wins."""
    rows = parse_mid_regions(payloads).where(F.col("tm_ed") == F.lit(OPEN_END).cast("timestamp_ntz"))
    best = latest_per_key(rows, REGION_KEYS, ["fetched_at", "payload_id", "line_no"])
    return stamp_audit(best.select(*REGION_COLUMNS, "fetched_at"), "fetched_at").drop("fetched_at")


def ingest_mid_regions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return require_rows(ingest_mid_regions(read_payloads(spark, tables_dir, "fct_medm_reg")), "ingest_mid_regions")


def mid_rejects(payloads: DataFrame) -> DataFrame:
    """Refused payloads and lines of the three framed mid-term feeds."""
    p = payloads.where(F.col("source").isin("fct_afs_wc", "fct_afs_wl", "fct_medm_reg"))
    bad_payloads = framed_rejects(p).withColumn("line_no", F.lit(None).cast("int"))
    for source in MID_FIELDS:
        bad_payloads = bad_payloads.unionByName(refused_lines(_mid_lines(p, source), source, mid_reason(source)))
    return bad_payloads


# How many fields a line of each framed mid-term feed has at least, and how it is split.
MID_FIELDS = {"fct_afs_wc": (12, _comma_fields), "fct_afs_wl": (10, _comma_fields), "fct_medm_reg": (5, split_words)}


def mid_reason(source: str) -> Column:
    """Why a line of a framed mid-term feed is refused, NULL if it isn't."""
    least, split = MID_FIELDS[source]
    return F.when(F.size(split(F.col("line"))) < least, "short line")


# ------------------------------------------------------------ short-term ingest

SHORT_DROPPED = ["STN", "C", "MAN_ID", "MAN_FC"]


def _short_lines(payloads: DataFrame, source: str, require_frame: bool) -> DataFrame:
    p = payloads.where(F.col("source") == source)
    if require_frame:
        p = p.where(is_framed(F.col("body")))
    p = with_lines(p.select("payload_id", "fetched_at", "body"))
    p = p.withColumn("names", header_names(F.col(LINES), HEADER))
    return explode_lines(with_data_lines(p, anchor=HEADER), ["payload_id", "fetched_at", "names"])


def short_forecast_lines(payloads: DataFrame) -> DataFrame:
    """Lines of framed short-term forecast payloads with their fields ``f``, the end-of-row mark dropped."""
    fields = F.split(F.col("line"), ",")
    return _short_lines(payloads, "fct_afs_dl", True).withColumn(
        "f", F.slice(fields, 1, F.greatest(F.size(fields) - 1, F.lit(0))))


def short_region_lines(payloads: DataFrame) -> DataFrame:
    """Lines of short-term region lists with their words ``f``."""
    return _short_lines(payloads, "fct_shrt_reg", False).withColumn("f", split_words(F.col("line")))


def short_rejects(payloads: DataFrame) -> DataFrame:
    """Refused payloads and lines of the two short-term feeds."""
    unframed = framed_rejects(payloads.where(F.col("source") == "fct_afs_dl"))
    empty = payloads.where((F.col("source") == "fct_shrt_reg") & F.col("body").isNull()).select(
        "payload_id", "source", F.lit("empty body").alias("reason"))
    return (unframed.unionByName(empty).withColumn("line_no", F.lit(None).cast("int"))
            .unionByName(refused_lines(short_forecast_lines(payloads), "fct_afs_dl", header_reason()))
            .unionByName(refused_lines(short_region_lines(payloads), "fct_shrt_reg", header_reason())))


def ingest_short_forecast(payloads: DataFrame) -> DataFrame:
    """Short-term forecast rows, fields bound to the payload's header names.

    Lines with fewer fields than names are refused. ``data_key`` is the issue slot.
    """
    return short_forecast_rows(short_forecast_lines(payloads))


def short_forecast_rows(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of short-term forecast lines, with the lines' columns ``keep``."""
    f = lines.where(F.size("f") >= F.size("names"))

    def b(name):
        return bind(F.col("f"), F.col("names"), name)

    rows = f.select(
        b("REG_ID").alias("reg_id"),
        parse_time(F.trim(b("TM_FC")), FEED_TIME).alias("tm_fc"),
        parse_time(F.trim(b("TM_EF")), FEED_TIME).alias("tm_ef"),
        F.trim(b("TA")).try_cast("int").alias("ta"),
        F.trim(b("ST")).try_cast("int").alias("rn_st"),
        b("PREP").alias("wf_pre_cd"),
        b("WF").alias("wf_info"),
        *keep,
    )
    return stamp_audit(rows, truncate_hour(F.col("tm_fc")), created="tm_fc", updated="tm_fc")


def ingest_short_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_short_forecast(read_payloads(spark, tables_dir, "fct_afs_dl"))


def ingest_short_regions(payloads: DataFrame) -> DataFrame:
    """Current short-term region rows: white-space fields bound by header
    position, the last name taking the remaining words."""
    f = short_region_lines(payloads).withColumnRenamed("f", "t").where(F.size("t") >= F.size("names"))
    last = F.element_at(F.col("names"), -1)

    def b(name):
        pos = F.array_position(F.col("names"), name).cast("int")
        rest = F.array_join(F.slice(F.col("t"), F.greatest(pos, F.lit(1)), F.size("t") - pos + 1), " ")
        return F.when(last == name, rest).otherwise(bind(F.col("t"), F.col("names"), name))
    rows = f.select(
        b("REG_ID").alias("reg_id"),
        parse_time(b("TM_ST"), FEED_TIME).alias("tm_st"),
        parse_time(b("TM_ED"), FEED_TIME).alias("tm_ed"),
        b("REG_SP").alias("reg_sp"),
        b("REG_NAME").alias("reg_name"),
        issue_slot("fetched_at").alias("data_key"),
        F.col("line_no"),
    )
    rows = current_rows(rows, rule="year")
    return rows.select(*REGION_COLUMNS, "data_key", F.col("tm_st").alias("created_at"),
                       F.col("tm_st").alias("updated_at"))


def ingest_short_regions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_short_regions(read_payloads(spark, tables_dir, "fct_shrt_reg"))


def forecast_issue_slots(payloads: DataFrame) -> DataFrame:
    """Issue slot of each short-term payload and whether it is a valid one."""
    p = payloads.where(F.col("source").isin("fct_afs_dl", "fct_shrt_reg"))
    issue = issue_slot("fetched_at")
    return p.select("payload_id", "fetched_at", issue.alias("issue"), is_short_term_slot(issue).alias("valid"))


FORECAST_ISSUE_SLOTS_SQL = """
SELECT payload_id, fetched_at, date_trunc('hour', fetched_at) - INTERVAL 1 HOUR AS issue,
       hour(date_trunc('hour', fetched_at) - INTERVAL 1 HOUR) IN (5, 11, 17) AS valid
FROM feed_payloads WHERE source IN ('fct_afs_dl', 'fct_shrt_reg')
"""


def forecast_issue_slots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_issue_slots(read_payloads(spark, tables_dir, ["fct_afs_dl", "fct_shrt_reg"],
                                              columns=["payload_id", "source", "fetched_at"]))


def _framed_lines_sql(source: str) -> str:
    """SQL of the data lines of framed mid-term payloads, anchored on the
    header line; a test oracle."""
    return rf"""
WITH acc AS (
  SELECT payload_id, fetched_at,
         list_transform(string_split(body, chr(10)), lambda x: regexp_replace(x, '\r$', '')) AS lines
  FROM feed_payloads
  WHERE source = '{source}' AND contains(body, '#START7777') AND contains(body, '#7777END')),
s0 AS (SELECT *, list_position(list_transform(lines, lambda x: starts_with(x, '#START7777')), true) AS s FROM acc),
s1 AS (SELECT *, coalesce(list_position(list_transform(lines[s + 1:], lambda x: starts_with(x, '# REG_ID')), true), 0)
              AS a FROM s0),
s2 AS (SELECT payload_id, fetched_at, lines, CASE WHEN a > 0 THEN s + a ELSE s END AS st FROM s1),
s3 AS (SELECT *, coalesce(list_position(list_transform(lines[st + 1:], lambda x: starts_with(x, '#7777END')), true), 0)
              AS e FROM s2),
win AS (SELECT payload_id, fetched_at, CASE WHEN e > 0 THEN lines[st + 1:st + e - 1] ELSE lines[st + 1:] END AS w
        FROM s3),
l AS (SELECT payload_id, fetched_at,
             unnest(list_filter(w, lambda x: regexp_matches(x, '\S') AND NOT starts_with(x, '#'))) AS line FROM win)"""


def _framed_fields_sql(source: str) -> str:
    """SQL of the comma fields of framed mid-term lines (empty fields removed,
    a trailing '=' dropped); a test oracle."""
    return _framed_lines_sql(source) + r""",
f0 AS (SELECT payload_id, fetched_at,
              list_filter(list_transform(string_split(line, ','), lambda x: trim(x)), lambda x: x <> '') AS f FROM l),
f AS (SELECT payload_id, fetched_at,
             CASE WHEN len(f) > 0 AND f[len(f)] = '=' THEN f[1:len(f) - 1] ELSE f END AS f FROM f0)"""


INGEST_MID_TEMPERATURE_SQL = _framed_fields_sql("fct_afs_wc") + """
SELECT f[1] AS reg_id, TRY_STRPTIME(f[2], '%Y%m%d%H%M') AS tm_fc, TRY_STRPTIME(f[3], '%Y%m%d%H%M') AS tm_ef,
       f[4] AS mode_key, f[5] AS stn_id, f[6] AS cnt_cd,
       TRY_CAST(f[7] AS DECIMAL(9,4)) AS min_ta, TRY_CAST(f[8] AS DECIMAL(9,4)) AS max_ta,
       TRY_CAST(f[9] AS DECIMAL(9,4)) AS min_l_ta, TRY_CAST(f[10] AS DECIMAL(9,4)) AS min_h_ta,
       TRY_CAST(f[11] AS DECIMAL(9,4)) AS max_l_ta, TRY_CAST(f[12] AS DECIMAL(9,4)) AS max_h_ta,
       fetched_at AS data_key, fetched_at AS created_at, fetched_at AS updated_at
FROM f WHERE len(f) >= 12
"""

INGEST_MID_LAND_SQL = _framed_fields_sql("fct_afs_wl") + """
SELECT f[1] AS reg_id, TRY_STRPTIME(f[2], '%Y%m%d%H%M') AS tm_st, TRY_STRPTIME(f[3], '%Y%m%d%H%M') AS tm_ed,
       f[4] AS mode_key, f[5] AS stn_id, f[6] AS cnt_cd, f[7] AS wf_sky_cd, f[8] AS wf_pre_cd,
       CASE WHEN contains(f[9], '없음') THEN string_split(f[9], ' ')[1] ELSE f[9] END AS conf_lv,
       CASE WHEN contains(f[9], '없음') THEN string_split(f[9], ' ')[2] ELSE f[10] END AS wf_info,
       TRY_CAST(CASE WHEN contains(f[9], '없음') THEN f[10] ELSE f[11] END AS INTEGER) AS rn_st,
       fetched_at AS data_key, fetched_at AS created_at, fetched_at AS updated_at
FROM f WHERE len(f) >= 10
"""


def _headed_lines_sql(source: str, require_frame: bool) -> str:
    """SQL of the data lines after the '# REG_ID' header with the header's
    names, per payload; a test oracle."""
    frame = "AND contains(body, '#START7777') AND contains(body, '#7777END')" if require_frame else ""
    return rf"""
WITH acc AS (
  SELECT payload_id, fetched_at,
         list_transform(string_split(body, chr(10)), lambda x: regexp_replace(x, '\r$', '')) AS lines
  FROM feed_payloads WHERE source = '{source}' AND body IS NOT NULL {frame}),
s0 AS (SELECT *, coalesce(list_position(list_transform(lines, lambda x: starts_with(x, '#START7777')), true), 0)
              AS s FROM acc),
s1 AS (SELECT *, coalesce(list_position(list_transform(lines[s + 1:], lambda x: starts_with(x, '# REG_ID')), true), 0)
              AS a FROM s0),
s2 AS (SELECT payload_id, fetched_at, lines, CASE WHEN a > 0 THEN s + a ELSE s END AS st,
              regexp_split_to_array(regexp_replace(regexp_replace(
                list_filter(lines, lambda x: starts_with(x, '# REG_ID'))[1], '^#\s*', ''), '\s+$', ''), '\s+')
              AS names FROM s1),
s3 AS (SELECT *, coalesce(list_position(list_transform(lines[st + 1:], lambda x: starts_with(x, '#7777END')), true), 0)
              AS e FROM s2),
l AS (SELECT payload_id, fetched_at, names,
             unnest(list_filter(CASE WHEN e > 0 THEN lines[st + 1:st + e - 1] ELSE lines[st + 1:] END,
                                lambda x: regexp_matches(x, '\S') AND NOT starts_with(x, '#'))) AS line FROM s3)"""


INGEST_SHORT_FORECAST_SQL = _headed_lines_sql("fct_afs_dl", True) + """,
f0 AS (SELECT *, string_split(line, ',') AS f0 FROM l),
f AS (SELECT *, f0[1:len(f0) - 1] AS f FROM f0),
b AS (SELECT f[list_position(names, 'REG_ID')] AS reg_id,
             TRY_STRPTIME(trim(f[list_position(names, 'TM_FC')]), '%Y%m%d%H%M') AS tm_fc,
             TRY_STRPTIME(trim(f[list_position(names, 'TM_EF')]), '%Y%m%d%H%M') AS tm_ef,
             TRY_CAST(trim(f[list_position(names, 'TA')]) AS INTEGER) AS ta,
             TRY_CAST(trim(f[list_position(names, 'ST')]) AS INTEGER) AS rn_st,
             f[list_position(names, 'PREP')] AS wf_pre_cd, f[list_position(names, 'WF')] AS wf_info
      FROM f WHERE len(f) >= len(names))
SELECT *, date_trunc('hour', tm_fc) AS data_key, tm_fc AS created_at, tm_fc AS updated_at FROM b
"""

INGEST_SHORT_REGIONS_SQL = _headed_lines_sql("fct_shrt_reg", False) + """,
t AS (SELECT *, regexp_split_to_array(trim(line), '\\s+') AS t FROM l),
b AS (SELECT t[list_position(names, 'REG_ID')] AS reg_id,
             TRY_STRPTIME(t[list_position(names, 'TM_ST')], '%Y%m%d%H%M') AS tm_st,
             TRY_STRPTIME(t[list_position(names, 'TM_ED')], '%Y%m%d%H%M') AS tm_ed,
             t[list_position(names, 'REG_SP')] AS reg_sp,
             array_to_string(t[list_position(names, 'REG_NAME'):], ' ') AS reg_name,
             date_trunc('hour', fetched_at) - INTERVAL 1 HOUR AS data_key
      FROM t WHERE len(t) >= len(names))
SELECT reg_id, tm_st, tm_ed, reg_sp, reg_name, data_key, tm_st AS created_at, tm_st AS updated_at
FROM b WHERE year(tm_ed) = 2100
"""

INGEST_MID_REGIONS_SQL = _framed_lines_sql("fct_medm_reg") + r""",
t AS (SELECT payload_id, fetched_at, regexp_split_to_array(trim(line), '\s+') AS t FROM l),
r AS (SELECT t[1] AS reg_id, TRY_STRPTIME(t[2], '%Y%m%d%H%M') AS tm_st, TRY_STRPTIME(t[3], '%Y%m%d%H%M') AS tm_ed,
             t[4] AS reg_sp, array_to_string(t[5:], ' ') AS reg_name, fetched_at, payload_id
      FROM t WHERE len(t) >= 5)
SELECT reg_id, tm_st, tm_ed, reg_sp, reg_name, fetched_at AS data_key, fetched_at AS created_at, fetched_at AS updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY reg_id, tm_st, tm_ed ORDER BY fetched_at DESC, payload_id DESC,
                                   reg_sp DESC, reg_name DESC) AS rn
      FROM r WHERE tm_ed = TIMESTAMP '2100-12-31 00:00:00') WHERE rn = 1
"""
