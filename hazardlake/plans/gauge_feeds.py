"""Gauge feeds: station catalogues joined to station details, daily reading
payloads, coordinate conversion and compact feed times.

Catalogue and detail payloads are parsed with declared JSON schemas. The
newest catalogue is found with an aggregate over the small
(payload_id, fetched_at) columns before any body is read; details keep the
newest record per station through a grouped ``max``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.gauges import fresh_stamp
from hazardlake.functions.geo import dms_to_degrees
from hazardlake.functions.text import clean_text
from hazardlake.functions.times import parse_compact_time, parse_time
from hazardlake.operators.aggregates import latest_per_key
from hazardlake.operators.joins import restrict_to
from hazardlake.plans.gauges import valid_level_gauges
from hazardlake.sources.records import scan_json_records
from hazardlake.sources.tables import read_payloads

LEVEL_RUN = dt.datetime(2024, 12, 31, 10, 0)
RAIN_RUN = dt.datetime(2024, 12, 31, 9, 30)

WL_CATALOG_ITEM = ("struct<wlobscd:string, obsnm:string, lat:string, lon:string, agcnm:string, "
                   "attwl:string, wrnwl:string, almwl:string>")
WL_DETAIL_ITEM = ("struct<wlobscd:string, rivnm:string, bbsncd:string, obsopndt:string, "
                  "sistartobsdh:string, siendobsdh:string>")
RF_CATALOG_ITEM = ("struct<rfobscd:string, obsnm:string, lat:string, lon:string, agcnm:string, "
                   "addr:string, etcaddr:string>")
RF_DETAIL_ITEM = "struct<obscd:string, bbsnnm:string, opendt:string, hrdtstart:string, hrdtend:string>"
WL_READING_ITEM = "struct<wlobscd:string, ymdhm:string, wl:string, fw:string>"
RF_READING_ITEM = "struct<rfobscd:string, ymdhm:string, rf:string>"


def newest_payload(payloads: DataFrame, source: str) -> DataFrame:
    """The newest payload of a source (greatest fetched_at, then payload_id).

    The choice is made on the narrow id columns; only the chosen body is
    then read, through a semi-join against the one-row choice.
    """
    p = payloads.where(F.col("source") == source)
    pick = p.select(F.max(F.struct("fetched_at", "payload_id")).getField("payload_id").alias("payload_id"))
    return p.join(F.broadcast(pick), "payload_id", "left_semi")


def newest_fetch(pages: DataFrame, source: str) -> DataFrame:
    """All pages of a source's newest fetch, which together list everything."""
    p = pages.where(F.col("source") == source)
    return p.join(F.broadcast(p.select(F.max("fetched_at").alias("fetched_at"))), "fetched_at", "left_semi")


def _items(payloads: DataFrame, envelope: str, schema: str) -> DataFrame:
    rows = scan_json_records(payloads, [envelope], schema)
    names = [f.split(":")[0].strip() for f in schema[len("struct<"):-1].split(",")]
    return rows.select("payload_id", "fetched_at", "item_no",
                       *[clean_text(F.col("item").getField(n)).alias(n) for n in names])


def _newest_details(payloads: DataFrame, source: str, schema: str, key: str) -> DataFrame:
    """Newest detail record per station id (as a number), over all payloads."""
    d = _items(payloads.where(F.col("source") == source), "list", schema)
    d = d.withColumn("obs_id", _as_id(key)).where(F.col("obs_id").isNotNull())
    return latest_per_key(d, ["obs_id"], ["fetched_at", "payload_id", "item_no"])



def _as_id(c: str) -> Column:
    return F.col(c).try_cast("bigint")


def _day_or_hour(c: str) -> Column:
    """Time text given as ``yyyyMMdd`` or ``yyyyMMddHH``; anything else is NULL."""
    text = F.col(c)
    return (F.when(text.rlike(r"^\d{10}$"), parse_time(text, "yyyyMMddHH"))
            .when(text.rlike(r"^\d{8}$"), parse_time(text, "yyyyMMdd")))


def ingest_level_gauges(payloads: DataFrame, as_of: dt.datetime = LEVEL_RUN) -> DataFrame:
    """Validated water-level gauges: newest catalogue joined to newest details,
    with decimal coordinates and a freshness stamp."""
    cat = _items(newest_payload(payloads, "wl_catalog"), "content", WL_CATALOG_ITEM)
    cat = cat.withColumn("obs_id", _as_id("wlobscd")).drop("payload_id", "fetched_at", "item_no")
    det = _newest_details(payloads, "wl_details", WL_DETAIL_ITEM, "wlobscd").drop(
        "payload_id", "fetched_at", "item_no", "wlobscd")
    j = cat.join(det, "obs_id")
    run = F.lit(as_of).cast("timestamp_ntz")
    first_at = parse_time("sistartobsdh", "yyyyMMddHH")
    last_at = parse_time("siendobsdh", "yyyyMMddHH")
    out = j.select(
        "obs_id",
        F.col("obsnm").alias("obs_name"),
        F.col("rivnm").alias("river"),
        F.col("bbsncd").alias("rel_river"),
        dms_to_degrees("lat").alias("lat"),
        dms_to_degrees("lon").alias("lon"),
        F.col("agcnm").alias("gov_agency"),
        parse_time("obsopndt", "yyyyMMdd").cast("date").alias("opened_at"),
        first_at.alias("first_at"),
        last_at.alias("last_at"),
        F.col("attwl").try_cast("double").alias("attn_level"),
        F.col("wrnwl").try_cast("double").alias("warn_level"),
        F.col("almwl").try_cast("double").alias("danger_level"),
        run.alias("data_key"),
        first_at.alias("created_at"),
        fresh_stamp(last_at, run, inclusive=False).alias("updated_at"),
    )
    return valid_level_gauges(out)


def ingest_level_gauges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_level_gauges(read_payloads(spark, tables_dir, ["wl_catalog", "wl_details"]))


def ingest_rain_gauges(payloads: DataFrame, as_of: dt.datetime = RAIN_RUN, paged: bool = False) -> DataFrame:
    """Rain gauges: newest catalogue joined to newest details; freshness is
    judged against the run's date at 00:00, one hour inclusive. A ``paged``
    catalogue is spread over all payloads of a fetch; of a gauge listed on
    several pages the last one counts."""
    listed = (newest_fetch if paged else newest_payload)(payloads, "rf_catalog")
    cat = _items(listed, "content", RF_CATALOG_ITEM).withColumn("obs_id", _as_id("rfobscd"))
    if paged:
        cat = latest_per_key(cat, ["obs_id"], ["payload_id", "item_no"])
    cat = cat.drop("payload_id", "fetched_at", "item_no")
    det = _newest_details(payloads, "rf_details", RF_DETAIL_ITEM, "obscd").drop(
        "payload_id", "fetched_at", "item_no")
    j = cat.join(det, "obs_id")
    day = F.lit(dt.datetime.combine(as_of.date(), dt.time())).cast("timestamp_ntz")
    first_at = _day_or_hour("hrdtstart")
    last_at = _day_or_hour("hrdtend")
    out = j.select(
        "obs_id",
        F.col("obsnm").alias("obs_name"),
        F.col("bbsnnm").alias("rel_river"),
        dms_to_degrees("lat").alias("lat"),
        dms_to_degrees("lon").alias("lon"),
        F.col("agcnm").alias("gov_agency"),
        parse_time("opendt", "yyyyMMdd").cast("date").alias("opened_at"),
        first_at.alias("first_at"),
        last_at.alias("last_at"),
        F.col("addr").alias("addr"),
        F.col("etcaddr").alias("etc_addr"),
        day.alias("data_key"),
        first_at.alias("created_at"),
        fresh_stamp(last_at, day, inclusive=True).alias("updated_at"),
    )
    return out.where(F.col("first_at").isNotNull())


def ingest_rain_gauges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_rain_gauges(read_payloads(spark, tables_dir, ["rf_catalog", "rf_details"]))


def _last_fetched(readings: DataFrame, key: str) -> DataFrame:
    rows = readings.withColumn("__gauge", _as_id(key))
    return latest_per_key(rows, ["__gauge", "ymdhm"], ["fetched_at", "payload_id", "item_no"]).drop("__gauge")


def _reading_audit(obs_date: Column, run: dt.datetime):
    r = F.lit(run).cast("timestamp_ntz")
    return [
        r.alias("data_key"),
        obs_date.alias("created_at"),
        F.when(F.to_date(obs_date) == F.lit(run.date()), r).otherwise(obs_date).alias("updated_at"),
    ]


def ingest_water_level(payloads: DataFrame, valid_gauges: DataFrame, as_of: dt.datetime = LEVEL_RUN,
                       newest_only: bool = False) -> DataFrame:
    """Daily water-level readings of validated gauges. Repeats are kept, or with
    ``newest_only`` the one that was fetched last for each gauge and day."""
    r = _items(payloads.where(F.col("source") == "wl_readings"), "content", WL_READING_ITEM)
    if newest_only:
        r = _last_fetched(r, "wlobscd")
    obs_date = parse_time("ymdhm", "yyyyMMdd")
    rows = r.select(
        _as_id("wlobscd").alias("obs_id"),
        obs_date.alias("obs_date"),
        F.col("wl").try_cast("double").alias("water_level"),
        F.col("fw").try_cast("double").alias("flow"),
        *_reading_audit(obs_date, as_of),
    )
    return restrict_to(rows, valid_gauges, ["obs_id"])


def ingest_water_level_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = read_payloads(spark, tables_dir, ["wl_catalog", "wl_details", "wl_readings"])
    return ingest_water_level(p, ingest_level_gauges(p))


def ingest_rainfall(payloads: DataFrame, valid_gauges: DataFrame, as_of: dt.datetime = RAIN_RUN,
                    newest_only: bool = False) -> DataFrame:
    """Daily rainfall readings of validated gauges. Repeats are kept, or with
    ``newest_only`` the one that was fetched last for each gauge and day."""
    r = _items(payloads.where(F.col("source") == "rf_readings"), "content", RF_READING_ITEM)
    if newest_only:
        r = _last_fetched(r, "rfobscd")
    obs_date = parse_time("ymdhm", "yyyyMMdd")
    rows = r.select(
        _as_id("rfobscd").alias("obs_id"),
        obs_date.alias("obs_date"),
        F.col("rf").try_cast("double").alias("rainfall"),
        *_reading_audit(obs_date, as_of),
    )
    return restrict_to(rows, valid_gauges, ["obs_id"])


def ingest_rainfall_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = read_payloads(spark, tables_dir, ["rf_catalog", "rf_details", "rf_readings"])
    return ingest_rainfall(p, ingest_rain_gauges(p))


# ------------------------------------------------------------ coordinates and times

def coordinate_texts(payloads: DataFrame) -> DataFrame:
    """Every lat and lon text of the gauge catalogues, converted to degrees."""
    p = payloads.where(F.col("source").isin("wl_catalog", "rf_catalog"))
    items = scan_json_records(p, ["content"], "struct<lat:string, lon:string>", keep=["payload_id"])
    both = items.select("payload_id", "item_no", F.explode(F.array(
        F.struct(F.lit("lat").alias("axis"), F.col("item.lat").alias("dms")),
        F.struct(F.lit("lon").alias("axis"), F.col("item.lon").alias("dms")),
    )).alias("c"))
    return both.select("payload_id", "item_no", "c.axis", "c.dms", dms_to_degrees("c.dms").alias("degrees"))


def dms_to_degrees_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coordinate_texts(read_payloads(spark, tables_dir, ["wl_catalog", "rf_catalog"]))


# Compact time fields of the detail and reading feeds: source, envelope, fields.
TIME_FIELDS = [
    ("wl_details", "list", ["obsopndt", "sistartobsdh", "siendobsdh"]),
    ("rf_details", "list", ["opendt", "hrdtstart", "hrdtend"]),
    ("wl_readings", "content", ["ymdhm"]),
    ("rf_readings", "content", ["ymdhm"]),
]


def compact_time_texts(payloads: DataFrame) -> DataFrame:
    """Every compact time text of detail and reading payloads, parsed."""
    out = None
    for source, envelope, fields in TIME_FIELDS:
        schema = "struct<" + ", ".join(f"{f}:string" for f in fields) + ">"
        items = scan_json_records(payloads.where(F.col("source") == source), [envelope], schema, keep=["payload_id"])
        vals = items.select("payload_id", F.explode(F.array(*[
            F.struct(F.lit(f).alias("field"), F.col("item").getField(f).alias("text")) for f in fields
        ])).alias("v")).select("payload_id", "v.field", "v.text").where(F.col("text").isNotNull())
        out = vals if out is None else out.unionByName(vals)
    return out.withColumn("parsed", parse_compact_time("text"))


def parse_compact_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compact_time_texts(read_payloads(spark, tables_dir, [s for s, _, _ in TIME_FIELDS]))


DMS_TO_DEGREES_SQL = """
WITH p AS (
  SELECT payload_id, from_json(body, '{"content":[{"lat":"VARCHAR","lon":"VARCHAR"}]}').content AS items
  FROM feed_payloads WHERE source IN ('wl_catalog', 'rf_catalog') AND json_valid(body)),
i AS (SELECT payload_id, items, unnest(range(1, len(items) + 1)) AS k FROM p),
c AS (SELECT payload_id, k, 'lat' AS axis, items[k].lat AS dms FROM i
      UNION ALL SELECT payload_id, k, 'lon', items[k].lon FROM i)
SELECT payload_id, CAST(k AS INTEGER) AS item_no, axis, dms,
  CASE WHEN regexp_full_match(dms, '[0-9]+-[0-9]+-[0-9]+')
       THEN TRY_CAST(split_part(dms, '-', 1) AS DOUBLE) + TRY_CAST(split_part(dms, '-', 2) AS DOUBLE) / 60.0
            + TRY_CAST(split_part(dms, '-', 3) AS DOUBLE) / 3600.0 END AS degrees
FROM c
"""


INGEST_LEVEL_GAUGES_SQL = r"""
WITH cat_p AS (
  SELECT body FROM feed_payloads WHERE source = 'wl_catalog' ORDER BY fetched_at DESC, payload_id DESC LIMIT 1),
cat AS (
  SELECT unnest(from_json(body, '{"content":[{"wlobscd":"VARCHAR","obsnm":"VARCHAR","lat":"VARCHAR","lon":"VARCHAR",
           "agcnm":"VARCHAR","attwl":"VARCHAR","wrnwl":"VARCHAR","almwl":"VARCHAR"}]}').content) AS c
  FROM cat_p WHERE json_valid(body)),
cat_c AS (
  SELECT TRY_CAST(NULLIF(NULLIF(trim(c.wlobscd), ''), 'NULL') AS BIGINT) AS obs_id,
         NULLIF(NULLIF(trim(c.obsnm), ''), 'NULL') AS obs_name, NULLIF(NULLIF(trim(c.lat), ''), 'NULL') AS lat,
         NULLIF(NULLIF(trim(c.lon), ''), 'NULL') AS lon, NULLIF(NULLIF(trim(c.agcnm), ''), 'NULL') AS agcnm,
         TRY_CAST(NULLIF(NULLIF(trim(c.attwl), ''), 'NULL') AS DOUBLE) AS attn_level,
         TRY_CAST(NULLIF(NULLIF(trim(c.wrnwl), ''), 'NULL') AS DOUBLE) AS warn_level,
         TRY_CAST(NULLIF(NULLIF(trim(c.almwl), ''), 'NULL') AS DOUBLE) AS danger_level
  FROM cat),
det_p AS (
  SELECT payload_id, fetched_at, from_json(body, '{"list":[{"wlobscd":"VARCHAR","rivnm":"VARCHAR","bbsncd":"VARCHAR",
           "obsopndt":"VARCHAR","sistartobsdh":"VARCHAR","siendobsdh":"VARCHAR"}]}').list AS items
  FROM feed_payloads WHERE source = 'wl_details' AND json_valid(body)),
det_i AS (SELECT payload_id, fetched_at, items, unnest(range(1, len(items) + 1)) AS k FROM det_p),
det_c AS (
  SELECT TRY_CAST(NULLIF(NULLIF(trim(items[k].wlobscd), ''), 'NULL') AS BIGINT) AS obs_id,
         NULLIF(NULLIF(trim(items[k].rivnm), ''), 'NULL') AS river,
         NULLIF(NULLIF(trim(items[k].bbsncd), ''), 'NULL') AS rel_river,
         NULLIF(NULLIF(trim(items[k].obsopndt), ''), 'NULL') AS opened,
         NULLIF(NULLIF(trim(items[k].sistartobsdh), ''), 'NULL') AS first_txt,
         NULLIF(NULLIF(trim(items[k].siendobsdh), ''), 'NULL') AS last_txt,
         row_number() OVER (PARTITION BY TRY_CAST(NULLIF(NULLIF(trim(items[k].wlobscd), ''), 'NULL') AS BIGINT)
                            ORDER BY fetched_at DESC, payload_id DESC, k DESC) AS rn
  FROM det_i),
j AS (
  SELECT c.*, d.river, d.rel_river,
         CAST(TRY_STRPTIME(d.opened, '%Y%m%d') AS DATE) AS opened_at,
         CASE WHEN regexp_full_match(d.first_txt, '\d{10}') THEN TRY_STRPTIME(d.first_txt, '%Y%m%d%H') END AS first_at,
         CASE WHEN regexp_full_match(d.last_txt, '\d{10}') THEN TRY_STRPTIME(d.last_txt, '%Y%m%d%H') END AS last_at
  FROM cat_c c JOIN (SELECT * FROM det_c WHERE rn = 1 AND obs_id IS NOT NULL) d ON c.obs_id = d.obs_id)
SELECT obs_id, obs_name, river, rel_river,
       CASE WHEN regexp_full_match(lat, '[0-9]+-[0-9]+-[0-9]+') THEN TRY_CAST(split_part(lat, '-', 1) AS DOUBLE)
            + TRY_CAST(split_part(lat, '-', 2) AS DOUBLE) / 60.0 + TRY_CAST(split_part(lat, '-', 3) AS DOUBLE) / 3600.0 END AS lat,
       CASE WHEN regexp_full_match(lon, '[0-9]+-[0-9]+-[0-9]+') THEN TRY_CAST(split_part(lon, '-', 1) AS DOUBLE)
            + TRY_CAST(split_part(lon, '-', 2) AS DOUBLE) / 60.0 + TRY_CAST(split_part(lon, '-', 3) AS DOUBLE) / 3600.0 END AS lon,
       agcnm AS gov_agency, opened_at, first_at, last_at, attn_level, warn_level, danger_level,
       TIMESTAMP '2024-12-31 10:00:00' AS data_key, first_at AS created_at,
       CASE WHEN date_diff('second', last_at, TIMESTAMP '2024-12-31 10:00:00') >= 0
             AND date_diff('second', last_at, TIMESTAMP '2024-12-31 10:00:00') < 3600
            THEN TIMESTAMP '2024-12-31 10:00:00' ELSE last_at END AS updated_at
FROM j
WHERE attn_level IS NOT NULL AND warn_level IS NOT NULL AND danger_level IS NOT NULL
  AND rel_river IS NOT NULL AND first_at IS NOT NULL
"""

INGEST_WATER_LEVEL_SQL = rf"""
WITH g AS ({INGEST_LEVEL_GAUGES_SQL}),
r_p AS (
  SELECT from_json(body, '{{"content":[{{"wlobscd":"VARCHAR","ymdhm":"VARCHAR","wl":"VARCHAR","fw":"VARCHAR"}}]}}').content AS items
  FROM feed_payloads WHERE source = 'wl_readings' AND json_valid(body)),
r AS (SELECT unnest(items) AS x FROM r_p),
rc AS (
  SELECT TRY_CAST(NULLIF(NULLIF(trim(x.wlobscd), ''), 'NULL') AS BIGINT) AS obs_id,
         CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(x.ymdhm), ''), 'NULL'), '\d{{8}}')
              THEN TRY_STRPTIME(NULLIF(NULLIF(trim(x.ymdhm), ''), 'NULL'), '%Y%m%d') END AS obs_date,
         TRY_CAST(NULLIF(NULLIF(trim(x.wl), ''), 'NULL') AS DOUBLE) AS water_level,
         TRY_CAST(NULLIF(NULLIF(trim(x.fw), ''), 'NULL') AS DOUBLE) AS flow
  FROM r)
SELECT obs_id, obs_date, water_level, flow, TIMESTAMP '2024-12-31 10:00:00' AS data_key, obs_date AS created_at,
       CASE WHEN CAST(obs_date AS DATE) = DATE '2024-12-31' THEN TIMESTAMP '2024-12-31 10:00:00' ELSE obs_date END
         AS updated_at
FROM rc WHERE obs_id IN (SELECT obs_id FROM g)
"""


INGEST_RAIN_GAUGES_SQL = r"""
WITH cat_p AS (
  SELECT body FROM feed_payloads WHERE source = 'rf_catalog' ORDER BY fetched_at DESC, payload_id DESC LIMIT 1),
cat AS (
  SELECT unnest(from_json(body, '{"content":[{"rfobscd":"VARCHAR","obsnm":"VARCHAR","lat":"VARCHAR","lon":"VARCHAR",
           "agcnm":"VARCHAR","addr":"VARCHAR","etcaddr":"VARCHAR"}]}').content) AS c
  FROM cat_p WHERE json_valid(body)),
cat_c AS (
  SELECT TRY_CAST(NULLIF(NULLIF(trim(c.rfobscd), ''), 'NULL') AS BIGINT) AS obs_id,
         NULLIF(NULLIF(trim(c.obsnm), ''), 'NULL') AS obs_name, NULLIF(NULLIF(trim(c.lat), ''), 'NULL') AS lat,
         NULLIF(NULLIF(trim(c.lon), ''), 'NULL') AS lon, NULLIF(NULLIF(trim(c.agcnm), ''), 'NULL') AS agcnm,
         NULLIF(NULLIF(trim(c.addr), ''), 'NULL') AS addr, NULLIF(NULLIF(trim(c.etcaddr), ''), 'NULL') AS etc_addr
  FROM cat),
det_p AS (
  SELECT payload_id, fetched_at, from_json(body, '{"list":[{"obscd":"VARCHAR","bbsnnm":"VARCHAR","opendt":"VARCHAR",
           "hrdtstart":"VARCHAR","hrdtend":"VARCHAR"}]}').list AS items
  FROM feed_payloads WHERE source = 'rf_details' AND json_valid(body)),
det_i AS (SELECT payload_id, fetched_at, items, unnest(range(1, len(items) + 1)) AS k FROM det_p),
det_c AS (
  SELECT TRY_CAST(NULLIF(NULLIF(trim(items[k].obscd), ''), 'NULL') AS BIGINT) AS obs_id,
         NULLIF(NULLIF(trim(items[k].bbsnnm), ''), 'NULL') AS rel_river,
         NULLIF(NULLIF(trim(items[k].opendt), ''), 'NULL') AS opened,
         NULLIF(NULLIF(trim(items[k].hrdtstart), ''), 'NULL') AS first_txt,
         NULLIF(NULLIF(trim(items[k].hrdtend), ''), 'NULL') AS last_txt,
         row_number() OVER (PARTITION BY TRY_CAST(NULLIF(NULLIF(trim(items[k].obscd), ''), 'NULL') AS BIGINT)
                            ORDER BY fetched_at DESC, payload_id DESC, k DESC) AS rn
  FROM det_i),
j AS (
  SELECT c.*, d.rel_river,
         CAST(TRY_STRPTIME(d.opened, '%Y%m%d') AS DATE) AS opened_at,
         CASE WHEN regexp_full_match(d.first_txt, '\d{10}') THEN TRY_STRPTIME(d.first_txt, '%Y%m%d%H')
              WHEN regexp_full_match(d.first_txt, '\d{8}') THEN TRY_STRPTIME(d.first_txt, '%Y%m%d') END AS first_at,
         CASE WHEN regexp_full_match(d.last_txt, '\d{10}') THEN TRY_STRPTIME(d.last_txt, '%Y%m%d%H')
              WHEN regexp_full_match(d.last_txt, '\d{8}') THEN TRY_STRPTIME(d.last_txt, '%Y%m%d') END AS last_at
  FROM cat_c c JOIN (SELECT * FROM det_c WHERE rn = 1 AND obs_id IS NOT NULL) d ON c.obs_id = d.obs_id)
SELECT obs_id, obs_name, rel_river,
       CASE WHEN regexp_full_match(lat, '[0-9]+-[0-9]+-[0-9]+') THEN TRY_CAST(split_part(lat, '-', 1) AS DOUBLE)
            + TRY_CAST(split_part(lat, '-', 2) AS DOUBLE) / 60.0 + TRY_CAST(split_part(lat, '-', 3) AS DOUBLE) / 3600.0 END AS lat,
       CASE WHEN regexp_full_match(lon, '[0-9]+-[0-9]+-[0-9]+') THEN TRY_CAST(split_part(lon, '-', 1) AS DOUBLE)
            + TRY_CAST(split_part(lon, '-', 2) AS DOUBLE) / 60.0 + TRY_CAST(split_part(lon, '-', 3) AS DOUBLE) / 3600.0 END AS lon,
       agcnm AS gov_agency, opened_at, first_at, last_at, addr, etc_addr,
       TIMESTAMP '2024-12-31 00:00:00' AS data_key, first_at AS created_at,
       CASE WHEN date_diff('second', last_at, TIMESTAMP '2024-12-31 00:00:00') >= 0
             AND date_diff('second', last_at, TIMESTAMP '2024-12-31 00:00:00') <= 3600
            THEN TIMESTAMP '2024-12-31 00:00:00' ELSE last_at END AS updated_at
FROM j WHERE first_at IS NOT NULL
"""

INGEST_RAINFALL_SQL = rf"""
WITH g AS ({INGEST_RAIN_GAUGES_SQL}),
r_p AS (
  SELECT from_json(body, '{{"content":[{{"rfobscd":"VARCHAR","ymdhm":"VARCHAR","rf":"VARCHAR"}}]}}').content AS items
  FROM feed_payloads WHERE source = 'rf_readings' AND json_valid(body)),
r AS (SELECT unnest(items) AS x FROM r_p),
rc AS (
  SELECT TRY_CAST(NULLIF(NULLIF(trim(x.rfobscd), ''), 'NULL') AS BIGINT) AS obs_id,
         CASE WHEN regexp_full_match(NULLIF(NULLIF(trim(x.ymdhm), ''), 'NULL'), '\d{{8}}')
              THEN TRY_STRPTIME(NULLIF(NULLIF(trim(x.ymdhm), ''), 'NULL'), '%Y%m%d') END AS obs_date,
         TRY_CAST(NULLIF(NULLIF(trim(x.rf), ''), 'NULL') AS DOUBLE) AS rainfall
  FROM r)
SELECT obs_id, obs_date, rainfall, TIMESTAMP '2024-12-31 09:30:00' AS data_key, obs_date AS created_at,
       CASE WHEN CAST(obs_date AS DATE) = DATE '2024-12-31' THEN TIMESTAMP '2024-12-31 09:30:00' ELSE obs_date END
         AS updated_at
FROM rc WHERE obs_id IN (SELECT obs_id FROM g)
"""


def _time_values_sql(source: str, envelope: str, fields: list[str]) -> str:
    spec = ",".join(f'"{f}":"VARCHAR"' for f in fields)
    cols = " UNION ALL ".join(f"SELECT payload_id, '{f}' AS field, x.{f} AS text FROM i" for f in fields)
    return (f"i_{source} AS (SELECT payload_id, unnest(from_json(body, '{{\"{envelope}\":[{{{spec}}}]}}').{envelope})"
            f" AS x FROM feed_payloads WHERE source = '{source}' AND json_valid(body)),\n"
            f"v_{source} AS ({cols.replace('FROM i', f'FROM i_{source}')})")


PARSE_COMPACT_TIMES_SQL = "WITH " + ",\n".join(_time_values_sql(s, e, f) for s, e, f in TIME_FIELDS) + r""",
v AS (""" + " UNION ALL ".join(f"SELECT * FROM v_{s}" for s, _, _ in TIME_FIELDS) + r"""),
t AS (SELECT *, regexp_replace(text, '^\s+|\s+$', '', 'g') AS s FROM v WHERE text IS NOT NULL)
SELECT payload_id, field, text,
  CASE WHEN regexp_full_match(s, '\d{8}') THEN TRY_STRPTIME(s, '%Y%m%d')
       WHEN regexp_full_match(s, '\d{10}') THEN TRY_STRPTIME(s, '%Y%m%d%H')
       WHEN regexp_full_match(s, '\d{12}') THEN TRY_STRPTIME(s, '%Y%m%d%H%M')
       WHEN regexp_full_match(s, '\d{14}') THEN TRY_STRPTIME(s, '%Y%m%d%H%M%S')
       WHEN regexp_full_match(s, '\d{10}:\d{2}:\d{2}') THEN TRY_STRPTIME(s, '%Y%m%d%H:%M:%S')
       WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}') THEN TRY_STRPTIME(s, '%Y-%m-%d')
       WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}') THEN TRY_STRPTIME(s, '%Y-%m-%d %H:%M')
       WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_STRPTIME(s, '%Y-%m-%d %H:%M:%S')
  END AS parsed
FROM t
"""
