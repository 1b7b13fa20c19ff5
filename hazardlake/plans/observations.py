"""Daily surface observations and weather stations: framed-text ingest,
station merge, sentinel cleaning and the same-calendar-day mart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.text import field, join_rest, split_words
from hazardlake.operators.aggregates import latest_per_key
from hazardlake.operators.filters import conform, drop_sentinels, replace_sentinels, same_calendar_day, stamp_audit
from hazardlake.sources.framed import framed_rejects, scan_framed_text
from hazardlake.sources.headed import refused_lines
from hazardlake.sources.tables import read_payloads, read_table

# Field names of one daily observation row, in feed order (56 fields).
DAILY_OBS_FIELDS = [
    "TM", "STN", "WS_AVG", "WR_DAY", "WD_MAX", "WS_MAX",
    "WS_MAX_TM", "WD_INS", "WS_INS", "WS_INS_TM", "TA_AVG",
    "TA_MAX", "TA_MAX_TM", "TA_MIN", "TA_MIN_TM", "TD_AVG",
    "TS_AVG", "TG_MIN", "HM_AVG", "HM_MIN", "HM_MIN_TM",
    "PV_AVG", "EV_S", "EV_L", "FG_DUR", "PA_AVG", "PS_AVG",
    "PS_MAX", "PS_MAX_TM", "PS_MIN", "PS_MIN_TM", "CA_TOT",
    "SS_DAY", "SS_DUR", "SS_CMB", "SI_DAY", "SI_60M_MAX",
    "SI_60M_MAX_TM", "RN_DAY", "RN_D99", "RN_DUR", "RN_60M_MAX",
    "RN_60M_MAX_TM", "RN_10M_MAX", "RN_10M_MAX_TM", "RN_POW_MAX",
    "RN_POW_MAX_TM", "SD_NEW", "SD_NEW_TM", "SD_MAX", "SD_MAX_TM",
    "TE_05", "TE_10", "TE_15", "TE_30", "TE_50",
]
# Data rows start this many lines after the start marker.
DAILY_OBS_OFFSET = 5
STATION_OFFSET = 3
MEASURE = "decimal(9,4)"


# ------------------------------------------------------------ observations

def ingest_daily_observations(payloads: DataFrame) -> DataFrame:
    """Typed rows of the daily observation feed, sentinels kept as sent.

    Rows with fewer than 56 fields are refused (see ``daily_observation_rejects``).
    """
    return daily_observation_rows(daily_observation_lines(payloads))


def daily_observation_lines(payloads: DataFrame) -> DataFrame:
    return scan_framed_text(payloads.where(F.col("source") == "kma_sfcdd3"), offset=DAILY_OBS_OFFSET)


def daily_observation_rows(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of observation lines, with the lines' columns ``keep``."""
    tok = lines.select("payload_id", "fetched_at", "line_no", split_words(F.col("line")).alias("t"))
    ok = tok.where(F.size("t") >= len(DAILY_OBS_FIELDS))
    texts = ok.select(*[field(F.col("t"), i).alias(name) for i, name in enumerate(DAILY_OBS_FIELDS, start=1)],
                      F.col("fetched_at").alias("run"), *keep)
    types = {"tm_id": "string", "stn_id": "string"} | {name.lower(): MEASURE for name in DAILY_OBS_FIELDS[2:]}
    kept = {"run": "timestamp_ntz"} | {name: texts.schema[name].dataType.simpleString() for name in keep}
    return stamp_audit(conform(texts, types | kept, rename={"TM": "tm_id", "STN": "stn_id"}), "run").drop("run")


def too_few_words(least: int) -> Column:
    """Why a line of fewer than ``least`` words is refused, NULL if it has enough."""
    return F.when(F.size(split_words(F.col("line"))) < least, "short line")


def daily_observation_rejects(payloads: DataFrame) -> DataFrame:
    p = payloads.where(F.col("source") == "kma_sfcdd3")
    short = refused_lines(daily_observation_lines(p), "kma_sfcdd3", too_few_words(len(DAILY_OBS_FIELDS)))
    return framed_rejects(p).withColumn("line_no", F.lit(None).cast("int")).unionByName(short)


def ingest_daily_observations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_daily_observations(read_payloads(spark, tables_dir, "kma_sfcdd3"))


# ------------------------------------------------------------ stations

STATION_DECIMALS = {
    "lon_degre": "decimal(10,7)",
    "lat_degre": "decimal(10,7)",
    "ht_m": "decimal(5,2)",
    "ht_pa": "decimal(5,2)",
    "ht_ta": "decimal(3,2)",
    "ht_wd": "decimal(4,2)",
    "ht_rn": "decimal(3,2)",
}
STATION_LEAD = ["stn_id", "lon_degre", "lat_degre", "stn_sp", "ht_m", "ht_pa", "ht_ta",
                "ht_wd", "ht_rn", "stn_ad", "stn_ko"]
STATION_TAIL = ["fct_id", "law_id", "basin_cd"]
STATION_MIN_TOKENS = len(STATION_LEAD) + 1 + len(STATION_TAIL)


def station_lines(payloads: DataFrame) -> DataFrame:
    return scan_framed_text(payloads.where(F.col("source") == "stn_inf"), offset=STATION_OFFSET)


def parse_stations(payloads: DataFrame) -> DataFrame:
    """Station rows of every station-list payload, with their payload's time.

    Eleven leading fields, a multi-word English name, then three trailing
    fields. Rows with fewer than 15 tokens are refused.
    """
    t = station_lines(payloads).select("payload_id", "fetched_at", "line_no", split_words(F.col("line")).alias("t"))
    t = t.where(F.size("t") >= STATION_MIN_TOKENS)
    n = F.size("t")
    cols = []
    for i, name in enumerate(STATION_LEAD, start=1):
        v = field(F.col("t"), i)
        cols.append((v.try_cast(STATION_DECIMALS[name]) if name in STATION_DECIMALS else v).alias(name))
    cols.append(join_rest(F.col("t"), len(STATION_LEAD) + 1, len(STATION_TAIL)).alias("stn_en"))
    for k, name in enumerate(STATION_TAIL):
        cols.append(F.element_at(F.col("t"), n - F.lit(len(STATION_TAIL) - 1 - k)).alias(name))
    return t.select("payload_id", "fetched_at", "line_no", *cols)


def ingest_weather_stations(payloads: DataFrame) -> DataFrame:
    """Stations merged by id over all payloads in fetch order.

    The newest payload's values win (NULLs included); ``created_at`` is the
    first payload holding the station, ``data_key`` and ``updated_at`` the
    newest. One grouped aggregate does both, combining map-side.
    """
    rows = parse_stations(payloads)
    value_cols = [*STATION_LEAD[1:], "stn_en", *STATION_TAIL]
    packed = F.struct("fetched_at", "payload_id", "line_no", *value_cols)
    g = rows.groupBy("stn_id").agg(F.max(packed).alias("n"), F.min("fetched_at").alias("created_at"))
    return g.select(
        "stn_id", *[F.col(f"n.{c}").alias(c) for c in value_cols],
        F.col("n.fetched_at").alias("data_key"), "created_at", F.col("n.fetched_at").alias("updated_at"),
    )


def station_rejects(payloads: DataFrame) -> DataFrame:
    p = payloads.where(F.col("source") == "stn_inf")
    short = refused_lines(station_lines(p), "stn_inf", too_few_words(STATION_MIN_TOKENS))
    return framed_rejects(p).withColumn("line_no", F.lit(None).cast("int")).unionByName(short)


def ingest_weather_stations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_weather_stations(read_payloads(spark, tables_dir, "stn_inf"))


# ------------------------------------------------------------ sentinels

TEMPERATURES = ["ta_avg", "ta_min", "ta_max"]
CLEANED = ["ws_max", "hm_min", "rn_day", "sd_max"]


def clean_sentinels(obs: DataFrame) -> DataFrame:
    """Drop rows with a missing (-99 or NULL) temperature, map -9 per measure."""
    kept = drop_sentinels(obs.select("tm_id", "stn_id", *TEMPERATURES, *CLEANED), TEMPERATURES)
    return replace_sentinels(kept)


CLEAN_SENTINELS_SQL = """
SELECT tm_id, stn_id, ta_avg, ta_min, ta_max,
  CASE WHEN ws_max = -9 THEN 0 ELSE ws_max END::DECIMAL(9,4) AS ws_max,
  CASE WHEN hm_min = -9 THEN NULL ELSE hm_min END::DECIMAL(9,4) AS hm_min,
  CASE WHEN rn_day = -9 THEN 0 ELSE rn_day END::DECIMAL(9,4) AS rn_day,
  CASE WHEN sd_max = -9 THEN 0 ELSE sd_max END::DECIMAL(9,4) AS sd_max
FROM daily_obs WHERE ta_avg <> -99 AND ta_min <> -99 AND ta_max <> -99
"""


def clean_sentinels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_sentinels(read_table(spark, tables_dir, "daily_obs"))


# ------------------------------------------------------------ same day mart

DEFAULT_OBS_DAY = dt.date(2024, 12, 31)
ON_THIS_DAY_KEYS = ["stn_ko", "tm_id", "data_key", "stn_id"]


def on_this_day(obs: DataFrame, stations: DataFrame, as_of: dt.date = DEFAULT_OBS_DAY) -> DataFrame:
    """Every year's observations of the run's calendar day, station names
    added and sentinels cleaned, one row per merge key (newest created_at).

    Stored observation tables should carry a month-day partition column so
    this filter prunes files instead of scanning all history.
    """
    o = obs.select("tm_id", "stn_id", *TEMPERATURES, *CLEANED, "data_key", "created_at", "updated_at")
    o = same_calendar_day(o, "tm_id", as_of)
    o = replace_sentinels(drop_sentinels(o, TEMPERATURES))
    names = stations.select("stn_id", "stn_ko")
    j = o.join(names, "stn_id", "left")
    out = j.select("stn_ko", "tm_id", *TEMPERATURES, *CLEANED, "stn_id", "data_key", "created_at", "updated_at")
    return latest_per_key(out, ON_THIS_DAY_KEYS, ["created_at", "updated_at", *TEMPERATURES, *CLEANED])


def on_this_day_job(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_OBS_DAY) -> DataFrame:
    return on_this_day(
        read_table(spark, tables_dir, "daily_obs"),
        ingest_weather_stations(read_payloads(spark, tables_dir, "stn_inf")),
        as_of,
    )


INGEST_WEATHER_STATIONS_SQL = r"""
WITH acc AS (
  SELECT payload_id, fetched_at,
         list_transform(string_split(body, chr(10)), lambda x: regexp_replace(x, '\r$', '')) AS lines
  FROM feed_payloads WHERE source = 'stn_inf' AND contains(body, '#START7777') AND contains(body, '#7777END')),
s0 AS (SELECT *, list_position(list_transform(lines, lambda x: starts_with(x, '#START7777')), true) AS s FROM acc),
s1 AS (SELECT *, coalesce(list_position(list_transform(lines[s + 1:], lambda x: starts_with(x, '#7777END')), true), 0)
              AS e FROM s0),
win AS (SELECT payload_id, fetched_at,
               list_filter(CASE WHEN e > 0 THEN lines[s + 3:s + e - 1] ELSE lines[s + 3:] END,
                           lambda x: regexp_matches(x, '\S') AND NOT starts_with(x, '#')) AS k FROM s1),
n AS (SELECT payload_id, fetched_at, k, unnest(range(1, len(k) + 1)) AS line_no FROM win),
t AS (SELECT payload_id, fetched_at, line_no,
             regexp_split_to_array(regexp_replace(k[line_no], '^\s+|\s+$', '', 'g'), '\s+') AS t FROM n),
r AS (SELECT t[1] AS stn_id, TRY_CAST(t[2] AS DECIMAL(10,7)) AS lon_degre, TRY_CAST(t[3] AS DECIMAL(10,7)) AS lat_degre,
             t[4] AS stn_sp, TRY_CAST(t[5] AS DECIMAL(5,2)) AS ht_m, TRY_CAST(t[6] AS DECIMAL(5,2)) AS ht_pa,
             TRY_CAST(t[7] AS DECIMAL(3,2)) AS ht_ta, TRY_CAST(t[8] AS DECIMAL(4,2)) AS ht_wd,
             TRY_CAST(t[9] AS DECIMAL(3,2)) AS ht_rn, t[10] AS stn_ad, t[11] AS stn_ko,
             array_to_string(t[12:len(t) - 3], ' ') AS stn_en, t[len(t) - 2] AS fct_id, t[len(t) - 1] AS law_id,
             t[len(t)] AS basin_cd, fetched_at, payload_id, line_no
      FROM t WHERE len(t) >= 15),
m AS (SELECT *, row_number() OVER (PARTITION BY stn_id ORDER BY fetched_at DESC, payload_id DESC, line_no DESC) AS rn,
             min(fetched_at) OVER (PARTITION BY stn_id) AS first_seen FROM r)
SELECT stn_id, lon_degre, lat_degre, stn_sp, ht_m, ht_pa, ht_ta, ht_wd, ht_rn, stn_ad, stn_ko, stn_en, fct_id, law_id,
       basin_cd, fetched_at AS data_key, first_seen AS created_at, fetched_at AS updated_at
FROM m WHERE rn = 1
"""

ON_THIS_DAY_SQL = f"""
WITH st AS ({INGEST_WEATHER_STATIONS_SQL}),
o AS (
  SELECT tm_id, stn_id, ta_avg, ta_min, ta_max,
         CAST(CASE WHEN ws_max = -9 THEN 0 ELSE ws_max END AS DECIMAL(9,4)) AS ws_max,
         CAST(CASE WHEN hm_min = -9 THEN NULL ELSE hm_min END AS DECIMAL(9,4)) AS hm_min,
         CAST(CASE WHEN rn_day = -9 THEN 0 ELSE rn_day END AS DECIMAL(9,4)) AS rn_day,
         CAST(CASE WHEN sd_max = -9 THEN 0 ELSE sd_max END AS DECIMAL(9,4)) AS sd_max,
         data_key, created_at, updated_at
  FROM daily_obs
  WHERE substring(tm_id, 5, 4) = '1231' AND ta_avg <> -99 AND ta_min <> -99 AND ta_max <> -99),
j AS (SELECT st.stn_ko, o.* FROM o LEFT JOIN st ON o.stn_id = st.stn_id)
SELECT stn_ko, tm_id, ta_avg, ta_min, ta_max, ws_max, hm_min, rn_day, sd_max, stn_id, data_key, created_at, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY stn_ko, tm_id, data_key, stn_id
        ORDER BY created_at DESC NULLS LAST, updated_at DESC NULLS LAST, ta_avg DESC NULLS LAST, ta_min DESC NULLS LAST,
                 ta_max DESC NULLS LAST, ws_max DESC NULLS LAST, hm_min DESC NULLS LAST, rn_day DESC NULLS LAST,
                 sd_max DESC NULLS LAST) AS rn FROM j)
WHERE rn = 1
"""


INGEST_DAILY_OBSERVATIONS_SQL = r"""
WITH acc AS (
  SELECT payload_id, fetched_at,
         list_transform(string_split(body, chr(10)), lambda x: regexp_replace(x, '\r$', '')) AS lines
  FROM feed_payloads WHERE source = 'kma_sfcdd3' AND contains(body, '#START7777') AND contains(body, '#7777END')),
s0 AS (SELECT *, list_position(list_transform(lines, lambda x: starts_with(x, '#START7777')), true) AS s FROM acc),
s1 AS (SELECT *, coalesce(list_position(list_transform(lines[s + 1:], lambda x: starts_with(x, '#7777END')), true), 0)
              AS e FROM s0),
l AS (SELECT fetched_at, unnest(list_filter(CASE WHEN e > 0 THEN lines[s + 5:s + e - 1] ELSE lines[s + 5:] END,
                                            lambda x: regexp_matches(x, '\S') AND NOT starts_with(x, '#'))) AS line
      FROM s1),
t AS (SELECT fetched_at, regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS t FROM l)
SELECT t[1] AS tm_id, t[2] AS stn_id, """ + ", ".join(
    f"TRY_CAST(t[{i}] AS DECIMAL(9,4)) AS {name.lower()}" for i, name in enumerate(DAILY_OBS_FIELDS[2:], start=3)
) + """, fetched_at AS data_key, fetched_at AS created_at, fetched_at AS updated_at
FROM t WHERE len(t) >= 56
"""
