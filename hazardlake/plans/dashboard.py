"""The daily hazard dashboard: rainfall, fire risk, warnings and emergency messages by province."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.text import field, split_words
from hazardlake.functions.times import parse_time
from hazardlake.operators.joins import join_dimension
from hazardlake.plans.gauges import RAIN_READINGS_CURRENT_SQL, readings_current
from hazardlake.plans.hazards import (
    FIRE_RISK_MART_SQL, FIRST_EMERGENCY_MESSAGES_SQL, fire_risk_mart, first_emergency_messages,
)
from hazardlake.plans.rainfall import RAINFALL_DECIMAL
from hazardlake.plans.warnings import INGEST_ACTIVE_WARNINGS_SQL, ingest_active_warnings
from hazardlake.sources.tables import read_payloads, read_table

KEYS = ["day", "province"]


def province_spellings(aliases: DataFrame, codes: DataFrame) -> DataFrame:
    """Each known spelling of a province (``word``) with its standard name."""
    standard = aliases.groupBy(F.col("raw_sido").alias("word")).agg(F.min("standard_sido").alias("province"))
    names = codes.select(F.col("region_name").alias("province")).where("province IS NOT NULL").distinct()
    plain = names.select(F.col("province").alias("word"), "province").join(standard, "word", "left_anti")
    return standard.join(names, "province", "left_semi").select("word", "province").unionByName(plain)


def province_daily_hazards(readings: DataFrame, gauges: DataFrame, payloads: DataFrame, aliases: DataFrame,
                           codes: DataFrame) -> DataFrame:
    """One row per day and province with a measure or an event.

    The first word of an address or region name tells the province. Measures
    without data are NULL and counts 0.
    """
    spellings = province_spellings(aliases, codes)

    def by_province(rows: DataFrame, name: str) -> DataFrame:
        return join_dimension(rows.withColumn("word", field(split_words(name), 1)), spellings, "word")

    def value(c: str) -> Column:
        return F.nanvl(F.col(c), F.lit(None).cast("double"))

    rain = readings_current(readings, ["rainfall"]).select("obs_id", F.to_date("obs_date").alias("day"), "rainfall")
    rain = join_dimension(rain, by_province(gauges.select("obs_id", "addr"), "addr").select("obs_id", "province"), "obs_id")
    rain = rain.groupBy(*KEYS).agg(F.avg(value("rainfall").cast(RAINFALL_DECIMAL)).cast("double").alias("rainfall"))

    fire = fire_risk_mart(payloads, codes).select(F.to_date("analdate").alias("day"), "doname", "maxi")
    fire = by_province(fire, "doname").groupBy(*KEYS).agg(F.max(value("maxi")).alias("fire_risk"))

    warned = ingest_active_warnings(payloads).select(
        F.to_date("tm_ef").alias("day"), "reg_up_ko", "reg_id", "wrn_id", "tm_fc").distinct()
    warned = by_province(warned, "reg_up_ko").groupBy(*KEYS).agg(
        F.countDistinct(F.struct("reg_id", "wrn_id", "tm_fc")).alias("warnings"))

    sent = first_emergency_messages(payloads).select(
        F.to_date(parse_time("CRT_DT", "yyyy/MM/dd HH:mm:ss")).alias("day"), "RCPTN_RGN_NM")
    sent = by_province(sent, "RCPTN_RGN_NM").groupBy(*KEYS).agg(F.count(F.lit(1)).alias("messages"))

    out = reduce(lambda a, b: a.join(b, KEYS, "full"), [part.where("day IS NOT NULL") for part in (rain, fire, warned, sent)])
    out = out.na.fill(0, ["warnings", "messages"])
    return out.where("rainfall IS NOT NULL OR fire_risk IS NOT NULL OR warnings > 0 OR messages > 0").select(
        *KEYS, "rainfall", "fire_risk", "warnings", "messages")


def _province_sql(name: str) -> str:
    word = rf"regexp_extract({name}, '^\s*(\S+)', 1)"
    return f"coalesce((SELECT min(standard_sido) FROM sido_aliases WHERE raw_sido = {word}), {word})"


PROVINCE_DAILY_HAZARDS_SQL = f"""
WITH rain AS (
  SELECT CAST(r.obs_date AS DATE) AS day, g.province, avg(CAST(r.rainfall AS DECIMAL(20, 6))) AS rainfall
  FROM ({RAIN_READINGS_CURRENT_SQL}) r
  JOIN (SELECT obs_id, {_province_sql("addr")} AS province FROM rain_gauges) g ON r.obs_id = g.obs_id
  WHERE NOT isnan(r.rainfall) GROUP BY 1, 2),
fire AS (
  SELECT CAST(analdate AS DATE) AS day, {_province_sql("doname")} AS province, max(maxi) AS fire_risk
  FROM ({FIRE_RISK_MART_SQL}) WHERE NOT isnan(maxi) GROUP BY 1, 2),
warned AS (
  SELECT day, province, count(*) AS warnings FROM (
    SELECT DISTINCT CAST(tm_ef AS DATE) AS day, {_province_sql("reg_up_ko")} AS province, reg_id, wrn_id, tm_fc
    FROM ({INGEST_ACTIVE_WARNINGS_SQL})) GROUP BY 1, 2),
sent AS (
  SELECT CAST(TRY_STRPTIME(CRT_DT, '%Y/%m/%d %H:%M:%S') AS DATE) AS day, {_province_sql("RCPTN_RGN_NM")} AS province,
         count(*) AS messages
  FROM ({FIRST_EMERGENCY_MESSAGES_SQL}) GROUP BY 1, 2),
found AS (
  SELECT day, province FROM rain UNION SELECT day, province FROM fire UNION SELECT day, province FROM warned
  UNION SELECT day, province FROM sent)
SELECT day, province, CAST(rainfall AS DOUBLE) AS rainfall, fire_risk, coalesce(warnings, 0) AS warnings,
       coalesce(messages, 0) AS messages
FROM found LEFT JOIN rain USING (day, province) LEFT JOIN fire USING (day, province)
LEFT JOIN warned USING (day, province) LEFT JOIN sent USING (day, province)
WHERE day IS NOT NULL AND province IN (SELECT region_name FROM region_codes)
"""


def province_daily_hazards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return province_daily_hazards(
        read_table(spark, tables_dir, "rain_readings"), read_table(spark, tables_dir, "rain_gauges"),
        read_payloads(spark, tables_dir, ["sanbul", "wrn_now", "emr"]), read_table(spark, tables_dir, "sido_aliases"),
        read_table(spark, tables_dir, "region_codes"))
