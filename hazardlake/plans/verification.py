"""Forecasts held against what was observed: which provider errs less, by days ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.times import parse_time
from hazardlake.operators.aggregates import latest_per_key
from hazardlake.operators.filters import require_columns
from hazardlake.plans.provider import (
    AGENCY_CITY, AGENCY_LABEL, INGEST_PROVIDER_FORECAST_SQL, PROVIDER_LABEL, ingest_provider_forecast,
)
from hazardlake.sources.tables import read_payloads, read_table

CITY_STATION = "90"
NOT_OBSERVED = -99
TEMPERATURES = ["forecast_min", "forecast_max", "observed_min", "observed_max"]


def forecast_verification(temps: DataFrame, provider: DataFrame, observations: DataFrame,
                          station: str = CITY_STATION, city: str = AGENCY_CITY) -> DataFrame:
    """Mean absolute error of minimum and maximum temperature by provider and days ahead.

    Of several issues of one day for the same day, the last counts. Pairs
    without all four temperatures are left out.
    """
    agency = temps.where(F.col("reg_id") == city).select(
        F.lit(AGENCY_LABEL).alias("div_nm"), F.col("tm_fc").alias("issued_at"), F.to_date("tm_ef").alias("day"),
        F.unix_micros(F.col("tm_ef").cast("timestamp")).alias("tie"),
        F.col("min_ta").cast("double").alias("forecast_min"), F.col("max_ta").cast("double").alias("forecast_max"))
    other = provider.select(
        F.lit(PROVIDER_LABEL).alias("div_nm"), F.col("data_key").alias("issued_at"),
        F.to_date(parse_time("date", "yyyyMMdd")).alias("day"), F.col("payload_id").alias("tie"), F.col("min_temp_c").alias("forecast_min"),
        F.col("max_temp_c").alias("forecast_max"))
    issues = agency.unionByName(other).withColumn("issue_day", F.to_date("issued_at"))
    last = latest_per_key(issues, ["div_nm", "issue_day", "day"], ["issued_at", "tie"])

    observed = observations.where(F.col("stn_id") == station).select(
        F.to_date(parse_time("tm_id", "yyyyMMdd")).alias("day"), "created_at", "data_key",
        F.col("ta_min").cast("double").alias("observed_min"), F.col("ta_max").cast("double").alias("observed_max"))
    observed = latest_per_key(observed, ["day"], ["created_at", "data_key"]).drop("created_at", "data_key")
    observed = observed.where((F.col("observed_min") != NOT_OBSERVED) & (F.col("observed_max") != NOT_OBSERVED))

    pairs = require_columns(last.join(observed, "day"), TEMPERATURES)
    return pairs.groupBy("div_nm", F.datediff("day", "issue_day").alias("lead_days")).agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg(F.abs(F.col("forecast_min") - F.col("observed_min"))).alias("min_error"),
        F.avg(F.abs(F.col("forecast_max") - F.col("observed_max"))).alias("max_error"))


FORECAST_VERIFICATION_SQL = f"""
WITH f AS (
  SELECT '기상청' AS div_nm, tm_fc AS issued_at, CAST(tm_ef AS DATE) AS day, epoch_us(tm_ef) AS tie,
         CAST(min_ta AS DOUBLE) AS lo, CAST(max_ta AS DOUBLE) AS hi FROM mid_temps WHERE reg_id = '11B10101'
  UNION ALL
  SELECT 'WeatherAPI', data_key, CAST(TRY_STRPTIME(date, '%Y%m%d') AS DATE), payload_id, min_temp_c, max_temp_c
  FROM ({INGEST_PROVIDER_FORECAST_SQL})),
l AS (SELECT *, CAST(issued_at AS DATE) AS issue_day FROM f
      QUALIFY row_number() OVER (PARTITION BY div_nm, CAST(issued_at AS DATE), day ORDER BY issued_at DESC, tie DESC) = 1),
o AS (SELECT CAST(TRY_STRPTIME(tm_id, '%Y%m%d') AS DATE) AS day, CAST(ta_min AS DOUBLE) AS olo, CAST(ta_max AS DOUBLE) AS ohi
      FROM daily_obs WHERE stn_id = '90'
      QUALIFY row_number() OVER (PARTITION BY tm_id ORDER BY created_at DESC, data_key DESC) = 1)
SELECT div_nm, CAST(day - issue_day AS INTEGER) AS lead_days, count(*) AS forecasts, avg(abs(lo - olo)) AS min_error,
       avg(abs(hi - ohi)) AS max_error
FROM l JOIN o USING (day)
WHERE lo IS NOT NULL AND hi IS NOT NULL AND NOT isnan(lo) AND NOT isnan(hi) AND olo <> -99 AND ohi <> -99
GROUP BY ALL
"""


def forecast_verification_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_verification(
        read_table(spark, tables_dir, "mid_temps"),
        ingest_provider_forecast(read_payloads(spark, tables_dir, "weatherapi")),
        read_table(spark, tables_dir, "daily_obs", ["stn_id", "tm_id", "ta_min", "ta_max", "created_at", "data_key"]))
