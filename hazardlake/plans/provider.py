"""Second forecast provider: nested daily JSON forecasts and the comparison
mart that stacks them with the agency's mid-term forecast for one city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.codes import NO_INFO, PRECIP_LABELS, decode
from hazardlake.functions.times import format_values, parse_time
from hazardlake.operators.aggregates import latest_per_key
from hazardlake.operators.filters import stamp_audit, union_sources
from hazardlake.plans.forecasts import best_land_match, join_land, region_names
from hazardlake.sources.records import scan_json_records
from hazardlake.sources.tables import read_payloads, read_table

DAY_ITEM = ("struct<date:string, day:struct<maxtemp_c:double, mintemp_c:double, avgtemp_c:double, "
            "maxwind_kph:double, totalprecip_mm:double, avghumidity:double, condition:struct<text:string>>>")


def ingest_provider_forecast(payloads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per run and forecast day of the provider's payloads; a body
    without ``forecast.forecastday`` (or not JSON) yields nothing. Rows keep
    the payload's columns ``keep``."""
    rows = scan_json_records(payloads.where(F.col("source") == "weatherapi"), ["forecast", "forecastday"], DAY_ITEM)
    d = F.col("item.day")
    days = rows.select(
        "payload_id",
        format_values(parse_time(F.col("item.date"), "yyyy-MM-dd"), "date").alias("date"),
        d.getField("maxtemp_c").alias("max_temp_c"),
        d.getField("mintemp_c").alias("min_temp_c"),
        d.getField("avgtemp_c").alias("avg_temp_c"),
        d.getField("maxwind_kph").alias("max_wind_kph"),
        d.getField("totalprecip_mm").alias("total_precip_mm"),
        d.getField("avghumidity").alias("avg_humidity"),
        d.getField("condition").getField("text").alias("condition"),
        F.col("fetched_at").alias("run"), *keep,
    )
    return stamp_audit(days, "run").drop("run")


def ingest_provider_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_provider_forecast(read_payloads(spark, tables_dir, "weatherapi"))


# Compared city: the agency's region id and the provider's city label.
AGENCY_CITY = "11B10101"
PROVIDER_CITY = "서울"
AGENCY_LABEL = "기상청"
PROVIDER_LABEL = "WeatherAPI"
AGENCY_ISSUE_HOUR = 6
PROVIDER_RUN_HOUR = 7
HORIZON_DAYS = (2, 10)
COMPARISON_KEYS = ["div_nm", "reg_name", "tm_ef"]


def provider_comparison(temps: DataFrame, land: DataFrame, regions: DataFrame, provider: DataFrame,
                        city: str = AGENCY_CITY, provider_city: str = PROVIDER_CITY) -> DataFrame:
    """Agency and provider forecasts of one city, one row per source and day.

    Every 06:00 agency issue and every 07:00 provider run (days +2 to +10 of
    the run) is merged in time order on (div_nm, reg_name, tm_ef), so the
    newest forecast of each day wins. The provider's precipitation in
    millimetres is shown as two-decimal text in the precipitation column.
    """
    t = temps.where((F.col("reg_id") == city) & (F.hour("tm_fc") == AGENCY_ISSUE_HOUR) & (F.minute("tm_fc") == 0))
    t = t.join(region_names(regions), "reg_id", "left")
    issues = t.select(F.col("tm_fc").alias("__i")).distinct()
    best = best_land_match(land.join(issues, F.col("tm_st") == F.col("__i"), "left_semi"))
    agency = join_land(t, best).select(
        F.lit(AGENCY_LABEL).alias("div_nm"), "reg_name",
        format_values("tm_ef", "date").alias("tm_ef"),
        "min_ta", "max_ta",
        decode(F.col("v.wf_pre_cd"), PRECIP_LABELS, NO_INFO).alias("wf_pre_cd"),
        F.coalesce(F.col("v.wf_info"), F.lit(NO_INFO)).alias("wf_info"),
        "data_key", "created_at", "updated_at",
    )
    run_day = F.to_date("data_key")
    lo, hi = HORIZON_DAYS
    p = provider.where((F.hour("data_key") == PROVIDER_RUN_HOUR)
                       & F.col("date").between(F.date_format(F.date_add(run_day, lo), "yyyyMMdd"),
                                               F.date_format(F.date_add(run_day, hi), "yyyyMMdd")))
    theirs = p.select(
        F.lit(PROVIDER_LABEL).alias("div_nm"), F.lit(provider_city).alias("reg_name"),
        F.col("date").alias("tm_ef"),
        F.col("min_temp_c").cast("decimal(9,4)").alias("min_ta"),
        F.col("max_temp_c").cast("decimal(9,4)").alias("max_ta"),
        format_values("total_precip_mm", "precip").alias("wf_pre_cd"),
        F.col("condition").alias("wf_info"),
        "data_key", "created_at", "updated_at",
    )
    both = union_sources([agency, theirs])
    return latest_per_key(both, COMPARISON_KEYS, ["data_key", "created_at", "updated_at"])


def provider_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return provider_comparison(
        read_table(spark, tables_dir, "mid_temps"),
        read_table(spark, tables_dir, "mid_land"),
        read_table(spark, tables_dir, "forecast_regions"),
        ingest_provider_forecast(read_payloads(spark, tables_dir, "weatherapi")),
    )


INGEST_PROVIDER_FORECAST_SQL = """
WITH p AS (
  SELECT payload_id, fetched_at, from_json(body,
    '{"forecast":{"forecastday":[{"date":"VARCHAR","day":{"maxtemp_c":"DOUBLE","mintemp_c":"DOUBLE",
      "avgtemp_c":"DOUBLE","maxwind_kph":"DOUBLE","totalprecip_mm":"DOUBLE","avghumidity":"DOUBLE",
      "condition":{"text":"VARCHAR"}}}]}}').forecast.forecastday AS days
  FROM feed_payloads WHERE source = 'weatherapi' AND json_valid(body)),
d AS (SELECT payload_id, fetched_at, unnest(days) AS x FROM p)
SELECT payload_id, strftime(TRY_STRPTIME(x.date, '%Y-%m-%d'), '%Y%m%d') AS date,
       x.day.maxtemp_c AS max_temp_c, x.day.mintemp_c AS min_temp_c, x.day.avgtemp_c AS avg_temp_c,
       x.day.maxwind_kph AS max_wind_kph, x.day.totalprecip_mm AS total_precip_mm,
       x.day.avghumidity AS avg_humidity, x.day.condition.text AS condition,
       fetched_at AS data_key, fetched_at AS created_at, fetched_at AS updated_at
FROM d
"""
