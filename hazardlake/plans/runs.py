"""Scheduled runs that chain ingest, table upkeep and marts: the mid-term
forecast refresh, the two gauge runs and the reading backfill.

Each run writes its tables under a warehouse folder it is given (on a
cluster, shared storage); raw feeds are appended by slot, current tables are
upserted by key and rewritten only in the partitions a run touches, and
marts are published as session views.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.operators.tables import publish_view, read_back
from hazardlake.plans import gauge_feeds, gauges, loads, rainfall
from hazardlake.session import scratch_path
from hazardlake.sources.tables import read_gauge_pages, read_payloads, read_table

# ------------------------------------------------------------ mid-term refresh

def mid_forecast_refresh(payloads: DataFrame, regions: DataFrame, warehouse: str) -> DataFrame:
    """Parse the region, temperature and land payloads, append the raw tables
    (a rerun replaces its issues), merge the region list, then merge the
    forecast mart for the newest issue. Returns the mart."""
    regions = loads.load_mid_regions(payloads, warehouse, base=regions)
    temps = loads.load_mid_temperature(payloads, warehouse)
    land = loads.load_mid_land(payloads, warehouse)
    return loads.load_mid_forecast_mart(temps, land, regions, warehouse)


def mid_forecast_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mid_forecast_refresh(
        read_payloads(spark, tables_dir, ["fct_medm_reg", "fct_afs_wc", "fct_afs_wl"]),
        read_table(spark, tables_dir, "forecast_regions"), scratch_path(spark, "warehouse"))


# ------------------------------------------------------------ gauge runs

def water_level_gauge_run(spark: SparkSession, payloads: DataFrame, log: DataFrame, warehouse: str,
                          as_of: dt.datetime = gauge_feeds.LEVEL_RUN) -> DataFrame:
    """Refresh the station table from catalogue and detail payloads, write the
    valid station list, upsert readings, publish the two level views.
    Returns the threshold summary view."""
    stations = loads.load_level_gauges(payloads, warehouse, as_of)
    readings = loads.upsert_readings(gauge_feeds.ingest_water_level(payloads, stations, as_of, newest_only=True),
                                     loads.table(warehouse, "water_level_data"),
                                     base=gauges.readings_current(log, ["water_level", "flow"]))
    publish_view(gauges.water_level_detail(readings, stations), "water_level_detail")
    return publish_view(gauges.water_level_summary(readings, stations), "water_level_summary")


def water_level_gauge_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return water_level_gauge_run(
        spark, read_payloads(spark, tables_dir, ["wl_catalog", "wl_details", "wl_readings"]),
        read_table(spark, tables_dir, "level_readings"), scratch_path(spark, "warehouse"))


def rainfall_gauge_run(pages: DataFrame, payloads: DataFrame, log: DataFrame, aliases: DataFrame,
                       codes: DataFrame, warehouse: str, as_of: dt.datetime = gauge_feeds.RAIN_RUN) -> DataFrame:
    """Refresh rain stations from catalogue and detail pages, upsert the readings
    of reading payloads, publish the regional and day-over-day rainfall views.
    Returns the day-over-day view."""
    stations = loads.load_rain_gauges(pages, warehouse, as_of, paged=True)
    readings = loads.upsert_readings(gauge_feeds.ingest_rainfall(payloads, stations, as_of, newest_only=True),
                                     loads.table(warehouse, "rainfall_data"),
                                     base=gauges.readings_current(log, ["rainfall"]))
    summary = publish_view(rainfall.regional_rainfall(readings, stations, aliases, codes),
                           "rainfall_data_local_summary")
    return publish_view(rainfall.rainfall_day_over_day(summary), "rainfall_data_local_summary_final")


def rainfall_gauge_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rainfall_gauge_run(
        read_gauge_pages(spark, tables_dir), read_payloads(spark, tables_dir, "rf_readings"),
        read_table(spark, tables_dir, "rain_readings"), read_table(spark, tables_dir, "sido_aliases"),
        read_table(spark, tables_dir, "region_codes"), scratch_path(spark, "warehouse"))


# ------------------------------------------------------------ backfill

BACKFILL_YEARS = ["2023", "2024"]


def gauge_backfill(spark: SparkSession, payloads: DataFrame, level_gauges: DataFrame, rain_gauges: DataFrame,
                   level_log: DataFrame, rain_log: DataFrame, warehouse: str,
                   as_of: dt.date = gauges.DEFAULT_BACKFILL_DAY, years=BACKFILL_YEARS) -> DataFrame:
    """Backfill whole years of readings.

    Plans one range per station and year, keeps the fetched readings of
    valid stations that fall inside their station's ranges (an equi-join on
    the station plus a date filter; a station has one range per year), and
    upserts them into the current reading tables. Returns, per kind and
    range tag, the stations planned and readings loaded.
    """
    plan = gauges.plan_backfill(level_gauges, rain_gauges, as_of, years)
    level_new = gauge_feeds.ingest_water_level(payloads, gauge_feeds.ingest_level_gauges(payloads), newest_only=True)
    rain_new = gauge_feeds.ingest_rainfall(payloads, gauge_feeds.ingest_rain_gauges(payloads), newest_only=True)

    def in_plan(rows: DataFrame, kind: str) -> DataFrame:
        p = plan.where(F.col("kind") == kind)
        j = rows.join(p, "obs_id").where(F.to_date("obs_date").between(F.col("start_date"), F.col("end_date")))
        return j

    loaded = []
    for kind, rows, log, values, name in (("level", level_new, level_log, ["water_level", "flow"], "water_level_data"),
                                          ("rain", rain_new, rain_log, ["rainfall"], "rainfall_data")):
        run = in_plan(rows, kind)
        fetched = scratch_path(spark, "backfill")
        run.write.parquet(fetched)
        matched = read_back(spark, fetched, run)
        loads.upsert_readings(matched.select(*rows.columns), loads.table(warehouse, name),
                              base=gauges.readings_current(log, values))
        loaded.append(matched.groupBy("kind", "tag").agg(F.count(F.lit(1)).alias("readings_loaded")))
    planned = plan.groupBy("kind", "tag", "start_date", "end_date").agg(F.count(F.lit(1)).alias("stations_planned"))
    counts = loaded[0].unionByName(loaded[1])
    out = planned.join(counts, ["kind", "tag"], "left")
    return out.select("kind", "tag", "start_date", "end_date", "stations_planned",
                      F.coalesce("readings_loaded", F.lit(0).cast("bigint")).alias("readings_loaded"))


def gauge_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gauge_backfill(
        spark, read_payloads(spark, tables_dir, ["wl_catalog", "wl_details", "wl_readings", "rf_catalog",
                                                 "rf_details", "rf_readings"]),
        read_table(spark, tables_dir, "level_gauges"), read_table(spark, tables_dir, "rain_gauges"),
        read_table(spark, tables_dir, "level_readings"), read_table(spark, tables_dir, "rain_readings"),
        scratch_path(spark, "warehouse"))
