"""Table steps of the jobs: landing CSV, appending raw tables by slot,
replacing and merging marts, archives and counters.

Each function takes the job's input DataFrames and a warehouse folder (on a
cluster, shared storage), performs the writes, and returns what is stored.
All of them are safe to rerun: archives add each payload once, merges are
keyed, and counters only add items not counted before.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hazardlake.functions.times import parse_time
from hazardlake.operators.archives import add_load, load_audit, read_loads, stored_once, write_load
from hazardlake.operators.filters import outside_band
from hazardlake.operators.joins import anti_join_null_safe
from hazardlake.operators.tables import (
    append_rows, in_partitions_of, increment_counters, merge_into, nothing_stored, overwrite_slots, read_back, read_or_none,
    replace_table, require_rows, safe_name,
)
from hazardlake.plans import forecasts, gauge_feeds, gauges, hazards, observations, provider, warnings
from hazardlake.session import scratch_path
from hazardlake.sources.csv_files import scan_csv
from hazardlake.sources.framed import framed_rejects
from hazardlake.sources.headed import header_reason
from hazardlake.sources.tables import read_payloads, read_table


def table(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def _slot(c: str, pattern: str = "yyyyMMddHH"):
    return F.date_format(c, pattern)


# ------------------------------------------------------------ landing CSV

def land_csv(df: DataFrame, path: str, ts: str, grain: str = "hour") -> None:
    """Land rows as headed CSV under yyyy/mm/dd[/hh] of ``ts``; a rerun
    replaces only the slots it writes."""
    parts = {"yyyy": F.date_format(ts, "yyyy"), "mm": F.date_format(ts, "MM"), "dd": F.date_format(ts, "dd")}
    if grain == "hour":
        parts["hh"] = F.date_format(ts, "HH")
    out = df.withColumns(parts)
    mode = "dynamic" if csv_stored(df.sparkSession, path) else "static"
    (out.hint("rebalance", *parts.keys()).write.mode("overwrite").option("partitionOverwriteMode", mode)
     .option("header", True).partitionBy(*parts.keys()).csv(path))


def csv_stored(spark: SparkSession, path: str) -> bool:
    """True when CSV files are stored at ``path``."""
    try:
        spark.read.option("header", True).csv(path)
    except AnalysisException as error:
        if not nothing_stored(error):
            raise
        return False
    return True


def store_rejects(rejects: DataFrame, warehouse: str, source: str) -> None:
    """Keep the payloads and lines that a source's newest load refused, each with its reason."""
    replace_table(rejects.where(F.col("source") == source), table(warehouse, f"rejects/{source}"))


# ------------------------------------------------------------ archives

# Columns that tell which payload an archived row came from.
ORIGIN = ("payload_id", "fetched_at")


@dataclass(frozen=True)
class Archive:
    """A raw table that keeps the rows of every payload of one feed.

    ``lines`` splits payloads and ``rows`` types their lines, so that refused
    lines and rows come from one pass over the bodies; ``reason`` says why a line is refused. Files are sorted by
    ``sort_by``. ``csv`` names the column and the grain by which rows are also landed as CSV.
    """

    source: str
    lines: Callable[[DataFrame], DataFrame]
    rows: Callable[..., DataFrame]
    sort_by: str
    reason: Callable[[], Column] | None = None
    csv: tuple[str, str] | None = None


ARCHIVES = {
    "fct_afs_dl_info": Archive("fct_afs_dl", forecasts.short_forecast_lines, forecasts.short_forecast_rows, "tm_fc",
                               header_reason, ("data_key", "hour")),
    "fct_afs_wc_info": Archive("fct_afs_wc", forecasts.mid_temperature_lines, forecasts.mid_temperature_rows, "tm_fc",
                               lambda: forecasts.mid_reason("fct_afs_wc")),
    "fct_afs_wl_info": Archive("fct_afs_wl", forecasts.mid_land_lines, forecasts.mid_land_rows, "tm_st",
                               lambda: forecasts.mid_reason("fct_afs_wl")),
    "kma_sfcdd3_list": Archive("kma_sfcdd3", observations.daily_observation_lines, observations.daily_observation_rows, "tm_id"),
    "WeatherAPI_LIST": Archive("weatherapi", lambda payloads: payloads, provider.ingest_provider_forecast, "data_key"),
    "WRN_MET_DATA": Archive("wrn_met", warnings.warning_history_lines, warnings.warning_history_rows, "tm_ef", csv=("data_key", "day")),
}


def load_archive(payloads: DataFrame, warehouse: str, name: str) -> DataFrame:
    """Add the rows of all payloads that the archive doesn't have yet, and return the whole archive with ORIGIN.

    Payloads of one issue, region or day add up, equal rows included; the same
    payload again adds nothing. What was refused lies in ``rejects/<source>``,
    and how many lines each load read, refused and stored in ``audits/<archive>``.
    """
    spark, archive, path, ledger = payloads.sparkSession, ARCHIVES[name], table(warehouse, name), table(warehouse, f"loads/{name}")
    payloads = payloads.where(F.col("source") == archive.source)

    def typed(lines: DataFrame) -> DataFrame:
        rows = archive.rows(lines, keep=ORIGIN)
        return rows.select(*dict.fromkeys(rows.columns))

    def write(fresh: DataFrame, number: int) -> None:
        lines = archive.lines(fresh)
        if archive.reason:
            lines, counts = load_audit(lines, "lines", archive.reason())
            refused = lines.where("reason IS NOT NULL").select("payload_id", F.lit(archive.source).alias("source"), "line_no", "reason")
            bodies = framed_rejects(fresh).withColumn("line_no", F.lit(None).cast("int"))
            write_load(bodies.unionByName(refused), table(warehouse, f"rejects/{archive.source}"), number)
            write_load(spark.createDataFrame([counts], "read long, rejected long, loaded long"), table(warehouse, f"audits/{name}"), number)
            lines = lines.where("reason IS NULL")
        new = write_load(typed(lines), path, number, [archive.sort_by])
        if archive.csv:
            ts, grain = archive.csv
            slot = F.date_trunc(grain, ts).cast("string")
            if number > 1:
                before = read_loads(path, ledger, new).withColumn("slot", slot)
                new = new.unionByName(before.where(in_partitions_of(new.withColumn("slot", slot), ["slot"])).drop("slot"))
            land_csv(new.drop(*ORIGIN), table(warehouse, f"landing/{archive.source}"), ts, grain)

    add_load(payloads, ledger, write)
    return read_loads(path, ledger, typed(archive.lines(payloads)))


STORED_UNTIL = dt.datetime(2024, 6, 30, 12)


def catch_up_archives(payloads: DataFrame, warehouse: str, stored_until: dt.datetime = STORED_UNTIL) -> DataFrame:
    """Fill all archives with the payloads fetched up to ``stored_until``, then with those they lack.

    Returns, for each archive and fetch day with rows, how many it had after the
    first run and has after the second. The archives' ledgers tell where to go
    on, so a missed run, a late payload or a repeated run leaves no gap and no
    double rows.
    """
    def counts(loaded: DataFrame, column: str) -> DataFrame:
        each = [load_archive(loaded, warehouse, name).groupBy(F.lit(name).alias("table_name"), F.to_date("fetched_at").alias("day"))
                .agg(F.count("*").alias(column)) for name in ARCHIVES]
        return stored_once(reduce(DataFrame.unionByName, each), column)

    before = counts(payloads.where(F.col("fetched_at") <= F.lit(stored_until).cast("timestamp_ntz")), "rows_before")
    after = counts(payloads, "rows_after")
    return after.join(before, ["table_name", "day"], "left").select(
        "table_name", "day", F.coalesce("rows_before", F.lit(0)).cast("long").alias("rows_before"), "rows_after")


SHORT_FORECAST_CSV_SCHEMA = ("reg_id string, tm_fc timestamp_ntz, tm_ef timestamp_ntz, ta int, rn_st int, "
                             "wf_pre_cd string, wf_info string, data_key timestamp_ntz, created_at timestamp_ntz, "
                             "updated_at timestamp_ntz, yyyy string, mm string, dd string, hh string")


def load_short_forecast(payloads: DataFrame, warehouse: str) -> DataFrame:
    """Add new payloads' short-term forecasts to their archive, and land them as CSV by issue hour."""
    return load_archive(payloads, warehouse, "fct_afs_dl_info").drop(*ORIGIN)


def read_landed_short_forecast(spark: SparkSession, warehouse: str) -> DataFrame:
    return scan_csv(spark, table(warehouse, "landing/fct_afs_dl"), SHORT_FORECAST_CSV_SCHEMA)


def load_warning_history(payloads: DataFrame, warehouse: str) -> DataFrame:
    """Add new payloads' warning history to its archive, and land it as CSV by fetch day."""
    return load_archive(payloads, warehouse, "WRN_MET_DATA").drop(*ORIGIN)


def load_seasonal_warning_summary(history: DataFrame, warehouse: str) -> DataFrame:
    """Replace the counts of warnings by season."""
    return _replaced(warnings.seasonal_warning_summary(history), table(warehouse, "seasonal_warning_summary"))


# ------------------------------------------------------------ mid-term feeds

def load_mid_temperature(payloads: DataFrame, warehouse: str) -> DataFrame:
    """Add new payloads' mid-term temperatures to their archive."""
    return load_archive(payloads, warehouse, "fct_afs_wc_info").drop(*ORIGIN)


def load_mid_land(payloads: DataFrame, warehouse: str) -> DataFrame:
    """Add new payloads' mid-term sky and rain forecasts to their archive."""
    return load_archive(payloads, warehouse, "fct_afs_wl_info").drop(*ORIGIN)


def load_mid_regions(payloads: DataFrame, warehouse: str, base: DataFrame | None = None) -> DataFrame:
    """Merge the current regions into the region list, which starts as ``base``; an empty load fails."""
    store_rejects(forecasts.mid_rejects(payloads), warehouse, "fct_medm_reg")
    rows = require_rows(forecasts.ingest_mid_regions(payloads), "fct_medm_reg_list")
    return merge_into(payloads.sparkSession, rows, table(warehouse, "fct_medm_reg_list"), forecasts.REGION_KEYS,
                      order_by=["data_key"], base=base)


def load_mid_forecast_mart(temps: DataFrame, land: DataFrame, regions: DataFrame, warehouse: str) -> DataFrame:
    """Merge the newest issue's forecasts into the mart, which is kept by issue."""
    # With the issue's time at hand, the scans skip all other issues.
    newest = forecasts.latest_mid_issue(temps).first()[0]
    mart = forecasts.mid_forecast_mart(temps, land, regions, newest).withColumn("issue", _slot("tm_fc"))
    return merge_into(temps.sparkSession, mart, table(warehouse, "fct_afs_info"), forecasts.MID_MERGE_KEYS,
                      order_by=["created_at"], partition_by=["issue"]).drop("issue")


# ------------------------------------------------------------ regions and stations

def load_short_regions(payloads: DataFrame, warehouse: str) -> DataFrame:
    """Replace the short-term region list with the newest payload's rows."""
    p = payloads.where(F.col("source") == "fct_shrt_reg")
    newest = p.select(F.max(F.struct("fetched_at", "payload_id")).getField("payload_id").alias("payload_id"))
    rows = forecasts.ingest_short_regions(p.join(F.broadcast(newest), "payload_id", "left_semi"))
    replace_table(rows, table(warehouse, "fct_shrt_reg_list"))
    return read_back(payloads.sparkSession, table(warehouse, "fct_shrt_reg_list"), rows)


def load_weather_stations(payloads: DataFrame, warehouse: str) -> DataFrame:
    """Merge stations by id; a station already stored keeps its created_at."""
    store_rejects(observations.station_rejects(payloads), warehouse, "stn_inf")
    rows = observations.ingest_weather_stations(payloads)
    return merge_into(payloads.sparkSession, rows, table(warehouse, "stn_inf_info"), ["stn_id"], keep=["created_at"])


def load_provider_forecast(payloads: DataFrame, warehouse: str) -> DataFrame:
    """Add new payloads' provider forecasts to their archive."""
    return load_archive(payloads, warehouse, "WeatherAPI_LIST").drop("fetched_at")


# ------------------------------------------------------------ short-term marts

def _replaced(df: DataFrame, path: str) -> DataFrame:
    """``df`` as stored, after it has replaced the table at ``path``."""
    replace_table(df, path)
    return read_back(df.sparkSession, path, df)


def load_short_forecast_mart(issued: DataFrame, regions: DataFrame, codes: DataFrame, warehouse: str) -> DataFrame:
    """Replace the mart of named short-term forecasts."""
    return _replaced(forecasts.short_forecast_mart(issued, regions, codes), table(warehouse, "fcst_shrt_mart"))


def load_nearest_forecast(mart: DataFrame, warehouse: str) -> DataFrame:
    """Replace the table of the forecasts for the nearest time."""
    return _replaced(forecasts.nearest_forecast(mart), table(warehouse, "fcst_shrt_close_time"))


def load_short_forecast_history(issued: DataFrame, regions: DataFrame, codes: DataFrame, warehouse: str) -> DataFrame:
    """Merge forecasts into the history, which is kept by issue; an empty load fails.

    The table ``fcst_shrt_mart_st_report`` tells how many rows this load read and loaded.
    """
    spark = issued.sparkSession
    run = forecasts.short_forecast_history(issued, regions, codes).withColumn("issue", _slot("tm_fc"))
    run = require_rows(_replaced(run, scratch_path(spark, "history-run")), "short_forecast_history")
    merged = merge_into(spark, run, table(warehouse, "fcst_shrt_mart_st"), forecasts.HISTORY_KEYS, partition_by=["issue"])
    read = forecasts.short_forecast_history_rows(issued, regions, codes).select(F.lit(False).alias("loaded"))
    both = read.unionByName(run.select(F.lit(True).alias("loaded")))
    report = both.agg(F.count_if(~F.col("loaded")).alias("rows_read"), F.count_if("loaded").alias("rows_loaded"))
    replace_table(report, table(warehouse, "fcst_shrt_mart_st_report"))
    return merged.drop("issue")


# ------------------------------------------------------------ gauges

MONTH = "obs_month"


def load_level_gauges(payloads: DataFrame, warehouse: str, as_of: dt.datetime = gauge_feeds.LEVEL_RUN) -> DataFrame:
    """Replace the level gauges and the list of those to fetch readings of."""
    stations = _replaced(gauge_feeds.ingest_level_gauges(payloads, as_of), table(warehouse, "water_level_info"))
    replace_table(stations.select("obs_id"), table(warehouse, "valid_level_ids"))
    return stations


def load_rain_gauges(payloads: DataFrame, warehouse: str, as_of: dt.datetime = gauge_feeds.RAIN_RUN,
                     paged: bool = False) -> DataFrame:
    """Replace the rain gauges."""
    return _replaced(gauge_feeds.ingest_rain_gauges(payloads, as_of, paged), table(warehouse, "rainfall_info"))


def upsert_readings(new: DataFrame, path: str, base: DataFrame | None = None) -> DataFrame:
    """Upsert readings by gauge and time, rewriting only the months they touch; a new table starts as ``base``."""
    src = new.withColumn(MONTH, gauges.month_of())
    start = None if base is None else base.withColumn(MONTH, gauges.month_of())
    return merge_into(new.sparkSession, src, path, ["obs_id", "obs_date"], order_by=["data_key", "updated_at"],
                      partition_by=[MONTH], base=start, sort_by=["obs_date"]).drop(MONTH)


def load_water_level(payloads: DataFrame, warehouse: str) -> DataFrame:
    """Upsert the last fetched readings of valid gauges; returns every parsed reading, repeats included."""
    stations = load_level_gauges(payloads, warehouse)
    upsert_readings(gauge_feeds.ingest_water_level(payloads, stations, newest_only=True),
                    table(warehouse, "water_level_data"))
    return gauge_feeds.ingest_water_level(payloads, stations)


def load_rainfall(payloads: DataFrame, warehouse: str) -> DataFrame:
    """Upsert the last fetched readings of known gauges; returns every parsed reading, repeats included."""
    stations = load_rain_gauges(payloads, warehouse)
    upsert_readings(gauge_feeds.ingest_rainfall(payloads, stations, newest_only=True), table(warehouse, "rainfall_data"))
    return gauge_feeds.ingest_rainfall(payloads, stations)


def write_current_readings(current: DataFrame, path: str) -> DataFrame:
    """Store a current reading table partitioned by month of the reading; a
    rerun with the same input leaves it unchanged."""
    current = current.withColumn(MONTH, gauges.month_of())
    replace_table(current, path, [MONTH], sort_by=["obs_date"])
    return read_back(current.sparkSession, path, current).drop(MONTH)


# ------------------------------------------------------------ warnings

def load_active_warnings(payloads: DataFrame, codes: DataFrame, warehouse: str) -> DataFrame:
    """Replace the raw active-warning table with the newest poll and the mart
    with that poll plus each province's map code."""
    newest = payloads.join(F.broadcast(warnings.newest_poll(payloads)), "payload_id", "left_semi")
    raw = warnings.ingest_active_warnings(newest)
    replace_table(raw.drop("payload_id"), table(warehouse, "raw/WRN_NOW_DATA"))
    mart = warnings.active_warning_mart(payloads, codes)
    replace_table(mart, table(warehouse, "WRN_NOW_DATA"))
    return read_back(payloads.sparkSession, table(warehouse, "WRN_NOW_DATA"), mart)


# ------------------------------------------------------------ hazards

def load_earthquake_mart(payloads: DataFrame, warehouse: str, year: int = 2024) -> DataFrame:
    """Replace the year's earthquakes."""
    return _replaced(hazards.earthquake_mart(payloads, year), table(warehouse, f"equake{year}"))


def load_drought_index(payloads: DataFrame, warehouse: str, as_of: dt.datetime = hazards.SPI_RUN) -> DataFrame:
    """Append every item of the week to the archive and the extremes to the
    drought-index mart, a rerun replacing its run."""
    run = _slot(F.lit(as_of).cast("timestamp_ntz"), "yyyyMMdd")
    week = hazards.drought_week_items(payloads, as_of).withColumn("run", run)
    overwrite_slots(week, table(warehouse, "spi_archive"), ["run"])
    stored = read_back(payloads.sparkSession, table(warehouse, "spi_archive"), week).where(F.col("run") == run)
    extremes = stored.where(outside_band("anlval"))
    overwrite_slots(extremes, table(warehouse, "SPI"), ["run"])
    return read_back(payloads.sparkSession, table(warehouse, "SPI"), extremes).drop("run")


def load_fire_risk(payloads: DataFrame, codes: DataFrame, warehouse: str) -> DataFrame:
    """Append fire-risk rows, a rerun replacing its fetches."""
    rows = hazards.fire_risk_mart(payloads, codes).withColumn("fetch", _slot("data_key", "yyyyMMddHHmm"))
    overwrite_slots(rows, table(warehouse, "sanbul_jisu"), ["fetch"])
    return read_back(payloads.sparkSession, table(warehouse, "sanbul_jisu"), rows).drop("fetch")


SPI_ITEM_KEY = ["anldt", "anlrst", "anlval", "hjdcd"]


def load_annual_disaster_counts(payloads: DataFrame, warehouse: str, years=(2024,),
                                as_of: dt.datetime = hazards.YEAR_END_RUN) -> DataFrame:
    """Update each year's counters in the disaster table.

    Flood and drought count index items through a ledger of items already
    counted: only items not in it are added, and the two counters are
    aggregates over the ledger, so a rerun (or a rerun after a failure
    between the two writes) never counts an item twice.
    """
    spark = payloads.sparkSession
    ledger = table(warehouse, "natural_disasters_spi_counted")
    items = (hazards.spi_items(payloads).where(F.col("dv") == hazards.DROUGHT_INDEX)
             .select("anldt", "anlrst", F.col("value").alias("anlval"), "hjdcd").distinct()
             .withColumn("year", F.year(parse_time(F.trim("anldt"), "yyyyMMdd"))).where(F.col("year").isin(list(years))))
    counted = read_or_none(spark, ledger)
    fresh = items if counted is None else anti_join_null_safe(items, counted, SPI_ITEM_KEY)
    append_rows(fresh, ledger)
    totals = read_back(spark, ledger, items).groupBy("year").agg(
        F.count_if(outside_band("anlval") & (F.col("anlval") > 0)).alias("flood"),
        F.count_if(outside_band("anlval") & (F.col("anlval") < 0)).alias("drought"))
    none = F.lit(0).cast("bigint")
    counts = hazards.annual_disaster_counts(payloads, years, as_of).withColumns({"flood": none, "drought": none})
    new = increment_counters(counts, totals, ["year"], ["flood", "drought"])
    return merge_into(spark, new, table(warehouse, "natural_disasters"), ["year"])


# ------------------------------------------------------------ flood bulletins

def land_resumed_bulletins(payloads: DataFrame, warehouse: str, as_of: dt.date = hazards.FLOOD_RUN_DAY) -> DataFrame:
    """Go on from the newest stored day: add the bulletins that are not stored yet, by announcement day and announcer.

    The day up to which payloads were read is kept beside the table and moves
    on only after the bulletins are stored, so a run that fails is made up for by
    the next. That day itself is read again, as more may have come since.
    """
    spark, path, reached = payloads.sparkSession, table(warehouse, "flood_bulletins"), table(warehouse, "flood_bulletins_until")
    until = read_or_none(spark, reached)
    since = hazards.STORED_DAY if until is None else until.first()["day"]
    rows = hazards.resume_flood_ingest(payloads, since, as_of)
    stored = read_or_none(spark, path)
    new = rows if stored is None else anti_join_null_safe(rows, stored, ["no", "sttnm"])
    out = new.withColumn("ancday", F.substring("ancdt", 1, 8)).withColumn("announcer", safe_name("ancnm"))
    merged = merge_into(spark, out, path, ["no", "sttnm"], partition_by=["ancday", "announcer"])
    fetched = F.to_date("fetched_at")
    newest = payloads.where((F.col("source") == "flood") & (fetched <= F.lit(as_of))).agg(F.greatest(F.max(fetched), F.lit(since)).alias("day"))
    replace_table(newest, reached)
    return merged.select(*rows.columns)


def load_on_this_day(obs: DataFrame, stations: DataFrame, warehouse: str,
                     as_of: dt.date = observations.DEFAULT_OBS_DAY) -> DataFrame:
    """Merge the day's rows into the same-day mart, which is kept by year; an empty load fails."""
    rows = require_rows(observations.on_this_day(obs, stations, as_of), "on_this_day")
    return merge_into(obs.sparkSession, rows.withColumn("year", F.substring("tm_id", 1, 4)),
                      table(warehouse, "kma_sfcdd3_stn_iist"), observations.ON_THIS_DAY_KEYS, order_by=["created_at"],
                      partition_by=["year"]).drop("year")


# ------------------------------------------------------------ jobs over a dataset folder

# Each job fills tables of a warehouse folder of its own and returns what it stored.

def _from_payloads(load, *sources: str):
    """A job that loads the payloads of ``sources``."""
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return load(read_payloads(spark, tables_dir, sources), scratch_path(spark, "warehouse"))
    return job


level_gauges_job = _from_payloads(load_level_gauges, "wl_catalog", "wl_details")
rain_gauges_job = _from_payloads(load_rain_gauges, "rf_catalog", "rf_details")
water_level_job = _from_payloads(load_water_level, "wl_catalog", "wl_details", "wl_readings")
rainfall_job = _from_payloads(load_rainfall, "rf_catalog", "rf_details", "rf_readings")
short_forecast_job = _from_payloads(load_short_forecast, "fct_afs_dl")
mid_regions_job = _from_payloads(load_mid_regions, "fct_medm_reg")
mid_temperature_job = _from_payloads(load_mid_temperature, "fct_afs_wc")
mid_land_job = _from_payloads(load_mid_land, "fct_afs_wl")
weather_stations_job = _from_payloads(load_weather_stations, "stn_inf")
provider_forecast_job = _from_payloads(load_provider_forecast, "weatherapi")
warning_history_job = _from_payloads(load_warning_history, "wrn_met")
resumed_bulletins_job = _from_payloads(land_resumed_bulletins, "flood")
earthquake_mart_job = _from_payloads(load_earthquake_mart, "eqk")
drought_index_job = _from_payloads(load_drought_index, "spi")
annual_disaster_counts_job = _from_payloads(load_annual_disaster_counts, "dust", "frfire", "typhoon", "eqk", "spi")


def short_regions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the region list with the newest payload's rows; returns the rows of all payloads."""
    payloads = read_payloads(spark, tables_dir, "fct_shrt_reg")
    load_short_regions(payloads, scratch_path(spark, "warehouse"))
    return forecasts.ingest_short_regions(payloads)


def _short_inputs(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, t) for t in ("short_forecasts", "forecast_regions", "region_codes")]


def short_forecast_mart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_short_forecast_mart(*_short_inputs(spark, tables_dir), scratch_path(spark, "warehouse"))


def nearest_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_nearest_forecast(short_forecast_mart_job(spark, tables_dir), scratch_path(spark, "warehouse"))


def short_forecast_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_short_forecast_history(*_short_inputs(spark, tables_dir), scratch_path(spark, "warehouse"))


def mid_forecast_mart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = [read_table(spark, tables_dir, t) for t in ("mid_temps", "mid_land", "forecast_regions")]
    return load_mid_forecast_mart(*tables, scratch_path(spark, "warehouse"))


def on_this_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    stations = observations.ingest_weather_stations(read_payloads(spark, tables_dir, "stn_inf"))
    return load_on_this_day(read_table(spark, tables_dir, "daily_obs"), stations, scratch_path(spark, "warehouse"))


def seasonal_warning_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_seasonal_warning_summary(warnings.ingest_warning_history(read_payloads(spark, tables_dir, "wrn_met")),
                                         scratch_path(spark, "warehouse"))


def active_warning_mart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_active_warnings(read_payloads(spark, tables_dir, "wrn_now"), read_table(spark, tables_dir, "region_codes"),
                                scratch_path(spark, "warehouse"))


def catch_up_archives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    payloads = read_payloads(spark, tables_dir, [archive.source for archive in ARCHIVES.values()])
    return catch_up_archives(payloads, scratch_path(spark, "warehouse"))


def fire_risk_mart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_fire_risk(read_payloads(spark, tables_dir, "sanbul"), read_table(spark, tables_dir, "region_codes"),
                          scratch_path(spark, "warehouse"))


def level_readings_current_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_current_readings(gauges.level_readings_current_job(spark, tables_dir),
                                  table(scratch_path(spark, "warehouse"), "water_level_data"))


def rain_readings_current_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_current_readings(gauges.rain_readings_current_job(spark, tables_dir),
                                  table(scratch_path(spark, "warehouse"), "rainfall_data"))
