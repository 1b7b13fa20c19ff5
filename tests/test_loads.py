"""Table steps: what each load stores is what its SQL states, and a second
run in the same warehouse leaves every stored table unchanged."""

import datetime as dt
import os

import pytest

from conftest import assert_same_rows, duck
from hazardlake.operators.tables import EmptyLoadError
from hazardlake.plans import forecasts as FC
from hazardlake.plans import gauge_feeds as GF
from hazardlake.plans import gauges as G
from hazardlake.plans import hazards as H
from hazardlake.plans import loads as L
from hazardlake.plans import observations as OB
from hazardlake.plans import provider as PV
from hazardlake.plans import warnings as W
from hazardlake.sources.tables import read_payloads, read_table
from payload_rows import payloads

STORED = [
    (L.level_gauges_job, GF.INGEST_LEVEL_GAUGES_SQL),
    (L.rain_gauges_job, GF.INGEST_RAIN_GAUGES_SQL),
    (L.water_level_job, GF.INGEST_WATER_LEVEL_SQL),
    (L.rainfall_job, GF.INGEST_RAINFALL_SQL),
    (L.level_readings_current_job, G.LEVEL_READINGS_CURRENT_SQL),
    (L.rain_readings_current_job, G.RAIN_READINGS_CURRENT_SQL),
    (L.short_forecast_job, FC.INGEST_SHORT_FORECAST_SQL),
    (L.short_regions_job, FC.INGEST_SHORT_REGIONS_SQL),
    (L.short_forecast_mart_job, FC.SHORT_FORECAST_MART_SQL),
    (L.nearest_forecast_job, FC.NEAREST_FORECAST_SQL),
    (L.short_forecast_history_job, FC.SHORT_FORECAST_HISTORY_SQL),
    (L.mid_regions_job, FC.INGEST_MID_REGIONS_SQL),
    (L.mid_temperature_job, FC.INGEST_MID_TEMPERATURE_SQL),
    (L.mid_land_job, FC.INGEST_MID_LAND_SQL),
    (L.mid_forecast_mart_job, FC.MID_FORECAST_MART_SQL),
    (L.weather_stations_job, OB.INGEST_WEATHER_STATIONS_SQL),
    (L.on_this_day_job, OB.ON_THIS_DAY_SQL),
    (L.provider_forecast_job, PV.INGEST_PROVIDER_FORECAST_SQL),
    (L.warning_history_job, W.INGEST_WARNING_HISTORY_SQL),
    (L.seasonal_warning_summary_job, W.SEASONAL_WARNING_SUMMARY_SQL),
    (L.active_warning_mart_job, W.ACTIVE_WARNING_MART_SQL),
    (L.earthquake_mart_job, H.EARTHQUAKE_MART_SQL),
    (L.drought_index_job, H.DROUGHT_INDEX_EXTREMES_SQL),
    (L.fire_risk_mart_job, H.FIRE_RISK_MART_SQL),
    (L.annual_disaster_counts_job, H.ANNUAL_DISASTER_COUNTS_SQL),
    (L.resumed_bulletins_job, H.RESUME_FLOOD_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", STORED, ids=[str(i) for i in range(len(STORED))])
def test_stored_rows_match_sql(spark, small_dir, odd_dir, job, sql):
    for folder in (small_dir, odd_dir):
        assert_same_rows(job(spark, folder), duck(folder), sql)


def test_refused_lines_are_kept_with_their_reason(spark, scratch_dir):
    wh = os.path.join(scratch_dir, "warehouse-rejects")
    head = "#START7777\n# REG_ID TM_FC TM_EF TA\n"
    at = dt.datetime(2024, 1, 1, 6)
    L.load_short_forecast(payloads(spark, [
        (1, "fct_afs_dl", at, head + "11B10101,202401010500,202401010600,3,=\n11B10101,202401010500,=\n#7777END\n"),
        (2, "fct_afs_dl", at, "gone"), (3, "fct_afs_dl", at, None),
        (4, "fct_afs_dl", at, "#START7777\n1,2,=\n#7777END\n")]), wh)
    kept = spark.read.parquet(L.table(wh, "rejects/fct_afs_dl")).collect()
    assert sorted((r.payload_id, r.line_no or 0, r.reason) for r in kept) == [
        (1, 2, "short line"), (2, 0, "missing start marker"), (3, 0, "empty body"), (4, 1, "no header line")]


def test_an_empty_load_fails(spark, small_dir, scratch_dir):
    stations = OB.ingest_weather_stations(read_payloads(spark, small_dir))
    with pytest.raises(EmptyLoadError):
        L.load_on_this_day(read_table(spark, small_dir, "daily_obs"), stations, os.path.join(scratch_dir, "empty"),
                           dt.date(2024, 7, 17))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def twice(fn):
    first = rows(fn())
    second = rows(fn())
    assert first == second
    return first


def test_loads_are_rerunnable(spark, small_dir, scratch_dir):
    wh = os.path.join(scratch_dir, "warehouse-loads")
    p = read_payloads(spark, small_dir)
    codes = read_table(spark, small_dir, "region_codes")
    fc = twice(lambda: L.load_short_forecast(p, wh))
    landed = L.read_landed_short_forecast(spark, wh).drop("yyyy", "mm", "dd", "hh")
    assert rows(landed) == fc
    hist = twice(lambda: L.load_warning_history(p, wh))
    assert len(hist) == W.ingest_warning_history(p).count()
    twice(lambda: L.load_seasonal_warning_summary(spark.read.parquet(L.table(wh, "WRN_MET_DATA")).drop("day"), wh))
    regions = twice(lambda: L.load_short_regions(p, wh))
    assert regions
    stations = twice(lambda: L.load_weather_stations(p, wh))
    assert len(stations) == OB.ingest_weather_stations(p).count()
    twice(lambda: L.load_provider_forecast(p, wh))
    twice(lambda: L.load_short_forecast_history(read_table(spark, small_dir, "short_forecasts"),
                                                read_table(spark, small_dir, "forecast_regions"), codes, wh))
    report = spark.read.parquet(L.table(wh, "fcst_shrt_mart_st_report")).first()
    stored = spark.read.parquet(L.table(wh, "fcst_shrt_mart_st"))
    assert 0 < report.rows_loaded == stored.count() <= report.rows_read
    twice(lambda: L.load_active_warnings(p, codes, wh))
    twice(lambda: L.load_earthquake_mart(p, wh))
    twice(lambda: L.load_drought_index(p, wh))
    twice(lambda: L.load_fire_risk(p, codes, wh))
    counts = twice(lambda: L.load_annual_disaster_counts(p, wh))
    assert [c[0] for c in counts] == [2024]
    twice(lambda: L.land_resumed_bulletins(p, wh))
    obs = read_table(spark, small_dir, "daily_obs")
    twice(lambda: L.load_on_this_day(obs, OB.ingest_weather_stations(p), wh, dt.date(2024, 12, 20)))
    cur = twice(lambda: L.write_current_readings(G.level_readings_current_job(spark, small_dir),
                                                 L.table(wh, "water_level_data")))
    assert cur
