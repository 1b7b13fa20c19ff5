import datetime as dt
import json
import os

from pyspark.sql import Row

from hazardlake.functions.codes import NO_INFO, PRECIP_LABELS
from hazardlake.plans import gauges as G
from hazardlake.plans import provider as PV
from hazardlake.plans import runs
from hazardlake.sources.tables import read_payloads, read_table
from payload_rows import payloads

T = dt.datetime


def _weather(run_day, days):
    return json.dumps({"forecast": {"forecastday": [
        {"date": (run_day + dt.timedelta(days=k)).strftime("%Y-%m-%d"),
         "day": {"maxtemp_c": 10.0 + k, "mintemp_c": float(k), "avgtemp_c": 5.0, "maxwind_kph": 1.0,
                 "totalprecip_mm": 100.456 if k == 3 else 0.5, "avghumidity": 50, "condition": {"text": f"c{k}"}}}
        for k in days]}})


def test_provider_comparison_newest_wins(spark):
    d1, d2 = dt.date(2024, 7, 1), dt.date(2024, 7, 2)
    p = payloads(spark, [
        (1, "weatherapi", T(2024, 7, 1, 7), _weather(d1, range(0, 14))),
        (2, "weatherapi", T(2024, 7, 2, 7), _weather(d2, range(0, 14))),
        (3, "weatherapi", T(2024, 7, 2, 13), _weather(d2, range(0, 14))),
        (4, "weatherapi", T(2024, 7, 3, 7), "not json"),
    ])
    prov = PV.ingest_provider_forecast(p)
    empty_temps = spark.createDataFrame([], read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"),
                                                       "mid_temps").schema)
    regions = spark.createDataFrame([Row(reg_id="11B10101", tm_st=T(2010, 1, 1), tm_ed=T(2100, 12, 31), reg_sp="C",
                                         reg_name="서울")])
    out = PV.provider_comparison(empty_temps, empty_temps.select(
        empty_temps.reg_id, empty_temps.tm_fc.alias("tm_st"), empty_temps.tm_ef.alias("tm_ed"),
        empty_temps.stn_id.alias("wf_sky_cd"), empty_temps.stn_id.alias("wf_pre_cd"),
        empty_temps.stn_id.alias("wf_info"), empty_temps.cnt_cd.cast("int").alias("rn_st")), regions, prov)
    rows = {r.tm_ef: r for r in out.collect()}
    assert sorted(rows) == [(d1 + dt.timedelta(days=k)).strftime("%Y%m%d") for k in range(2, 12)]
    assert rows["20240703"].data_key == T(2024, 7, 1, 7)
    assert rows["20240705"].data_key == T(2024, 7, 2, 7)
    assert rows["20240704"].wf_pre_cd == "0.50" and rows["20240705"].wf_pre_cd == "100.46"
    assert {r.div_nm for r in rows.values()} == {"WeatherAPI"}


def test_water_level_run_publishes_views(spark, small_dir, scratch_dir):
    wh = os.path.join(scratch_dir, "wl-run")
    p = read_payloads(spark, small_dir, ["wl_catalog", "wl_details", "wl_readings"])
    log = read_table(spark, small_dir, "level_readings")
    # A run replaces the stored tables, so each run's view is read before the next run.
    first = sorted(runs.water_level_gauge_run(spark, p, log, wh).collect())
    again = sorted(runs.water_level_gauge_run(spark, p, log, wh).collect())
    assert first == again
    assert spark.table("water_level_detail").count() > 0
    stored = spark.read.parquet(os.path.join(wh, "water_level_data")).drop("obs_month")
    keys = stored.groupBy("obs_id", "obs_date").count().where("count > 1").count()
    assert keys == 0
    assert stored.count() >= G.readings_current(log, ["water_level", "flow"]).count()


def test_backfill_loads_only_planned_ranges(spark, small_dir, scratch_dir):
    wh = os.path.join(scratch_dir, "backfill")
    out = runs.gauge_backfill(
            spark, read_payloads(spark, small_dir, ["wl_catalog", "wl_details", "wl_readings", "rf_catalog",
                                                    "rf_details", "rf_readings"]),
            read_table(spark, small_dir, "level_gauges"), read_table(spark, small_dir, "rain_gauges"),
            read_table(spark, small_dir, "level_readings"), read_table(spark, small_dir, "rain_readings"), wh)
    rows = out.collect()
    assert {(r.kind, r.tag) for r in rows} <= {("level", "2023"), ("level", "2024"), ("rain", "2023"), ("rain", "2024")}
    for r in rows:
        assert r.start_date <= r.end_date and r.end_date <= dt.date(2024, 6, 30)


def test_provider_comparison_takes_the_newest_agency_issue(spark):
    # Made-up forecasts: issues of 06:00 count, the later one wins, and a day without a land row has no text.
    def temp(issue, day, low, region=PV.AGENCY_CITY):
        return Row(reg_id=region, tm_fc=issue, tm_ef=day, min_ta=low, max_ta=low + 9, data_key=issue, created_at=issue, updated_at=issue)

    def land(area, issue, day, text):
        return Row(reg_id=area, tm_st=issue, tm_ed=day, wf_sky_cd="WB01", wf_pre_cd="WB09", wf_info=text, rn_st=10)

    first, second, evening, day, next_day = T(2024, 7, 1, 6), T(2024, 7, 2, 6), T(2024, 7, 2, 18), T(2024, 7, 5), T(2024, 7, 6)
    temps = spark.createDataFrame([temp(first, day, 1), temp(second, day, 2), temp(evening, day, 3), temp(first, next_day, 4),
                                   temp(second, next_day, 5, "11B20201")])
    lands = spark.createDataFrame([land("11B00000", first, day, "old"), land("11B00000", second, day, "new"),
                                   land("11B10000", second, day, "other area"), land("11B00000", evening, day, "evening")])
    regions = spark.createDataFrame([Row(reg_id=PV.AGENCY_CITY, tm_st=T(2010, 1, 1), tm_ed=T(2100, 12, 31), reg_sp="C", reg_name="서울")])
    out = PV.provider_comparison(temps, lands, regions, PV.ingest_provider_forecast(payloads(spark, []))).collect()
    rows = {r.tm_ef: (r.div_nm, r.reg_name, int(r.min_ta), int(r.max_ta), r.wf_pre_cd, r.wf_info, r.data_key) for r in out}
    assert rows == {
        "20240705": (PV.AGENCY_LABEL, "서울", 2, 11, PRECIP_LABELS["WB09"], "new", second),
        "20240706": (PV.AGENCY_LABEL, "서울", 4, 13, NO_INFO, NO_INFO, first)}
