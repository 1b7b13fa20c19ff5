import datetime as dt

import pytest
from pyspark.sql import Row

from hazardlake.plans import forecasts as FC
from hazardlake.plans import observations as OB
from conftest import assert_same_rows, duck

ORACLE_PAIRS = [
    (FC.current_region_rows_job, FC.CURRENT_REGION_ROWS_SQL),
    (FC.province_of_region_job, FC.PROVINCE_OF_REGION_SQL),
    (FC.short_forecast_mart_job, FC.SHORT_FORECAST_MART_SQL),
    (FC.nearest_forecast_job, FC.NEAREST_FORECAST_SQL),
    (FC.short_forecast_history_job, FC.SHORT_FORECAST_HISTORY_SQL),
    (FC.decode_forecast_codes_job, FC.DECODE_FORECAST_CODES_SQL),
    (FC.mid_temp_land_pairs_job, FC.MID_TEMP_LAND_PAIRS_SQL),
    (FC.mid_forecast_mart_job, FC.MID_FORECAST_MART_SQL),
    (FC.forecast_issue_slots_job, FC.FORECAST_ISSUE_SLOTS_SQL),
    (OB.clean_sentinels_job, OB.CLEAN_SENTINELS_SQL),
    (FC.ingest_mid_temperature_job, FC.INGEST_MID_TEMPERATURE_SQL),
    (FC.ingest_mid_land_job, FC.INGEST_MID_LAND_SQL),
    (FC.ingest_short_forecast_job, FC.INGEST_SHORT_FORECAST_SQL),
    (FC.ingest_short_regions_job, FC.INGEST_SHORT_REGIONS_SQL),
    (FC.ingest_mid_regions_job, FC.INGEST_MID_REGIONS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_PAIRS, ids=[j.__name__ for j, _ in ORACLE_PAIRS])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    d = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, d), duck(d), sql)


def test_province_worked_cases(spark):
    df = spark.createDataFrame([Row(reg_id=r) for r in ["11B10101", "11B20201", "11B20702", "11E00101", "99X"]])
    got = {r.reg_id: r.doname for r in FC.province_of_region_rows(df).collect()}
    assert got == {"11B10101": "서울특별시", "11B20201": "인천광역시", "11B20702": "경기도",
                   "11E00101": "경상북도", "99X": "북한"}


def _payloads(spark, rows):
    return spark.createDataFrame(
        [Row(payload_id=i, source=s, object_key=f"k{i}", fetched_at=t, body=b) for i, s, t, b in rows],
        "payload_id long, source string, object_key string, fetched_at timestamp_ntz, body string")


def test_mid_land_merged_none_field(spark):
    body = ("#START7777\r\n# REG_ID TM_FC TM_EF MOD STN C SKY PRE CONF WF RN_ST\r\n"
            "11B00000,202304171800,202304200000,A02,109,2,WB01,WB00,높음,구름많고 소나기,10,=\r\n"
            "11B00000,202304171800,202304260000,A02,109,2,WB02,WB10,없음 구름조금,30,=\r\n"
            "11B00000,202304171800,202304270000,A02,,109,2,WB02,WB00,높음,흐림,20,=\r\n"
            "short,line\r\n#7777END\r\n")
    t = dt.datetime(2023, 4, 17, 18)
    p = _payloads(spark, [(1, "fct_afs_wl", t, body), (2, "fct_afs_wl", t, "no frame here")])
    rows = sorted(FC.ingest_mid_land(p).collect(), key=lambda r: r.tm_ed)
    assert [(r.conf_lv, r.wf_info, r.rn_st) for r in rows] == [
        ("높음", "구름많고 소나기", 10), ("없음", "구름조금", 30), ("높음", "흐림", 20)]
    assert rows[0].data_key == t
    rej = FC.mid_rejects(p).collect()
    assert sorted(r.reason for r in rej) == ["missing start marker", "short line"]


def test_mid_temperature_shifts_empty_fields(spark):
    body = ("#START7777\n# REG_ID TM_FC TM_EF MOD STN C MIN MAX MIN_L MIN_H MAX_L MAX_H\n"
            "11A00101,202304171800,202304200000,A01,109,2,,17,27,15,18,26,29,=\n"
            "11A00101,202304171800,202304210000,A01,109,2,x,16,7,10,15,18,=\n#7777END\n")
    p = _payloads(spark, [(1, "fct_afs_wc", dt.datetime(2023, 4, 17, 18), body)])
    rows = sorted(FC.ingest_mid_temperature(p).collect(), key=lambda r: r.tm_ef)
    assert float(rows[0].min_ta) == 17.0 and float(rows[0].max_h_ta) == 29.0
    assert rows[1].min_ta is None and float(rows[1].max_ta) == 16.0
    assert rows[0].tm_fc == dt.datetime(2023, 4, 17, 18)


def test_mid_regions_merge_latest_payload(spark):
    b1 = "#START7777\n# REG_ID TM_ST TM_ED REG_SP REG_NAME\n11B00000 201001010000 210012310000 A 가 나\n11Z 200101010000 200912312300 A 옛\n#7777END\n"
    b2 = "#START7777\n# REG_ID TM_ST TM_ED REG_SP REG_NAME\n11B00000 201001010000 210012310000 A 다\n1 2 3\n#7777END\n"
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    p = _payloads(spark, [(1, "fct_medm_reg", t1, b1), (2, "fct_medm_reg", t2, b2)])
    rows = FC.ingest_mid_regions(p).collect()
    assert [(r.reg_id, r.reg_name, r.data_key) for r in rows] == [("11B00000", "다", t2)]


def test_short_forecast_binds_header_names(spark):
    body = ("#START7777\n# REG_ID TM_FC TM_EF MOD NE STN C MAN_ID MAN_FC W1 T W2 TA ST SKY PREP WF\n"
            "11A00101,202305131700,202305140000,A01,0,93,3,F42,M,SW,1,W,5,0,WB03,3,흐리고 비,=\n"
            "11A00101,202305131700,202305141200,A01,1,286,3,F54,M,SW,1,W,-99,60,WB02,3,맑음\n"
            "#7777END\n")
    p = _payloads(spark, [(1, "fct_afs_dl", dt.datetime(2023, 5, 13, 17, 5), body)])
    rows = FC.ingest_short_forecast(p).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.reg_id, r.ta, r.rn_st, r.wf_pre_cd, r.wf_info) == ("11A00101", 5, 0, "3", "흐리고 비")
    assert r.data_key == dt.datetime(2023, 5, 13, 17)


def test_short_regions_join_name_words(spark):
    body = "# REG_ID TM_ST TM_ED REG_SP REG_NAME\n11A00101  201001010000  210012310000  C  가 바\n11B  201001010000  201912312300  C  옛\n"
    p = _payloads(spark, [(1, "fct_shrt_reg", dt.datetime(2024, 11, 12, 19, 14), body)])
    rows = FC.ingest_short_regions(p).collect()
    assert [(r.reg_id, r.reg_name, r.data_key) for r in rows] == [("11A00101", "가 바", dt.datetime(2024, 11, 12, 18))]


def test_stations_merge_keeps_first_created(spark):
    b1 = ("#START7777\n# STN_ID LON LAT STN_SP HT HT_PA HT_TA HT_WD HT_RN STN_AD STN_KO STN_EN FCT_ID LAW_ID BASIN\n#\n#\n"
          "90 129.4126174 37.6228362 1 202.67 402.24 1.50 10.00 0.50 72 자라 Pa 232 98482 S1\n#7777END\n")
    b2 = ("#START7777\n# header\n#\n#\n"
          "90 129.4126174 37.6228362 1 202.67 402.24 1.50 10.00 0.50 72 새이름 Han Sa Byeol 444 22830 =\n"
          "91 127.0 37.0 1 20.0\n#7777END\n")
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1)
    p = _payloads(spark, [(1, "stn_inf", t1, b1), (2, "stn_inf", t2, b2)])
    rows = OB.ingest_weather_stations(p).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.stn_ko, r.stn_en, r.fct_id, r.law_id, r.basin_cd) == ("새이름", "Han Sa Byeol", "444", "22830", "=")
    assert (r.created_at, r.updated_at, r.data_key) == (t1, t2, t2)
    assert sorted(x.reason for x in OB.station_rejects(p).collect()) == ["short line"]


def test_on_this_day_runs_on_tables(spark, small_dir):
    day = dt.date(2024, 12, 20)
    out = OB.on_this_day_job(spark, small_dir, day)
    rows = out.collect()
    assert rows and all(r.tm_id[4:8] == "1220" for r in rows)
    keys = [(r.stn_ko, r.tm_id, r.data_key, r.stn_id) for r in rows]
    assert len(keys) == len(set(keys))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_daily_observations_match_sql(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    assert_same_rows(OB.ingest_daily_observations_job(spark, d), duck(d), OB.INGEST_DAILY_OBSERVATIONS_SQL)
