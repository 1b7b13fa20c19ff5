import pytest

from hazardlake.plans import gauge_feeds as GF
from hazardlake.plans import hazards as H
from hazardlake.plans import payloads as P
from hazardlake.plans import provider as PV
from conftest import assert_same_rows, duck

ORACLE_PAIRS = [
    (H.earthquake_keyword_flag_job, H.EARTHQUAKE_KEYWORD_FLAG_SQL),
    (H.resume_flood_ingest_job, H.RESUME_FLOOD_INGEST_SQL),
    (GF.dms_to_degrees_job, GF.DMS_TO_DEGREES_SQL),
    (PV.ingest_provider_forecast_job, PV.INGEST_PROVIDER_FORECAST_SQL),
    (P.run_log_digest_job, P.RUN_LOG_DIGEST_SQL),
    (P.scan_framed_text_job, P.SCAN_FRAMED_TEXT_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_PAIRS, ids=[j.__name__ for j, _ in ORACLE_PAIRS])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    d = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, d), duck(d), sql)


GAUGE_PAIRS = [
    (GF.ingest_level_gauges_job, GF.INGEST_LEVEL_GAUGES_SQL),
    (GF.ingest_water_level_job, GF.INGEST_WATER_LEVEL_SQL),
    (GF.ingest_rain_gauges_job, GF.INGEST_RAIN_GAUGES_SQL),
    (GF.ingest_rainfall_job, GF.INGEST_RAINFALL_SQL),
]


@pytest.mark.parametrize("job,sql", GAUGE_PAIRS, ids=[j.__name__ for j, _ in GAUGE_PAIRS])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_gauge_feeds_match_sql(spark, small_dir, odd_dir, job, sql, which):
    d = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, d), duck(d), sql)


TEXT_PAIRS = [
    (P.land_by_time_slot_job, P.LAND_BY_TIME_SLOT_SQL),
    (H.land_bulletins_by_announcer_job, H.LAND_BULLETINS_BY_ANNOUNCER_SQL),
]


@pytest.mark.parametrize("job,sql", TEXT_PAIRS, ids=[j.__name__ for j, _ in TEXT_PAIRS])
def test_landing_matches_sql(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), duck(small_dir), sql)


def test_warning_history_matches_sql(spark, small_dir, odd_dir):
    from hazardlake.plans import warnings as W
    for d in (small_dir, odd_dir):
        assert_same_rows(W.ingest_warning_history_job(spark, d), duck(d), W.INGEST_WARNING_HISTORY_SQL)
        assert_same_rows(W.warning_calendar_parts_job(spark, d), duck(d), W.WARNING_CALENDAR_PARTS_SQL)
        assert_same_rows(W.seasonal_warning_summary_job(spark, d), duck(d), W.SEASONAL_WARNING_SUMMARY_SQL)


def test_active_warnings_match_sql(spark, small_dir, odd_dir):
    from hazardlake.plans import warnings as W
    for d in (small_dir, odd_dir):
        assert_same_rows(W.ingest_active_warnings_job(spark, d), duck(d), W.INGEST_ACTIVE_WARNINGS_SQL)
        assert_same_rows(W.active_warning_mart_job(spark, d), duck(d), W.ACTIVE_WARNING_MART_SQL)
        assert_same_rows(W.warning_snapshot_diff_job(spark, d), duck(d), W.WARNING_SNAPSHOT_DIFF_SQL)


def test_stream_twins_match_sql(spark, small_dir, odd_dir):
    from hazardlake.plans import gauges as G
    from hazardlake.plans import warnings as W
    from hazardlake.sources.tables import read_payloads
    from hazardlake.streaming import alerts
    for d in (small_dir, odd_dir):
        con = duck(d)
        flood = H.first_flood_alerts(read_payloads(spark, d, "flood")).select(*alerts.FLOOD_COLUMNS)
        assert_same_rows(flood, con, H.FIRST_FLOOD_ALERTS_SQL)
        assert_same_rows(H.first_emergency_messages(read_payloads(spark, d, "emr")), con, H.FIRST_EMERGENCY_MESSAGES_SQL)
        assert_same_rows(H.emergency_new_by_count_job(spark, d), con, H.EMERGENCY_NEW_BY_COUNT_SQL)
        assert_same_rows(W.warning_changes_job(spark, d), con, W.WARNING_CHANGES_SQL)
        cur = G.level_readings_current_job(spark, d).select("obs_id", "obs_date", "water_level", "flow", "data_key")
        assert_same_rows(cur, con, "SELECT obs_id, obs_date, water_level, flow, data_key FROM ("
                         + G.LEVEL_READINGS_CURRENT_SQL + ")")


def test_more_feeds_match_sql(spark, small_dir, odd_dir):
    from hazardlake.plans import observations as OB
    from hazardlake.plans import rainfall as R
    for d in (small_dir, odd_dir):
        con = duck(d)
        assert_same_rows(GF.parse_compact_times_job(spark, d), con, GF.PARSE_COMPACT_TIMES_SQL)
        assert_same_rows(OB.ingest_weather_stations_job(spark, d), con, OB.INGEST_WEATHER_STATIONS_SQL)
        assert_same_rows(R.rainfall_day_over_day_job(spark, d), con, R.RAINFALL_DAY_OVER_DAY_SQL)


def test_xml_marts_match_sql(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        con = duck(d)
        assert_same_rows(H.spi_outside_band_job(spark, d), con, H.SPI_OUTSIDE_BAND_SQL)
        assert_same_rows(H.drought_index_extremes_job(spark, d), con, H.DROUGHT_INDEX_EXTREMES_SQL)
        assert_same_rows(H.earthquake_mart_job(spark, d), con, H.EARTHQUAKE_MART_SQL)
        assert_same_rows(H.fire_risk_mart_job(spark, d), con, H.FIRE_RISK_MART_SQL)


def test_unseen_bulletins_match_sql(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        assert_same_rows(H.unseen_bulletins_job(spark, d), duck(d), H.UNSEEN_BULLETINS_SQL)


def test_annual_counts_match_sql(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        assert_same_rows(H.annual_disaster_counts_job(spark, d), duck(d), H.ANNUAL_DISASTER_COUNTS_SQL)


def test_on_this_day_matches_sql_where_the_day_has_rows(spark):
    from hazardlake.plans import observations as OB
    import os
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    if not os.path.isdir(d):
        pytest.skip("no sf0.1 tables")
    assert_same_rows(OB.on_this_day_job(spark, d), duck(d), OB.ON_THIS_DAY_SQL)
